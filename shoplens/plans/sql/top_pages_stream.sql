-- top_pages_stream: Final page table of the view stream: distinct visits and views per URL.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT pageview_url, COUNT(DISTINCT website_session_id) AS sessions,
       COUNT(DISTINCT website_pageview_id) AS views
FROM website_pageviews
GROUP BY 1
