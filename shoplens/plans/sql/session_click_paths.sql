-- session_click_paths: The ordered list of pages each visit viewed.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT website_session_id, list(pageview_url ORDER BY website_pageview_id) AS path,
       COUNT(*) AS n_views
FROM (SELECT DISTINCT website_session_id, website_pageview_id, pageview_url FROM website_pageviews)
GROUP BY 1
