-- exit_pages: Visits per exit page and those with a single view.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH e AS (
  SELECT website_session_id, arg_max(pageview_url, website_pageview_id) AS exit_page,
         COUNT(DISTINCT website_pageview_id) AS n
  FROM website_pageviews GROUP BY 1
)
SELECT exit_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE n = 1) AS single_view_sessions
FROM e
GROUP BY 1
