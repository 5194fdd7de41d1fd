-- page_transition_counts: Page-to-next-page transitions and exits over the whole history.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH t AS (
  SELECT website_session_id, pageview_url AS from_url,
         LEAD(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS to_url
  FROM (SELECT DISTINCT website_session_id, website_pageview_id, pageview_url FROM website_pageviews)
)
SELECT from_url, to_url, COUNT(*) AS transitions, COUNT(DISTINCT website_session_id) AS sessions
FROM t
GROUP BY 1, 2
