-- load_website_pageviews: Clean views: one row per id whose rows are identical and valid.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH d AS (SELECT DISTINCT * FROM website_pageviews),
k AS (
  SELECT website_pageview_id FROM d
  WHERE website_pageview_id IS NOT NULL
  GROUP BY 1
  HAVING COUNT(*) = 1 AND bool_and(website_session_id IS NOT NULL AND pageview_url IS NOT NULL)
)
SELECT d.* FROM d JOIN k USING (website_pageview_id)
