-- load_website_sessions: Clean visits: one row per id whose rows are identical and valid.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH d AS (SELECT DISTINCT * FROM website_sessions),
k AS (
  SELECT website_session_id FROM d
  WHERE website_session_id IS NOT NULL
  GROUP BY 1
  HAVING COUNT(*) = 1 AND bool_and(created_at IS NOT NULL)
)
SELECT d.* FROM d JOIN k USING (website_session_id)
