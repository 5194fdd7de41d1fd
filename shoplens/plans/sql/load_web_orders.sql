-- load_web_orders: Clean orders: one row per id whose rows are identical and valid.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH d AS (SELECT DISTINCT * FROM web_orders),
k AS (
  SELECT order_id FROM d
  WHERE order_id IS NOT NULL
  GROUP BY 1
  HAVING COUNT(*) = 1 AND bool_and(created_at IS NOT NULL AND website_session_id IS NOT NULL AND primary_product_id IS NOT NULL AND price_usd IS NOT NULL)
)
SELECT d.* FROM d JOIN k USING (order_id)
