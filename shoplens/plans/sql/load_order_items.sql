-- load_order_items: Clean order lines: one row per id whose rows are identical and valid.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH d AS (SELECT DISTINCT * FROM order_items),
k AS (
  SELECT order_item_id FROM d
  WHERE order_item_id IS NOT NULL
  GROUP BY 1
  HAVING COUNT(*) = 1 AND bool_and(created_at IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND is_primary_item IN (0, 1) AND price_usd IS NOT NULL AND cogs_usd IS NOT NULL)
)
SELECT d.* FROM d JOIN k USING (order_item_id)
