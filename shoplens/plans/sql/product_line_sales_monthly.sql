-- product_line_sales_monthly: Per line month and product, lines sold as lead and as add-on,
-- revenue and margin of the lines.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo,
       product_id,
       COUNT(DISTINCT order_item_id) AS lines,
       COUNT(DISTINCT CASE WHEN is_primary_item = 1 THEN order_item_id END) AS lead_lines,
       COUNT(DISTINCT CASE WHEN is_primary_item <> 1 THEN order_item_id END) AS add_on_lines,
       SUM(price_usd) AS revenue,
       SUM(price_usd - cogs_usd) AS margin
FROM order_items
GROUP BY 1, 2, 3
