-- monthly_product_sales: Orders, revenue and margin per month and lead product.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo,
       primary_product_id, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(price_usd) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(price_usd - cogs_usd) AS DECIMAL(23,2)) AS margin
FROM web_orders
GROUP BY 1, 2, 3
