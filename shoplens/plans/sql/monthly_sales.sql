-- monthly_sales: Orders, revenue and margin per month of the order, before 2013-01-04.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo,
       COUNT(DISTINCT order_id) AS number_of_sales,
       CAST(SUM(price_usd) AS DECIMAL(22,2)) AS total_revenue,
       CAST(SUM(price_usd - cogs_usd) AS DECIMAL(23,2)) AS total_margin
FROM web_orders
WHERE created_at < TIMESTAMP '2013-01-04'
GROUP BY 1, 2
