-- product_launch_trend: Monthly orders, conversion, revenue per visit and orders of products 1 and 2.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH c AS (
  SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mo,
         COUNT(DISTINCT o.order_id) AS orders,
         COUNT(DISTINCT s.website_session_id) AS sessions,
         SUM(o.price_usd) AS revenue,
         COUNT(DISTINCT CASE WHEN o.primary_product_id = 1 THEN o.order_id END) AS prod1_orders,
         COUNT(DISTINCT CASE WHEN o.primary_product_id = 2 THEN o.order_id END) AS prod2_orders
  FROM (SELECT DISTINCT website_session_id, created_at FROM website_sessions
        WHERE created_at > TIMESTAMP '2012-04-01' AND created_at < TIMESTAMP '2013-04-05') s
  LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  GROUP BY 1, 2
)
SELECT yr, mo, orders, CAST((20000 * (orders) + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 10000 AS session_to_order_conv_rt,
       CAST((2 * CAST((revenue) * 100 AS HUGEINT) * 10000 + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 1000000 AS revenue_per_session, prod1_orders, prod2_orders
FROM c
