-- source_conversion: Orders per visit of paid nonbrand search visits before 2012-04-14.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH c AS (
  SELECT COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
  FROM website_sessions s
  LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-04-14' AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
)
SELECT sessions, orders, CAST((20000 * (orders) + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 10000 AS session_to_order_conv_rt
FROM c
