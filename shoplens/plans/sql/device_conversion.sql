-- device_conversion: Visits, orders and conversion by device for visits before 2012-05-11.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH c AS (
  SELECT s.device_type, COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders
  FROM website_sessions s
  LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-05-11'
  GROUP BY 1
)
SELECT device_type, sessions, orders, CAST((20000 * (orders) + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 10000 AS session_to_order_conv_rt
FROM c
