-- monthly_conversion_by_channel: Monthly visits, orders, revenue and conversion by channel and device.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH c AS (
  SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mo,
         s.utm_source, s.utm_campaign, s.device_type,
         COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
         CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(22,2)) AS revenue
  FROM (SELECT DISTINCT * FROM website_sessions) s
  LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  GROUP BY 1, 2, 3, 4, 5
)
SELECT yr, mo, utm_source, utm_campaign, device_type, sessions, orders, revenue,
       CAST((20000 * (orders) + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 10000 AS session_to_order_conv_rt,
       CAST((2 * CAST((revenue) * 100 AS HUGEINT) * 10000 + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 1000000 AS revenue_per_session
FROM c
