-- channel_group_monthly: Monthly visits, orders and conversion per channel group.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH s AS (
  SELECT DISTINCT website_session_id, created_at,
         CASE WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
              WHEN utm_source IS NULL THEN 'organic_search'
              WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
              WHEN utm_campaign = 'brand' THEN 'paid_brand'
              WHEN utm_campaign = 'pilot' THEN 'paid_social'
              ELSE 'other_paid' END AS channel_group
  FROM website_sessions
), c AS (
  SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS mo,
         s.channel_group, COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders
  FROM s LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  GROUP BY 1, 2, 3
)
SELECT yr, mo, channel_group, sessions, orders,
       CAST((20000 * (orders) + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 10000 AS session_to_order_conv_rt
FROM c
