-- order_lag_by_month: Per order month, orders and the time from the visit's start to
-- the order in whole seconds, reported in minutes rounded half up to 2 places.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH s AS (
  SELECT DISTINCT website_session_id, created_at AS visit_at FROM website_sessions
), j AS (
  SELECT o.created_at,
         CASE WHEN s.visit_at IS NOT NULL
              THEN CAST(trunc((epoch_us(o.created_at) - epoch_us(s.visit_at)) / 1000000.0) AS BIGINT)
         END AS lag
  FROM web_orders o LEFT JOIN s ON o.website_session_id = s.website_session_id
), m AS (
  SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo,
         COUNT(*) AS orders, COUNT(lag) AS matched_orders, SUM(lag) AS lag_sum,
         MAX(lag) AS lag_max, COUNT(*) FILTER (WHERE lag > 3600) AS late_orders
  FROM j GROUP BY 1, 2
)
SELECT yr, mo, orders, matched_orders,
       CAST(SIGN(lag_sum) * ((200 * ABS(lag_sum) + 60 * matched_orders) // NULLIF(120 * matched_orders, 0)) AS DOUBLE) / 100
         AS avg_minutes_to_order,
       CAST(SIGN(lag_max) * ((200 * ABS(lag_max) + 60) // 120) AS DOUBLE) / 100 AS max_minutes_to_order,
       late_orders
FROM m
