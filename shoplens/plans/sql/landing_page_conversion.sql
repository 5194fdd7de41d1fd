-- landing_page_conversion: Visits, orders, revenue and conversion per landing page.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH l AS (
  SELECT f.website_session_id, p.pageview_url AS landing_page, f.total_views
  FROM (SELECT website_session_id, MIN(website_pageview_id) AS first_pv,
               COUNT(DISTINCT website_pageview_id) AS total_views
        FROM website_pageviews GROUP BY 1) f
  JOIN (SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews) p
    ON f.first_pv = p.website_pageview_id
), c AS (
  SELECT l.landing_page, COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders,
         CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(22,2)) AS revenue
  FROM (SELECT DISTINCT website_session_id FROM website_sessions) s
  JOIN l ON s.website_session_id = l.website_session_id
  LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  GROUP BY 1
)
SELECT landing_page, sessions, orders, revenue,
       CAST((20000 * (orders) + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 10000 AS session_to_order_conv_rt,
       CAST((2 * CAST((revenue) * 100 AS HUGEINT) * 10000 + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 1000000 AS revenue_per_session
FROM c
