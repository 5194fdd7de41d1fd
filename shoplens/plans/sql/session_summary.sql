-- session_summary: One row per visit with landing page, depth, bounce flag, orders and revenue.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH v AS (
  SELECT f.website_session_id, p.pageview_url AS landing_page, f.total_views
  FROM (SELECT website_session_id, MIN(website_pageview_id) AS first_pv,
               COUNT(DISTINCT website_pageview_id) AS total_views
        FROM website_pageviews GROUP BY 1) f
  JOIN (SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews) p
    ON f.first_pv = p.website_pageview_id
), o AS (
  SELECT website_session_id, COUNT(DISTINCT order_id) AS orders, SUM(price_usd) AS revenue
  FROM web_orders GROUP BY 1
)
SELECT s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.http_referer,
       s.device_type, v.landing_page, COALESCE(v.total_views, 0) AS total_views,
       COALESCE(v.total_views, 0) = 1 AS bounced, COALESCE(o.orders, 0) AS orders,
       CAST(COALESCE(o.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM website_sessions) s
LEFT JOIN v ON s.website_session_id = v.website_session_id
LEFT JOIN o ON s.website_session_id = o.website_session_id
