-- landing_page_weekly_bounce: Weekly visits, bounces and bounce rate per landing page.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH l AS (
  SELECT f.website_session_id, p.pageview_url AS landing_page, f.total_views
  FROM (SELECT website_session_id, MIN(website_pageview_id) AS first_pv,
               COUNT(DISTINCT website_pageview_id) AS total_views
        FROM website_pageviews GROUP BY 1) f
  JOIN (SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews) p
    ON f.first_pv = p.website_pageview_id
), c AS (
  SELECT (CAST(s.created_at AS DATE) - CAST(dayofweek(s.created_at) AS INTEGER)) AS week_start, l.landing_page,
         COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT CASE WHEN l.total_views = 1 THEN s.website_session_id END) AS bounced_sessions
  FROM (SELECT DISTINCT website_session_id, created_at FROM website_sessions) s
  JOIN l ON s.website_session_id = l.website_session_id
  GROUP BY 1, 2
)
SELECT week_start, landing_page, sessions, bounced_sessions,
       CAST((20000 * (bounced_sessions) + (sessions)) // NULLIF(2 * (sessions), 0) AS DOUBLE) / 10000 AS bounce_rate
FROM c
