-- session_landing_views: Every '/home' or '/lander-1' view of the trend cohort, with visit depth.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH c AS (
  SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_pv,
         COUNT(DISTINCT p.website_pageview_id) AS total_views
  FROM (SELECT DISTINCT website_session_id FROM website_sessions
        WHERE created_at >= TIMESTAMP '2012-06-01' AND created_at < TIMESTAMP '2012-08-31'
          AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand') s
  LEFT JOIN website_pageviews p ON s.website_session_id = p.website_session_id
  GROUP BY 1
)
SELECT c.website_session_id, c.first_pv, c.total_views, v.pageview_url, v.created_at
  FROM c
  JOIN (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url, created_at
        FROM website_pageviews WHERE pageview_url IN ('/home', '/lander-1')) v
    ON c.website_session_id = v.website_session_id
