-- session_view_counts: First view id and view count of paid nonbrand visits of 2012-06-01 to 2012-08-30.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT s.website_session_id, MIN(p.website_pageview_id) AS first_pv,
         COUNT(DISTINCT p.website_pageview_id) AS total_views
  FROM (SELECT DISTINCT website_session_id FROM website_sessions
        WHERE created_at >= TIMESTAMP '2012-06-01' AND created_at < TIMESTAMP '2012-08-31'
          AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand') s
  LEFT JOIN website_pageviews p ON s.website_session_id = p.website_session_id
  GROUP BY 1
