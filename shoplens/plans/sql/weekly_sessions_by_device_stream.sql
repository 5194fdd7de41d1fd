-- weekly_sessions_by_device_stream: Final weekly table of the visit stream: all, desktop and mobile visits.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT (CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER)) AS week_start, COUNT(DISTINCT website_session_id) AS all_sessions,
       COUNT(DISTINCT CASE WHEN device_type = 'desktop' THEN website_session_id END) AS desktop_sessions,
       COUNT(DISTINCT CASE WHEN device_type = 'mobile' THEN website_session_id END) AS mobile_sessions
FROM website_sessions
GROUP BY 1
