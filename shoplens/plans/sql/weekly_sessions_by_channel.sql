-- weekly_sessions_by_channel: Visits per week, source, campaign and device.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT (CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER)) AS week_start, utm_source, utm_campaign, device_type,
       COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions
GROUP BY 1, 2, 3, 4
