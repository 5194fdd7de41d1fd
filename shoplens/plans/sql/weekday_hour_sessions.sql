-- weekday_hour_sessions: Average visits per day for each weekday and hour.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH s AS (
  SELECT DISTINCT website_session_id, created_at FROM website_sessions
), slots AS (
  SELECT CAST(dayofweek(created_at) + 1 AS INTEGER) AS weekday,
         CAST(hour(created_at) AS INTEGER) AS hour, COUNT(*) AS sessions
  FROM s GROUP BY 1, 2
), days AS (
  SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS weekday, COUNT(*) AS days
  FROM (SELECT DISTINCT CAST(created_at AS DATE) AS d FROM s) GROUP BY 1
)
SELECT slots.weekday, slots.hour, slots.sessions, days.days,
       CAST((200 * (slots.sessions) + (days.days)) // NULLIF(2 * (days.days), 0) AS DOUBLE) / 100 AS avg_sessions
FROM slots JOIN days ON slots.weekday = days.weekday
