-- page_first_seen_all: Earliest time and smallest view id of every URL.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT pageview_url, MIN(created_at) AS first_created, MIN(website_pageview_id) AS first_pageview
FROM website_pageviews
WHERE created_at IS NOT NULL
GROUP BY 1
