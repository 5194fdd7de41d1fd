-- product_first_seen: Earliest view of '/the-forever-love-bear'.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT MIN(created_at) AS first_launched
FROM website_pageviews
WHERE pageview_url = '/the-forever-love-bear'
