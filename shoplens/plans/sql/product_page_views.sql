-- product_page_views: Product page views between the launch and 2013-04-09.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT DISTINCT website_session_id, website_pageview_id, pageview_url AS product_page_seen
  FROM website_pageviews
  WHERE created_at > TIMESTAMP '2013-01-06' AND created_at < TIMESTAMP '2013-04-10'
    AND pageview_url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear')
