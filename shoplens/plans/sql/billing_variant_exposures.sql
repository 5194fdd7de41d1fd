-- billing_variant_exposures: Each billing page view paired with each order of its visit.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT v.pageview_url AS billing_versions, v.website_session_id, o.order_id
  FROM (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
        FROM website_pageviews WHERE pageview_url IN ('/billing', '/billing-2')) v
  LEFT JOIN web_orders o ON v.website_session_id = o.website_session_id
