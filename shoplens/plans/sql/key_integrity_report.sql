-- key_integrity_report: Violations of the key and reference assumptions, fourteen rows.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT 'website_sessions' AS table_name, 'repeated_rows' AS check_name, CAST((SELECT COUNT(*) FROM website_sessions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_sessions)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'website_sessions' AS table_name, 'conflicting_ids' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT website_session_id FROM (SELECT DISTINCT * FROM website_sessions) WHERE website_session_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'website_pageviews' AS table_name, 'repeated_rows' AS check_name, CAST((SELECT COUNT(*) FROM website_pageviews) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_pageviews)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'website_pageviews' AS table_name, 'conflicting_ids' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT website_pageview_id FROM (SELECT DISTINCT * FROM website_pageviews) WHERE website_pageview_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'website_pageviews' AS table_name, 'null_time' AS check_name, CAST((SELECT COUNT(*) FROM website_pageviews WHERE created_at IS NULL) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'website_pageviews' AS table_name, 'missing_session' AS check_name, CAST((SELECT COUNT(DISTINCT website_pageview_id) FROM website_pageviews v WHERE NOT EXISTS (SELECT 1 FROM website_sessions s WHERE s.website_session_id = v.website_session_id)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'web_orders' AS table_name, 'repeated_rows' AS check_name, CAST((SELECT COUNT(*) FROM web_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_orders)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'web_orders' AS table_name, 'conflicting_ids' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM web_orders) WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'web_orders' AS table_name, 'missing_session' AS check_name, CAST((SELECT COUNT(DISTINCT order_id) FROM web_orders o WHERE NOT EXISTS (SELECT 1 FROM website_sessions s WHERE s.website_session_id = o.website_session_id)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'web_orders' AS table_name, 'no_lines' AS check_name, CAST((SELECT COUNT(DISTINCT order_id) FROM web_orders o WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'order_items' AS table_name, 'repeated_rows' AS check_name, CAST((SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'order_items' AS table_name, 'conflicting_ids' AS check_name, CAST((SELECT COUNT(*) FROM (SELECT order_item_id FROM (SELECT DISTINCT * FROM order_items) WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'order_items' AS table_name, 'missing_order' AS check_name, CAST((SELECT COUNT(DISTINCT order_item_id) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM web_orders o WHERE o.order_id = i.order_id)) AS BIGINT) AS violating_rows
UNION ALL
SELECT 'order_items' AS table_name, 'missing_product' AS check_name, CAST((SELECT COUNT(DISTINCT order_item_id) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)) AS BIGINT) AS violating_rows
