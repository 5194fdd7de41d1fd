-- order_basket_monthly: Per order month, orders, order lines, lines per order, average
-- order value, orders with an add-on line, their share and the price of add-on lines.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH o AS (
  SELECT DISTINCT order_id, created_at, price_usd FROM web_orders
), l AS (
  SELECT DISTINCT order_item_id, order_id, is_primary_item, price_usd FROM order_items
), m AS (
  SELECT CAST(year(o.created_at) AS INTEGER) AS yr, CAST(month(o.created_at) AS INTEGER) AS mo,
         COUNT(DISTINCT o.order_id) AS orders,
         COUNT(l.order_item_id) AS items,
         COUNT(DISTINCT CASE WHEN l.is_primary_item = 0 THEN o.order_id END) AS add_on_orders,
         COALESCE(SUM(CASE WHEN l.is_primary_item = 0 THEN l.price_usd END), 0) AS add_on_revenue
  FROM o LEFT JOIN l ON o.order_id = l.order_id
  GROUP BY 1, 2
), r AS (
  SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo,
         SUM(price_usd) AS revenue
  FROM o GROUP BY 1, 2
)
SELECT m.yr, m.mo, orders, items,
       CAST((20000 * items + orders) // NULLIF(2 * orders, 0) AS DOUBLE) / 10000 AS items_per_order,
       CAST((2 * CAST(revenue * 100 AS HUGEINT) + orders) // NULLIF(2 * orders, 0) AS DOUBLE) / 100
         AS avg_order_value,
       add_on_orders,
       CAST((20000 * add_on_orders + orders) // NULLIF(2 * orders, 0) AS DOUBLE) / 10000 AS add_on_rate,
       add_on_revenue
FROM m JOIN r ON m.yr = r.yr AND m.mo = r.mo
