-- channel_device_funnel: Visits reaching each funnel stage per source, campaign and
-- device, unordered, with stage-to-stage rates.
-- DuckDB SQL over the raw tables, used to check the Spark report.
WITH f AS (
  SELECT website_session_id,
         MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS p,
         MAX(CASE WHEN pageview_url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear',
                                        '/the-velvet-otter', '/the-pocket-dragon') THEN 1 ELSE 0 END) AS pp,
         MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS c,
         MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS sh,
         MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS b,
         MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS t
  FROM website_pageviews GROUP BY 1
), c AS (
  SELECT s.utm_source, s.utm_campaign, s.device_type,
         COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT CASE WHEN f.p = 1 THEN s.website_session_id END) AS to_products,
         COUNT(DISTINCT CASE WHEN f.pp = 1 THEN s.website_session_id END) AS to_product_page,
         COUNT(DISTINCT CASE WHEN f.c = 1 THEN s.website_session_id END) AS to_cart,
         COUNT(DISTINCT CASE WHEN f.sh = 1 THEN s.website_session_id END) AS to_shipping,
         COUNT(DISTINCT CASE WHEN f.b = 1 THEN s.website_session_id END) AS to_billing,
         COUNT(DISTINCT CASE WHEN f.t = 1 THEN s.website_session_id END) AS to_thankyou
  FROM (SELECT DISTINCT website_session_id, utm_source, utm_campaign, device_type
        FROM website_sessions) s
  LEFT JOIN f ON s.website_session_id = f.website_session_id
  GROUP BY 1, 2, 3
)
SELECT *,
       CAST((20000 * to_products + sessions) // NULLIF(2 * sessions, 0) AS DOUBLE) / 10000 AS to_products_rt,
       CAST((20000 * to_product_page + to_products) // NULLIF(2 * to_products, 0) AS DOUBLE) / 10000 AS to_product_page_rt,
       CAST((20000 * to_cart + to_product_page) // NULLIF(2 * to_product_page, 0) AS DOUBLE) / 10000 AS to_cart_rt,
       CAST((20000 * to_shipping + to_cart) // NULLIF(2 * to_cart, 0) AS DOUBLE) / 10000 AS to_shipping_rt,
       CAST((20000 * to_billing + to_shipping) // NULLIF(2 * to_shipping, 0) AS DOUBLE) / 10000 AS to_billing_rt,
       CAST((20000 * to_thankyou + to_billing) // NULLIF(2 * to_billing, 0) AS DOUBLE) / 10000 AS to_thankyou_rt
FROM c
