-- session_funnel_stream: Final per-visit funnel table of the view stream.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n_views,
       bool_or(pageview_url = '/products') AS to_products,
       bool_or(pageview_url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear',
                                '/the-velvet-otter', '/the-pocket-dragon')) AS to_product_page,
       bool_or(pageview_url = '/cart') AS to_cart,
       bool_or(pageview_url = '/shipping') AS to_shipping,
       bool_or(pageview_url IN ('/billing', '/billing-2')) AS to_billing,
       bool_or(pageview_url = '/thank-you-for-your-order') AS to_thankyou
FROM website_pageviews
GROUP BY 1
