-- anchor_view_periods: '/products' views of 2012-10-06 to 2013-04-05 labelled by launch period.
-- DuckDB SQL over the raw tables, used to check the Spark report.
SELECT DISTINCT website_session_id, website_pageview_id,
         CASE WHEN created_at < TIMESTAMP '2013-01-06' THEN 'A.Pre_Product_2'
              ELSE 'B.Post_Product_2' END AS time_period
  FROM website_pageviews
  WHERE created_at > TIMESTAMP '2012-10-06' AND created_at < TIMESTAMP '2013-04-06'
    AND pageview_url = '/products'
