"""Clickstream and order analytics for an online shop, built on Spark DataFrames.

The package reads four raw tables (visits, page views, orders and order lines)
and computes traffic, landing-page, funnel, pathing, sales and cross-sell reports.

Layout:

* ``sources``   -- declared table schemas, readers and the validating load jobs.
* ``functions`` -- column helpers: time bounds, Sunday weeks, exact rounded ratios.
* ``operators`` -- reusable DataFrame operators (per-visit profiles, conversion,
  funnels, next-view paths, sales, cross-sell, key checks).
* ``plans``     -- the named reports, each a function of DataFrames and parameters.
* ``streaming`` -- incremental versions of four reports over append-only streams.
* ``jobs``      -- one entry per report taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
