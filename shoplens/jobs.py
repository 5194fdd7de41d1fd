"""One entry per report: ``job(spark, data_dir) -> DataFrame``.

Each entry reads the raw tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``)
and runs its report with the standard analysis parameters. Load and streaming jobs
write their tables below the shared work folder (``spark.checkpoint.dir``) and return
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.reach import write_daily_reach
from shoplens.plans import experiments, facts, funnels, journeys, pages, paths, propensity, sales, traffic, users
from shoplens.session import fresh_dir
from shoplens.sources import read_table, table_path
from shoplens.sources.loaders import load_table
from shoplens.streaming import reports as streams


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


S, V, O, I, PR = "website_sessions", "website_pageviews", "web_orders", "order_items", "products"
U, R = "session_users", "order_item_refunds"


def _written(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """``table`` as written below the work folder."""
    folder = fresh_dir(spark, name)
    table.write.parquet(folder)
    return spark.read.parquet(folder)


# Loading ---------------------------------------------------------------------------

def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load_table(spark, table, table_path(data_dir, table),
                      fresh_dir(spark, f"load_{table}"))


def load_website_sessions(spark, data_dir):
    """Validate raw visits into one clean row per visit, quarantining the rest."""
    return _load(spark, data_dir, S)


def load_website_pageviews(spark, data_dir):
    """Validate raw page views into one clean row per view, quarantining the rest."""
    return _load(spark, data_dir, V)


def load_web_orders(spark, data_dir):
    """Validate raw orders into one clean row per order, quarantining the rest."""
    return _load(spark, data_dir, O)


def load_order_items(spark, data_dir):
    """Validate raw order lines into one clean row per line, quarantining the rest."""
    return _load(spark, data_dir, I)


def key_integrity_report(spark, data_dir):
    """Counts of repeated rows, conflicting ids, NULL times and dangling references."""
    return facts.key_integrity_report(*_t(spark, data_dir, S, V, O, I, PR))


def session_summary(spark, data_dir):
    """Write the per-visit fact table below the work folder and return it."""
    return _written(spark, "session_summary", facts.session_summary(*_t(spark, data_dir, S, V, O)))


# Traffic ---------------------------------------------------------------------------

def traffic_sources(spark, data_dir):
    return traffic.traffic_sources(*_t(spark, data_dir, S))


def source_conversion(spark, data_dir):
    return traffic.source_conversion(*_t(spark, data_dir, S, O))


def weekly_paid_sessions(spark, data_dir):
    return traffic.weekly_paid_sessions(*_t(spark, data_dir, S))


def device_conversion(spark, data_dir):
    return traffic.device_conversion(*_t(spark, data_dir, S, O))


def weekly_sessions_by_device(spark, data_dir):
    return traffic.weekly_sessions_by_device(*_t(spark, data_dir, S))


def weekly_sessions_by_channel(spark, data_dir):
    return traffic.weekly_sessions_by_channel(*_t(spark, data_dir, S))


def approx_weekly_sessions_by_channel(spark, data_dir):
    return traffic.approx_weekly_sessions_by_channel(*_t(spark, data_dir, S))


def monthly_conversion_by_channel(spark, data_dir):
    return traffic.monthly_conversion_by_channel(*_t(spark, data_dir, S, O))


def channel_group_monthly(spark, data_dir):
    return traffic.channel_group_monthly(*_t(spark, data_dir, S, O))


def weekday_hour_sessions(spark, data_dir):
    return traffic.weekday_hour_sessions(*_t(spark, data_dir, S))


# Pages -----------------------------------------------------------------------------

def top_pages(spark, data_dir):
    return pages.top_pages(*_t(spark, data_dir, V))


def approx_top_pages(spark, data_dir):
    return pages.approx_top_pages(*_t(spark, data_dir, V))


def session_first_view(spark, data_dir):
    return pages.session_first_view(*_t(spark, data_dir, V))


def entry_pages(spark, data_dir):
    return pages.entry_pages(*_t(spark, data_dir, V))


def bounced_sessions(spark, data_dir):
    return pages.bounced_sessions(*_t(spark, data_dir, V))


def bounce_rate(spark, data_dir):
    return pages.bounce_rate(*_t(spark, data_dir, V))


def lander_first_seen(spark, data_dir):
    return pages.lander_first_seen(*_t(spark, data_dir, V))


def page_first_seen_all(spark, data_dir):
    return pages.page_first_seen_all(*_t(spark, data_dir, V))


def experiment_first_view(spark, data_dir):
    return pages.experiment_first_view(*_t(spark, data_dir, S, V))


def experiment_landing_page(spark, data_dir):
    return pages.experiment_landing_page(*_t(spark, data_dir, S, V))


def experiment_bounces(spark, data_dir):
    return pages.experiment_bounces(*_t(spark, data_dir, S, V))


def landing_page_test(spark, data_dir):
    return pages.landing_page_test(*_t(spark, data_dir, S, V))


def session_view_counts(spark, data_dir):
    return pages.session_view_counts(*_t(spark, data_dir, S, V))


def session_landing_views(spark, data_dir):
    return pages.session_landing_views(*_t(spark, data_dir, S, V))


def landing_page_trend(spark, data_dir):
    return pages.landing_page_trend(*_t(spark, data_dir, S, V))


def landing_page_weekly_bounce(spark, data_dir):
    return pages.landing_page_weekly_bounce(*_t(spark, data_dir, S, V))


def landing_page_conversion(spark, data_dir):
    return pages.landing_page_conversion(*_t(spark, data_dir, S, V, O))


def exit_pages(spark, data_dir):
    return pages.exit_pages(*_t(spark, data_dir, V))


# Funnels ---------------------------------------------------------------------------

def session_funnel_flags(spark, data_dir):
    return funnels.session_funnel_flags(*_t(spark, data_dir, S, V))


def conversion_funnel(spark, data_dir):
    return funnels.conversion_funnel(*_t(spark, data_dir, S, V))


def weekly_site_funnel(spark, data_dir):
    return funnels.weekly_site_funnel(*_t(spark, data_dir, S, V))


def channel_device_funnel(spark, data_dir):
    return funnels.channel_device_funnel(*_t(spark, data_dir, S, V))


def billing_variant_exposures(spark, data_dir):
    return funnels.billing_variant_exposures(*_t(spark, data_dir, V, O))


def billing_page_test(spark, data_dir):
    return funnels.billing_page_test(*_t(spark, data_dir, V, O))


def product_page_views(spark, data_dir):
    return funnels.product_page_views(*_t(spark, data_dir, V))


def later_pages_by_product(spark, data_dir):
    """Product page views paired with later views of their visit, counted per row."""
    return funnels.views_after_product(*_t(spark, data_dir, V))


def product_funnel_counts(spark, data_dir):
    return funnels.product_funnel_counts(*_t(spark, data_dir, V))


def product_funnel_rates(spark, data_dir):
    return funnels.product_funnel_rates(*_t(spark, data_dir, V))


def product_funnel_all(spark, data_dir):
    return funnels.product_funnel_all(*_t(spark, data_dir, V))


# Paths -----------------------------------------------------------------------------

def anchor_view_periods(spark, data_dir):
    return paths.anchor_view_periods(*_t(spark, data_dir, V))


def session_next_view(spark, data_dir):
    return paths.session_next_view(*_t(spark, data_dir, V))


def session_next_page(spark, data_dir):
    return paths.session_next_page(*_t(spark, data_dir, V))


def next_page_paths(spark, data_dir):
    return paths.next_page_paths(*_t(spark, data_dir, V))


def next_page_paths_monthly(spark, data_dir):
    return paths.next_page_paths_monthly(*_t(spark, data_dir, V))


def session_click_paths(spark, data_dir):
    return paths.session_click_paths(*_t(spark, data_dir, V))


def click_path_segments(spark, data_dir):
    return paths.click_path_segments(*_t(spark, data_dir, V))


def page_transition_counts(spark, data_dir):
    return paths.page_transition_counts(*_t(spark, data_dir, V))


# Sales -----------------------------------------------------------------------------

def monthly_sales(spark, data_dir):
    return sales.monthly_sales(*_t(spark, data_dir, O))


def order_lag_by_month(spark, data_dir):
    return sales.order_lag_by_month(*_t(spark, data_dir, S, O))


def monthly_product_sales(spark, data_dir):
    return sales.monthly_product_sales(*_t(spark, data_dir, O))


def product_launch_trend(spark, data_dir):
    return sales.product_launch_trend(*_t(spark, data_dir, S, O))


def product_first_seen(spark, data_dir):
    return sales.product_first_seen(*_t(spark, data_dir, V))


def cross_sell_counts(spark, data_dir):
    return sales.cross_sell_counts(*_t(spark, data_dir, O, I))


def cross_sell_rates(spark, data_dir):
    return sales.cross_sell_rates(*_t(spark, data_dir, O, I))


def order_basket_monthly(spark, data_dir):
    return sales.order_basket_monthly(*_t(spark, data_dir, O, I))


def product_line_sales_monthly(spark, data_dir):
    return sales.product_line_sales_monthly(*_t(spark, data_dir, I))


def cross_sell_by_quarter(spark, data_dir):
    return sales.cross_sell_by_quarter(*_t(spark, data_dir, O, I))


# Streams ---------------------------------------------------------------------------

def weekly_sessions_by_device_stream(spark, data_dir):
    """Stream visits into the weekly device table and return the table."""
    out = fresh_dir(spark, "weekly_sessions_by_device_stream")
    streams.WEEKLY_SESSIONS_BY_DEVICE.run(spark, table_path(data_dir, S), out)
    return streams.WEEKLY_SESSIONS_BY_DEVICE.result(spark, out)


def top_pages_stream(spark, data_dir):
    """Stream page views into the per-URL table and return the table."""
    out = fresh_dir(spark, "top_pages_stream")
    streams.run_top_pages(spark, table_path(data_dir, V), out)
    return streams.top_pages_result(spark, out)


def monthly_sales_stream(spark, data_dir):
    """Stream orders into the monthly sales table and return the table."""
    out = fresh_dir(spark, "monthly_sales_stream")
    streams.MONTHLY_SALES.run(spark, table_path(data_dir, O), out)
    return streams.MONTHLY_SALES.result(spark, out)


def session_funnel_stream(spark, data_dir):
    """Stream page views into the per-visit funnel table and return the table."""
    out = fresh_dir(spark, "session_funnel_stream")
    streams.VISIT_FUNNEL_FLAGS.run(spark, table_path(data_dir, V), out)
    return streams.VISIT_FUNNEL_FLAGS.result(spark, out)


def product_refund_rates(spark, data_dir):
    return sales.product_refund_rates(*_t(spark, data_dir, I, R))


def order_reconciliation(spark, data_dir):
    """Reconcile orders; refunds of unknown lines are written below the work folder."""
    orders, items, refunds, views = _t(spark, data_dir, O, I, R, V)
    sales.stray_refunds(items, refunds).write.parquet(fresh_dir(spark, "stray_refunds"))
    return sales.order_reconciliation(orders, items, refunds, views)


# Users -----------------------------------------------------------------------------

def repeat_visit_conversion(spark, data_dir):
    return users.repeat_visit_conversion(*_t(spark, data_dir, S, U, O))


def acquisition_cohorts(spark, data_dir):
    return users.acquisition_cohorts(*_t(spark, data_dir, S, U, O))


def channel_attribution(spark, data_dir):
    return users.channel_attribution(*_t(spark, data_dir, S, U, O))


def abandoned_carts(spark, data_dir):
    return users.abandoned_carts(*_t(spark, data_dir, V, O, U))


def purchase_propensity(spark, data_dir):
    return propensity.purchase_propensity(*_t(spark, data_dir, S, V, O))


def user_summary(spark, data_dir):
    """Write the user table and return it."""
    return _written(spark, "user_summary", users.user_summary(*_t(spark, data_dir, S, U, O, I, R)))


def user_journeys(spark, data_dir):
    return journeys.user_journeys(*_t(spark, data_dir, S, U, O))


def channel_removal_effect(spark, data_dir):
    return journeys.channel_removal_effect(*_t(spark, data_dir, S, U, O))


# Pages, paths and tests in depth ---------------------------------------------------

def ordered_funnel(spark, data_dir):
    return funnels.ordered_funnel(*_t(spark, data_dir, S, V))


def ab_test_confidence(spark, data_dir):
    return experiments.ab_test_confidence(*_t(spark, data_dir, S, V, O))


def page_reach(spark, data_dir):
    """Write the daily bitmaps of visits and users per page, and count reach from them."""
    folder = fresh_dir(spark, "page_reach")
    return pages.page_reach(write_daily_reach(*_t(spark, data_dir, V, U), folder))


def page_exit_cost(spark, data_dir):
    return pages.page_exit_cost(*_t(spark, data_dir, V))


def common_page_paths(spark, data_dir):
    return paths.common_page_paths(*_t(spark, data_dir, V))


def conversion_stream(spark, data_dir):
    """Stream visits and orders into the weekly conversion table, write it and return it."""
    out = fresh_dir(spark, "conversion_stream")
    streams.run_conversion(spark, table_path(data_dir, S), table_path(data_dir, O), out)
    return _written(spark, "weekly_conversion", streams.conversion_result(spark, out))
