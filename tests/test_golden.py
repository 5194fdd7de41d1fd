"""Reports on the hand-built fixture, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import funnels, pages, paths, sales, traffic
from tests import fixture_tables as fx
from tests.compare import rows_of

D = dt.date
T = dt.datetime
M = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return fx.build(spark)


def check(df, expected):
    assert rows_of(df.collect()) == rows_of(expected)


def test_traffic_sources_sorted_ascending(t):
    s, *_ = t
    got = traffic.traffic_sources(s).collect()
    assert [tuple(r) for r in got] == [(None, None, None, 1),
                                       ("gsearch", "nonbrand", "https://g.example", 2)]


def test_source_conversion(t):
    s, v, o, *_ = t
    check(traffic.source_conversion(s, o), [(2, 1, 0.5)])


def test_weekly_paid_sessions_run_sunday_to_saturday(t):
    check(traffic.weekly_paid_sessions(t[0]),
          [(D(2012, 3, 31), 1), (D(2012, 4, 1), 1), (D(2012, 4, 30), 1)])


def test_device_conversion_has_no_source_filter(t):
    s, v, o, *_ = t
    check(traffic.device_conversion(s, o), [("desktop", 3, 2, 0.6667), ("mobile", 1, 0, 0.0)])


def test_weekly_sessions_by_device(t):
    check(traffic.weekly_sessions_by_device(t[0]),
          [(D(2012, 3, 31), 1, 0), (D(2012, 4, 1), 1, 1), (D(2012, 4, 30), 1, 0)])


def test_top_pages_descending(t):
    got = pages.top_pages(t[1]).collect()
    assert [tuple(r) for r in got] == [("/home", 3), ("/billing", 2), ("/products", 1)]


def test_entry_pages(t):
    check(pages.entry_pages(t[1]), [("/home", 4), ("/products", 1)])


def test_bounce_rate_judged_on_whole_visit(t):
    check(pages.bounce_rate(t[1]), [(5, 2, 0.4)])


def test_lander_first_seen(t):
    check(pages.lander_first_seen(t[1]), [(T(2012, 6, 19, 1), 23504)])


def test_landing_page_test_threshold_is_strict(t):
    s, v, *_ = t
    check(pages.landing_page_test(s, v), [("/products", 1, 0, 0.0), ("/home", 1, 0, 0.0),
                                          ("/lander-1", 1, 1, 1.0)])


def test_landing_page_trend_counts_any_view(t):
    s, v, *_ = t
    check(pages.landing_page_trend(s, v),
          [(D(2012, 6, 11), 0.0, 1, 0), (D(2012, 6, 19), 0.0, 1, 1),
           (D(2012, 6, 24), 0.5, 0, 2), (D(2012, 8, 10), 0.0, 0, 1)])


def test_conversion_funnel_is_unordered(t):
    s, v, *_ = t
    check(funnels.conversion_funnel(s, v),
          [(3, 2, 1, 2, 1, 1, 1, 0.6667, 0.5, 2.0, 0.5, 1.0, 1.0)])


def test_billing_page_test_has_no_time_bounds(t):
    s, v, o, *_ = t
    check(funnels.billing_page_test(v, o), [("/billing", 4, 5, 1.25), ("/billing-2", 2, 2, 1.0)])


def test_monthly_sales(t):
    check(sales.monthly_sales(t[2]), [(2012, 3, 1, M("50.00"), M("30.00")),
                                      (2012, 5, 1, M("50.00"), M("30.00")),
                                      (2012, 8, 1, M("49.99"), M("30.49"))])


def test_product_launch_trend_by_visit_month(t):
    s, v, o, *_ = t
    check(sales.product_launch_trend(s, o),
          [(2012, 4, 1, 0.5, 25.0, 1, 0), (2012, 6, 0, 0.0, None, 0, 0),
           (2012, 8, 1, 0.3333, 16.663333, 1, 0), (2013, 1, 2, 2.0, 335.0, 1, 1),
           (2013, 2, 0, 0.0, None, 0, 0)])


def test_next_page_paths(t):
    check(paths.next_page_paths(t[1]),
          [("A.Pre_Product_2", 1, 1, 1.0, 0, 0.0, 0, 0.0),
           ("B.Post_Product_2", 2, 1, 0.5, 0, 0.0, 1, 0.5)])


def test_product_first_seen(t):
    check(sales.product_first_seen(t[1]), [(T(2013, 1, 6, 0, 1),)])


def test_product_funnel_counts_and_rates(t):
    check(funnels.product_funnel_counts(t[1]),
          [("lovebear", 1, 1, 1, 1, 1), ("mrfuzzy", 2, 1, 1, 1, 1)])
    check(funnels.product_funnel_rates(t[1]),
          [("lovebear", 1.0, 1.0, 1.0, 1.0), ("mrfuzzy", 0.5, 1.0, 1.0, 1.0)])


def test_cross_sell(t):
    s, v, o, items, _ = t
    check(sales.cross_sell_counts(o, items), [(1, 1, 0, 1, 0), (2, 1, 0, 0, 0)])
    check(sales.cross_sell_rates(o, items), [(1, 0.25, 0.0, 0.25, 0.0), (2, 1.0, 0.0, 0.0, 0.0)])


# Variations ------------------------------------------------------------------------

def test_empty_tables(spark):
    s, v, o, items, _ = fx.build(spark, [], [], [], [])
    check(traffic.source_conversion(s, o), [(0, 0, None)])
    check(pages.bounce_rate(v), [(0, 0, None)])
    check(funnels.conversion_funnel(s, v), [(0,) * 7 + (None,) * 6])
    check(pages.lander_first_seen(v), [(None, None)])
    check(sales.product_first_seen(v), [(None,)])
    assert traffic.weekly_paid_sessions(s).count() == 0
    assert sales.cross_sell_counts(o, items).count() == 0


def test_entry_view_is_chosen_by_id_not_time(spark):
    swapped = [(1, "2012-03-31 10:01:00", 1, "/home"), (2, "2012-03-31 10:00:00", 1, "/billing")]
    _, v, *_ = fx.build(spark, pageviews=swapped + fx.PAGEVIEWS[2:])
    check(pages.entry_pages(v), [("/home", 4), ("/products", 1)])


def test_unknown_cost_drops_margin_not_revenue(spark):
    orders = [fx.ORDERS[0][:5] + (None,)] + fx.ORDERS[1:]
    _, _, o, *_ = fx.build(spark, orders=orders)
    got = {(r.yr, r.mo): r for r in sales.monthly_sales(o).collect()}
    assert got[(2012, 3)].total_revenue == M("50.00") and got[(2012, 3)].total_margin is None


def test_untimed_views_are_ignored_by_first_seen(spark):
    views = [(i, None if i == 23504 else t, s, u) for i, t, s, u in fx.PAGEVIEWS]
    _, v, *_ = fx.build(spark, pageviews=views)
    check(pages.lander_first_seen(v), [(T(2012, 6, 24), 23507)])


# Per-visit tables -------------------------------------------------------------------

def test_bounced_sessions_have_one_view_over_their_whole_life(t):
    check(pages.bounced_sessions(t[1]), [(2, 1), (3, 1)])


def test_experiment_tables_start_after_the_first_test_view(t):
    s, v, *_ = t
    check(pages.experiment_first_view(s, v), [(6, 23505), (7, 23506), (8, 23508)])
    check(pages.experiment_landing_page(s, v),
          [(6, "/products"), (7, "/home"), (8, "/lander-1")])
    check(pages.experiment_bounces(s, v), [(8, 1)])


def test_next_views_follow_the_first_anchor_of_each_period(t):
    check(paths.session_next_view(t[1]), [("A.Pre_Product_2", 12, 23520),
                                          ("B.Post_Product_2", 12, 23521),
                                          ("B.Post_Product_2", 13, None)])
    check(paths.session_next_page(t[1]), [("A.Pre_Product_2", 12, "/products"),
                                          ("B.Post_Product_2", 12, "/the-forever-love-bear"),
                                          ("B.Post_Product_2", 13, None)])


def test_exit_pages_and_single_view_visits(t):
    check(pages.exit_pages(t[1]),
          [("/billing", 2, 0), ("/home", 1, 1), ("/products", 4, 1), ("/lander-1", 2, 1),
           ("/thank-you-for-your-order", 2, 0), ("/billing-2", 1, 0)])
