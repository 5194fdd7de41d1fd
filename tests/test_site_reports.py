"""Funnel, landing-page, channel and sales reports over the whole history, with expected rows
worked out by hand. The log is the hand-built fixture plus a repeated visit, a repeated view
and an untimed view of an unknown visit, all made up for the tests."""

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
FUZZY, BEAR, THANKS = "/the-original-mr-fuzzy", "/the-forever-love-bear", "/thank-you-for-your-order"
PAID = ("gsearch", "nonbrand")
UNPAID = (None, None)


@pytest.fixture(scope="module")
def t(spark):
    return fx.build(spark, sessions=fx.SESSIONS + [fx.SESSIONS[0]],
                    pageviews=fx.PAGEVIEWS + [fx.PAGEVIEWS[0], (0, None, 99, "/cart")])


def check(df, expected):
    assert rows_of(df.collect()) == rows_of(expected)


def test_funnel_flags_include_visits_without_views(t):
    check(funnels.session_funnel_flags(t[0], t[1]),
          [(9, 0, 0, 0, 0, 0, 0), (10, 1, 1, 1, 1, 1, 1), (11, 1, 0, 1, 0, 0, 0)])


def test_weekly_site_funnel_ignores_unknown_visits(t):
    check(funnels.weekly_site_funnel(t[0], t[1]), [
        (D(2012, 3, 25), 1, 0, 0, 0, 0, 1, 0), (D(2012, 4, 1), 2, 1, 0, 0, 0, 0, 0),
        (D(2012, 4, 29), 1, 0, 0, 0, 0, 1, 0), (D(2012, 6, 10), 1, 1, 0, 0, 0, 0, 0),
        (D(2012, 6, 17), 2, 1, 0, 0, 0, 0, 0), (D(2012, 6, 24), 1, 0, 0, 0, 0, 0, 0),
        (D(2012, 8, 5), 3, 2, 1, 2, 1, 2, 1), (D(2012, 12, 30), 1, 1, 1, 1, 1, 1, 1),
        (D(2013, 1, 27), 1, 1, 1, 1, 0, 0, 0)])


def test_product_funnel_counts_only_later_steps(t):
    # Visit 13 had its cart view before the product page.
    check(funnels.product_funnel_all(t[1]), [(FUZZY, 3, 2, 2, 2, 2, 0.6667, 1.0, 1.0, 1.0),
                                             (BEAR, 1, 1, 1, 1, 1, 1.0, 1.0, 1.0, 1.0)])


def test_product_page_views(t):
    check(funnels.product_page_views(t[1]),
          [(12, 23521, BEAR), (12, 23522, FUZZY), (13, 23529, FUZZY)])


def test_billing_exposures_pair_with_every_order_of_the_visit(t):
    check(funnels.billing_variant_exposures(t[1], t[2]), [
        ("/billing", 1, 1), ("/billing", 4, 2), ("/billing", 10, 3), ("/billing-2", 11, None),
        ("/billing", 12, 4), ("/billing", 12, 5), ("/billing-2", 12, 4), ("/billing-2", 12, 5)])


def test_first_view_and_view_counts_of_visits(t):
    check(pages.session_first_view(t[1]), [(1, 1), (2, 3), (3, 4), (4, 5), (5, 7)])
    check(pages.session_view_counts(t[0], t[1]), [
        (5, 7, 2), (6, 23504, 2), (7, 23506, 2), (8, 23508, 1), (9, None, 0), (10, 23509, 7),
        (11, 23516, 3)])


def test_pages_first_seen_skip_untimed_views(t):
    check(pages.page_first_seen_all(t[1]), [
        ("/home", T(2012, 3, 31, 10), 1), ("/billing", T(2012, 3, 31, 10, 1), 2),
        ("/products", T(2012, 4, 2, 9), 4), ("/lander-1", T(2012, 6, 19, 1), 23504),
        (FUZZY, T(2012, 8, 10, 10, 2), 23511), ("/cart", T(2012, 8, 10, 10, 3), 23512),
        ("/shipping", T(2012, 8, 10, 10, 4), 23513), (THANKS, T(2012, 8, 10, 10, 6), 23515),
        ("/billing-2", T(2012, 8, 11, 10, 2), 23518), (BEAR, T(2013, 1, 6, 0, 1), 23521)])


def test_weekly_bounces_per_landing_page(t):
    check(pages.landing_page_weekly_bounce(t[0], t[1]), [
        (D(2012, 3, 25), "/home", 1, 0, 0.0), (D(2012, 4, 1), "/home", 1, 1, 1.0),
        (D(2012, 4, 1), "/products", 1, 1, 1.0), (D(2012, 4, 29), "/home", 1, 0, 0.0),
        (D(2012, 6, 10), "/home", 1, 0, 0.0), (D(2012, 6, 17), "/lander-1", 1, 0, 0.0),
        (D(2012, 6, 17), "/home", 1, 0, 0.0), (D(2012, 6, 24), "/lander-1", 1, 1, 1.0),
        (D(2012, 8, 5), "/lander-1", 1, 0, 0.0), (D(2012, 8, 5), "/cart", 1, 0, 0.0),
        (D(2012, 12, 30), "/products", 1, 0, 0.0), (D(2013, 1, 27), "/cart", 1, 0, 0.0)])


def test_landing_page_conversion(t):
    check(pages.landing_page_conversion(t[0], t[1], t[2]), [
        ("/home", 5, 2, M("100.00"), 0.4, 20.0), ("/products", 2, 2, M("335.00"), 1.0, 167.5),
        ("/lander-1", 3, 1, M("49.99"), 0.3333, 16.663333),
        ("/cart", 2, 0, M("0.00"), 0.0, 0.0)])


def test_click_paths_follow_view_ids(t):
    check(paths.session_click_paths(t[1]), [
        (1, ["/home", "/billing"], 2), (2, ["/home"], 1), (3, ["/products"], 1),
        (4, ["/home", "/billing"], 2), (5, ["/home", "/products"], 2),
        (6, ["/lander-1", "/products"], 2), (7, ["/home", "/lander-1"], 2), (8, ["/lander-1"], 1),
        (10, ["/lander-1", "/products", FUZZY, "/cart", "/shipping", "/billing", THANKS], 7),
        (11, ["/cart", "/products", "/billing-2"], 3),
        (12, ["/products", "/products", BEAR, FUZZY, "/cart", "/shipping", "/billing",
              "/billing-2", THANKS], 9),
        (13, ["/cart", FUZZY, "/products"], 3), (99, ["/cart"], 1)])


def test_monthly_next_pages_follow_the_first_anchor_of_the_month(t):
    check(paths.next_page_paths_monthly(t[1]), [
        (2012, 4, None, 1), (2012, 6, None, 2), (2012, 8, FUZZY, 1), (2012, 8, "/billing-2", 1),
        (2013, 1, "/products", 1), (2013, 2, None, 1)])


def test_weekly_sessions_by_channel(t):
    check(traffic.weekly_sessions_by_channel(t[0]), [
        (D(2012, 3, 25), *PAID, "desktop", 1), (D(2012, 4, 1), *PAID, "mobile", 1),
        (D(2012, 4, 1), *UNPAID, "desktop", 1), (D(2012, 4, 29), *PAID, "desktop", 1),
        (D(2012, 6, 10), *PAID, "mobile", 1), (D(2012, 6, 17), *PAID, "desktop", 1),
        (D(2012, 6, 17), *PAID, "mobile", 1), (D(2012, 6, 24), *PAID, "desktop", 1),
        (D(2012, 8, 5), *PAID, "mobile", 1), (D(2012, 8, 5), *PAID, "desktop", 2),
        (D(2012, 12, 30), "bsearch", "brand", "desktop", 1),
        (D(2013, 1, 27), *UNPAID, "mobile", 1)])


def test_monthly_conversion_by_channel(t):
    none = (0, M("0.00"), 0.0, 0.0)
    check(traffic.monthly_conversion_by_channel(t[0], t[2]), [
        (2012, 3, *PAID, "desktop", 1, 1, M("50.00"), 1.0, 50.0),
        (2012, 4, *PAID, "mobile", 1, *none), (2012, 4, *UNPAID, "desktop", 1, *none),
        (2012, 4, *PAID, "desktop", 1, 1, M("50.00"), 1.0, 50.0),
        (2012, 6, *PAID, "mobile", 2, *none), (2012, 6, *PAID, "desktop", 2, *none),
        (2012, 8, *PAID, "mobile", 1, *none),
        (2012, 8, *PAID, "desktop", 2, 1, M("49.99"), 0.5, 24.995),
        (2013, 1, "bsearch", "brand", "desktop", 1, 2, M("335.00"), 2.0, 335.0),
        (2013, 2, *UNPAID, "mobile", 1, *none)])


def test_monthly_product_sales(t):
    check(sales.monthly_product_sales(t[2]), [
        (2012, 3, 1, 1, M("50.00"), M("30.00")), (2012, 5, 1, 1, M("50.00"), M("30.00")),
        (2012, 8, 1, 1, M("49.99"), M("30.49")), (2013, 1, 2, 1, M("160.00"), M("97.50")),
        (2013, 1, 1, 1, M("175.00"), M("110.00"))])


def test_quarterly_cross_sales_count_repeated_lines_once(t):
    check(sales.cross_sell_by_quarter(t[2], t[3]), [
        (2012, 1, 1, 1, 0, 0, 0, 0, 0, 0), (2012, 2, 1, 1, 0, 0, 0, 0, 0, 0),
        (2012, 3, 1, 1, 0, 0, 0, 0, 0, 0), (2013, 1, 2, 1, 1, 1, 0, 0, 0, 0),
        (2013, 1, 1, 1, 1, 1, 0, 1, 0, 1)])


def _log(spark, sessions, views):
    """Rows made up for the test; each table's first row is repeated."""
    return fx.build(spark, sessions=sessions + sessions[:1], pageviews=views + views[:1])[:2]


def test_session_landing_views(spark):
    sessions = [(1, "2012-06-01 00:00:00", *PAID, None, None),
                (2, "2012-08-30 23:59:59", *PAID, None, None),
                (3, "2012-08-31 00:00:00", *PAID, None, None),
                (4, "2012-07-01 00:00:00", "gsearch", "brand", None, None)]
    views = [(10, "2012-06-01 00:00:00", 1, "/home"), (11, None, 1, "/lander-1"),
             (12, "2012-06-01 00:02:00", 1, "/home?gclid=7"), (13, "2012-06-01 00:03:00", 1, "/home"),
             (20, "2012-08-30 23:59:59", 2, "/products"), (21, "2013-01-01 00:00:00", 2, "/lander-1"),
             (30, "2012-08-31 00:00:00", 3, "/home"), (40, "2012-07-01 00:00:00", 4, "/home")]
    check(pages.session_landing_views(*_log(spark, sessions, views)), [
        (1, 10, 4, "/home", T(2012, 6, 1)), (1, 10, 4, "/lander-1", None),
        (1, 10, 4, "/home", T(2012, 6, 1, 0, 3)), (2, 20, 2, "/lander-1", T(2013, 1, 1))])


def test_anchor_view_periods(spark):
    views = [(10, "2012-10-06 00:00:01", 1, "/products"), (11, None, 1, "/products"),
             (12, "2012-10-06 00:00:00", 1, "/products"), (13, "2013-01-05 23:59:59", 1, "/products"),
             (14, "2013-01-06 00:00:00", 2, "/products"), (15, "2013-04-05 23:59:59", 2, "/products"),
             (16, "2013-04-06 00:00:00", 2, "/products"), (17, "2013-02-01 00:00:00", 2, "/products/"),
             (18, "2013-02-01 00:00:00", 2, "/products?gclid=7")]
    before, after = "A.Pre_Product_2", "B.Post_Product_2"
    check(paths.anchor_view_periods(_log(spark, fx.SESSIONS, views)[1]),
          [(1, 10, before), (1, 13, before), (2, 14, after), (2, 15, after)])
