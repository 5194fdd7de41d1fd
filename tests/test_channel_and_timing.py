"""Channel, funnel-by-channel, visit-timing, order-lag and basket reports on the hand-built
fixture, with expected rows worked out by hand. Extra visits, views and orders below
are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shoplens.plans import funnels, sales, traffic
from tests import fixture_tables as fx
from tests.compare import rows_of

# A repeated copy of visit 1 must not count twice.
SESSIONS = fx.SESSIONS + [fx.SESSIONS[0]]


def check(df, expected):
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.fixture(scope="module")
def t(spark):
    return fx.build(spark, sessions=SESSIONS)


def test_channel_group_monthly(spark):
    extra = [
        (14, "2013-02-02 10:00:00", None, None, "https://g.example", "desktop"),
        (15, "2013-02-03 10:00:00", "socialbook", "pilot", None, "mobile"),
        # Campaign spelled with another case: compared as stored, so not "nonbrand".
        (16, "2013-02-04 10:00:00", "gsearch", "Nonbrand", "https://g.example", "desktop"),
    ]
    s, _, o, *_ = fx.build(spark, sessions=SESSIONS + extra)
    check(traffic.channel_group_monthly(s, o), [
        (2012, 3, "paid_nonbrand", 1, 1, 1.0),
        (2012, 4, "paid_nonbrand", 2, 1, 0.5),
        (2012, 4, "direct_type_in", 1, 0, 0.0),
        (2012, 6, "paid_nonbrand", 4, 0, 0.0),
        (2012, 8, "paid_nonbrand", 3, 1, 0.3333),
        (2013, 1, "paid_brand", 1, 2, 2.0),
        (2013, 2, "direct_type_in", 1, 0, 0.0),
        (2013, 2, "organic_search", 1, 0, 0.0),
        (2013, 2, "paid_social", 1, 0, 0.0),
        (2013, 2, "other_paid", 1, 0, 0.0),
    ])


def test_weekday_hour_sessions(t):
    s, *_ = t
    # (weekday 1 = Sunday, hour, visits, dates of that weekday with a visit, average)
    check(traffic.weekday_hour_sessions(s), [
        (7, 10, 2, 4, 0.5), (1, 0, 1, 2, 0.5), (2, 9, 1, 4, 0.25), (2, 23, 2, 4, 0.5),
        (3, 1, 1, 1, 1.0), (7, 23, 2, 4, 0.5), (2, 12, 1, 4, 0.25), (1, 8, 1, 2, 0.5),
        (6, 10, 2, 2, 1.0),
    ])


def test_channel_device_funnel_is_unordered_and_ignores_unknown_visits(spark):
    views = fx.PAGEVIEWS + [(99001, "2012-08-10 10:00:00", 77, "/cart"), fx.PAGEVIEWS[-1]]
    s, v, *_ = fx.build(spark, sessions=SESSIONS, pageviews=views)
    check(funnels.channel_device_funnel(s, v), [
        ("gsearch", "nonbrand", "desktop", 6, 3, 1, 2, 1, 4, 1,
         0.5, 0.3333, 2.0, 0.5, 4.0, 0.25),
        ("gsearch", "nonbrand", "mobile", 4, 1, 0, 0, 0, 0, 0,
         0.25, 0.0, None, None, None, None),
        (None, None, "desktop", 1, 1, 0, 0, 0, 0, 0, 1.0, 0.0, None, None, None, None),
        (None, None, "mobile", 1, 1, 1, 1, 0, 0, 0, 1.0, 1.0, 1.0, 0.0, None, None),
        ("bsearch", "brand", "desktop", 1, 1, 1, 1, 1, 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ])


def test_order_lag_by_month(spark):
    extra = [
        (6, "2013-01-20 12:00:00", 99, 1, "10.00", "4.00"),   # visit unknown
        (7, "2013-02-01 09:59:30", 13, 1, "10.00", "4.00"),   # before its visit started
        (8, "2012-04-02 10:00:01", 3, 1, "10.00", "4.00"),    # one second past an hour
    ]
    s, _, o, *_ = fx.build(spark, sessions=SESSIONS, orders=fx.ORDERS + extra)
    check(sales.order_lag_by_month(s, o), [
        (2012, 3, 1, 1, 5.0, 5.0, 0),
        (2012, 4, 1, 1, 60.02, 60.02, 1),
        (2012, 5, 1, 1, 6.0, 6.0, 0),
        (2012, 8, 1, 1, 6.0, 6.0, 0),
        (2013, 1, 3, 2, 8.5, 9.0, 0),
        (2013, 2, 1, 1, -0.5, -0.5, 0),
    ])


def test_order_lag_without_matched_visits_is_null(spark):
    s, _, o, *_ = fx.build(spark, sessions=[], orders=fx.ORDERS[:1])
    check(sales.order_lag_by_month(s, o), [(2012, 3, 1, 0, None, None, 0)])


def test_order_basket_monthly(spark):
    orders = fx.ORDERS + [
        (6, "2013-01-20 12:00:00", 13, 1, "10.00", "4.00"),   # no lines at all
        (7, "2012-08-20 12:00:00", 11, 1, "0.02", "0.01"),    # average lands on a half cent
    ]
    lines = fx.ORDER_LINES + [(99, 2, 0)]                      # line of an unknown order
    _, _, o, i, _ = fx.build(spark, sessions=SESSIONS, orders=orders, lines=lines)
    # Every fixture line is priced 10.00; orders 4 and 5 hold five add-on lines between them.
    check(sales.order_basket_monthly(o, i), [
        (2012, 3, 1, 1, 1.0, 50.0, 0, 0.0, Decimal("0.00")),
        (2012, 5, 1, 1, 1.0, 50.0, 0, 0.0, Decimal("0.00")),
        (2012, 8, 2, 1, 0.5, 25.01, 0, 0.0, Decimal("0.00")),
        (2013, 1, 3, 7, 2.3333, 115.0, 2, 0.6667, Decimal("50.00")),
    ])


def test_order_basket_monthly_without_lines(spark):
    _, _, o, i, _ = fx.build(spark, sessions=SESSIONS, orders=fx.ORDERS[:1], lines=[])
    check(sales.order_basket_monthly(o, i), [(2012, 3, 1, 0, 0.0, 50.0, 0, 0.0, Decimal("0.00"))])


def test_product_line_sales_monthly(spark):
    lines = fx.ORDER_LINES + [(99, 2, 0)]                      # line of an unknown order
    _, _, _, i, _ = fx.build(spark, sessions=SESSIONS, lines=lines)
    # Lines carry their order's time (2012-01-01 for the unknown order), 10.00 and 4.00 each.
    check(sales.product_line_sales_monthly(i), [
        (2012, 1, 2, 1, 0, 1, Decimal("10.00"), Decimal("6.00")),
        (2012, 3, 1, 1, 1, 0, Decimal("10.00"), Decimal("6.00")),
        (2012, 5, 1, 1, 1, 0, Decimal("10.00"), Decimal("6.00")),
        (2012, 8, 1, 1, 1, 0, Decimal("10.00"), Decimal("6.00")),
        (2013, 1, 1, 4, 1, 3, Decimal("40.00"), Decimal("24.00")),
        (2013, 1, 2, 1, 1, 0, Decimal("10.00"), Decimal("6.00")),
        (2013, 1, 3, 1, 0, 1, Decimal("10.00"), Decimal("6.00")),
        (2013, 1, 5, 1, 0, 1, Decimal("10.00"), Decimal("6.00")),
    ])
