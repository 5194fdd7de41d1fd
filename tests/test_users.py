"""User, refund and cart reports: hand-worked rows, and brute force with a hot user. All
visits, users and orders are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplens.plans import propensity, sales, users
from shoplens.plans.paths import click_path_segments
from shoplens.sources.schemas import SCHEMAS


def _table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _day(month, day=1, year=2013):
    return dt.datetime(year, month, day, 12)


@pytest.fixture(scope="module")
def shop(spark):
    """User 7 visits in January (1), February (2) and March (3); user 8 in February (4);
    visit 5 has no user row and visit 6 a NULL user. Visit 99 is unknown."""
    visits = [(1, _day(1), "g", "x", None, "desktop"), (2, _day(2), None, None, None, "mobile"),
              (3, _day(3), "b", "y", None, "desktop"), (4, _day(2), "g", "x", None, None),
              (5, _day(3), "g", "x", None, None), (6, _day(3), "z", None, None, None)]
    owners = [(1, 7), (2, 7), (3, 7), (4, 8), (6, None), (99, 8), (1, 7)]
    orders = [(10, _day(2), 2, 1, D("10.00"), None), (11, _day(3), 3, 1, D("30.00"), None),
              (12, _day(3), 5, 1, D("5.00"), None), (13, _day(3), 99, 1, D("1.00"), None)]
    return (_table(spark, "website_sessions", visits + visits[:2]),
            _table(spark, "session_users", owners), _table(spark, "web_orders", orders))


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_repeat_visit_conversion(shop):
    assert _rows(users.repeat_visit_conversion(*shop)) == {
        ("first", 2, 0, 0.0, 0.0), ("repeat", 2, 2, 1.0, 20.0), (None, 2, 1, 0.5, 2.5)}


def test_acquisition_cohorts(shop):
    assert _rows(users.acquisition_cohorts(*shop)) == {
        (2013, 1, 0, 1, 1, 1.0, 0, D("0.00")), (2013, 1, 1, 1, 1, 1.0, 1, D("10.00")),
        (2013, 1, 2, 1, 1, 1.0, 1, D("30.00")), (2013, 2, 0, 1, 1, 1.0, 0, D("0.00"))}


def test_channel_attribution(shop):
    got = {r[:2]: r[2:] for r in map(tuple, users.channel_attribution(*shop).collect())}
    assert set(got) == {("g", "x"), (None, None), ("b", "y"), ("z", None)}
    third = 1 / 3
    assert got["g", "x"] == pytest.approx((3, D(45), 1, D(5), 1.5 + third, 20.0))
    assert got[None, None] == pytest.approx((0, D(0), 1, D(10), 0.5 + third, 15.0))
    assert got["b", "y"] == pytest.approx((0, D(0), 1, D(30), third, 10.0))
    assert got["z", None] == (0, D(0), 0, D(0), 0.0, 0.0)


def test_channel_attribution_with_a_hot_user(spark):
    rnd = random.Random(3)
    visits = [(i, _day(1, rnd.randint(1, 9)) + dt.timedelta(minutes=rnd.randint(0, 5)),
               rnd.choice("ab"), None, None, None) for i in range(400)]
    owners = {v[0]: 1 if v[0] % 3 else v[0] % 20 for v in visits}
    orders = [(i, _day(1), rnd.randrange(400), 1, D(i), None) for i in range(150)]
    got = users.channel_attribution(_table(spark, "website_sessions", visits),
                                    _table(spark, "session_users", list(owners.items())),
                                    _table(spark, "web_orders", orders))
    journeys, want = defaultdict(list), defaultdict(float)
    for visit in sorted(visits, key=lambda v: (v[1], v[0])):
        journeys[owners[visit[0]]].append(visit)
    for _, _, visit, _, price, _ in orders:
        journey = journeys[owners[visit]]
        journey = journey[:[v[0] for v in journey].index(visit) + 1]
        for step in journey:
            want[step[2], "orders"] += 1 / len(journey)
            want[step[2], "revenue"] += float(price) / len(journey)
        want[journey[0][2], "first"] += 1
    for row in got.collect():
        source = row.utm_source
        assert (row.linear_orders, row.linear_revenue, row.first_orders) == pytest.approx(
            (want[source, "orders"], want[source, "revenue"], want[source, "first"]))


def test_abandoned_carts(spark, shop):
    urls = {1: ["/the-velvet-otter", "/cart", "/the-pocket-dragon", "/billing-2", "/shipping"],
            2: ["/cart"], 4: ["/home", "/cart", "/the-velvet-otter", "/the-pocket-dragon", "/cart"],
            6: ["/shipping", "/cart?x=1"], 99: ["/cart"], 100: ["/cart", "/shipping"]}
    views = [(100 * visit + n, None if visit == 100 else _day(5, n + 1), visit, url)
             for visit, pages in urls.items() for n, url in enumerate(pages)]
    _, owners, orders = shop
    got = users.abandoned_carts(_table(spark, "website_pageviews", views + views[:6]), orders, owners)
    assert _rows(got) == {(1, 7, _day(5, 2), "/the-velvet-otter", "billing"),
                          (4, 8, _day(5, 5), "/the-pocket-dragon", "cart"),
                          (100, None, None, None, "shipping")}


@pytest.fixture(scope="module")
def refunded(spark):
    """Lines 1 and 2 belong to order 10, line 3 to an unknown order; line 50 is unknown."""
    items = [(1, _day(1), 10, 1, 1, D("8.00"), D(1)), (2, _day(1), 10, 1, 0, D("1.50"), D(1)),
             (3, _day(2), 77, 2, 1, D("4.00"), D(1))]
    refunds = [(1, _day(3), 1, D("2.00")), (2, _day(4), 1, D("3.00")), (3, _day(4), 50, D("9.00"))]
    return _table(spark, "order_items", items), _table(spark, "order_item_refunds", refunds)


def test_product_refund_rates(refunded):
    assert _rows(sales.product_refund_rates(*refunded)) == {
        (2013, 1, 1, 2, 1, 0.5, D("5.00")), (2013, 2, 2, 1, 0, 0.0, D("0.00"))}


def test_order_reconciliation(spark, shop, refunded):
    thanks = "/thank-you-for-your-order"
    views = _table(spark, "website_pageviews", [(1, None, 2, thanks), (2, None, 3, thanks + "/")])
    orders = shop[2].where("order_id < 12")
    assert _rows(sales.order_reconciliation(orders, *refunded, views)) == {
        (10, D("10.00"), 2, D("9.50"), D("0.50"), D("5.00"), True),
        (11, D("30.00"), 0, D("0.00"), D("30.00"), D("0.00"), False),
        (77, None, 1, D("4.00"), None, D("0.00"), None)}
    assert [r.order_item_id for r in sales.stray_refunds(*refunded).collect()] == [50]


def test_purchase_propensity_ranks_newer_visits(spark, data_root):
    visits, views, orders = [
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("website_sessions", "website_pageviews", "web_orders")]
    scores = propensity.purchase_propensity(visits, views, orders)
    bought = orders.select("website_session_id", F.lit(1).alias("bought")).distinct()
    rows = scores.join(bought, "website_session_id", "left").fillna(0).collect()
    assert len(rows) == visits.where("created_at >= '2014-01-01'").select(
        "website_session_id").distinct().count()
    yes, no = ([r.score for r in rows if r.bought == b] for b in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert wins / (len(yes) * len(no)) >= 0.65
    assert 0.5 < sum(yes + no) / len(yes) < 2


def test_purchase_propensity_without_earlier_visits(spark, shop):
    views = _table(spark, "website_pageviews", [])
    scores = propensity.purchase_propensity(shop[0], views, shop[2], cutover="2013-01-01")
    assert {r.score for r in scores.collect()} == {0.0} and scores.count() == 6


def test_click_path_segments_join_into_the_whole_path(spark):
    visits = [1 if n % 9 else n for n in range(2000)]  # visit 1 holds most views
    rows = [(n * 7, None, visit, f"/{n}") for n, visit in enumerate(visits)]
    got = click_path_segments(_table(spark, "website_pageviews", rows + rows[:50]), size=100)
    paths, want = defaultdict(list), defaultdict(list)
    for row in sorted(got.collect(), key=lambda r: r.segment):
        assert len(paths[row.website_session_id]) == 100 * row.segment and len(row.path) <= 100
        paths[row.website_session_id] += row.path
    for _, _, visit, url in rows:
        want[visit].append(url)
    assert paths == want
