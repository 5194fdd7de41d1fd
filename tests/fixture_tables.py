"""A hand-built 13-visit web log whose rows expose the tricky rules of the reports:
Sunday weeks, strict bounds, bounces judged on the whole visit, the test threshold,
unordered funnels, next views by id and add-on counting. Ids, times and amounts are
made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.sources.schemas import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SESSIONS = [
    (1, "2012-03-31 10:00:00", "gsearch", "nonbrand", "https://g.example", "desktop"),
    (2, "2012-04-01 00:00:00", "gsearch", "nonbrand", "https://g.example", "mobile"),
    (3, "2012-04-02 09:00:00", None, None, None, "desktop"),
    (4, "2012-04-30 23:59:00", "gsearch", "nonbrand", "https://g.example", "desktop"),
    (5, "2012-06-11 23:59:00", "gsearch", "nonbrand", "https://g.example", "mobile"),
    (6, "2012-06-19 01:00:00", "gsearch", "nonbrand", "https://g.example", "desktop"),
    (7, "2012-06-23 23:59:00", "gsearch", "nonbrand", "https://g.example", "mobile"),
    (8, "2012-06-25 12:00:00", "gsearch", "nonbrand", "https://g.example", "desktop"),
    (9, "2012-08-05 08:00:00", "gsearch", "nonbrand", "https://g.example", "mobile"),
    (10, "2012-08-10 10:00:00", "gsearch", "nonbrand", "https://g.example", "desktop"),
    (11, "2012-08-11 10:00:00", "gsearch", "nonbrand", "https://g.example", "desktop"),
    (12, "2013-01-05 23:59:00", "bsearch", "brand", "https://b.example", "desktop"),
    (13, "2013-02-01 10:00:00", None, None, None, "mobile"),
]

PAGEVIEWS = [
    (1, "2012-03-31 10:00:00", 1, "/home"),
    (2, "2012-03-31 10:01:00", 1, "/billing"),
    (3, "2012-04-01 00:00:00", 2, "/home"),
    (4, "2012-04-02 09:00:00", 3, "/products"),
    (5, "2012-04-30 23:59:00", 4, "/home"),
    (6, "2012-05-01 00:00:00", 4, "/billing"),
    (7, "2012-06-11 23:59:00", 5, "/home"),
    (8, "2012-06-12 00:00:00", 5, "/products"),
    (23504, "2012-06-19 01:00:00", 6, "/lander-1"),
    (23505, "2012-06-19 01:01:00", 6, "/products"),
    (23506, "2012-06-23 23:59:00", 7, "/home"),
    (23507, "2012-06-24 00:00:00", 7, "/lander-1"),
    (23508, "2012-06-25 12:00:00", 8, "/lander-1"),
    (23509, "2012-08-10 10:00:00", 10, "/lander-1"),
    (23510, "2012-08-10 10:01:00", 10, "/products"),
    (23511, "2012-08-10 10:02:00", 10, "/the-original-mr-fuzzy"),
    (23512, "2012-08-10 10:03:00", 10, "/cart"),
    (23513, "2012-08-10 10:04:00", 10, "/shipping"),
    (23514, "2012-08-10 10:05:00", 10, "/billing"),
    (23515, "2012-08-10 10:06:00", 10, "/thank-you-for-your-order"),
    (23516, "2012-08-11 10:00:00", 11, "/cart"),
    (23517, "2012-08-11 10:01:00", 11, "/products"),
    (23518, "2012-08-11 10:02:00", 11, "/billing-2"),
    (23519, "2013-01-05 23:59:00", 12, "/products"),
    (23520, "2013-01-06 00:00:00", 12, "/products"),
    (23521, "2013-01-06 00:01:00", 12, "/the-forever-love-bear"),
    (23522, "2013-01-06 00:02:00", 12, "/the-original-mr-fuzzy"),
    (23523, "2013-01-06 00:03:00", 12, "/cart"),
    (23524, "2013-01-06 00:04:00", 12, "/shipping"),
    (23525, "2013-01-06 00:05:00", 12, "/billing"),
    (23526, "2013-01-06 00:06:00", 12, "/billing-2"),
    (23527, "2013-01-06 00:07:00", 12, "/thank-you-for-your-order"),
    (23528, "2013-02-01 10:00:00", 13, "/cart"),
    (23529, "2013-02-01 10:01:00", 13, "/the-original-mr-fuzzy"),
    (23530, "2013-02-01 10:02:00", 13, "/products"),
]

ORDERS = [
    (1, "2012-03-31 10:05:00", 1, 1, "50.00", "20.00"),
    (2, "2012-05-01 00:05:00", 4, 1, "50.00", "20.00"),
    (3, "2012-08-10 10:06:00", 10, 1, "49.99", "19.50"),
    (4, "2013-01-06 00:07:00", 12, 2, "160.00", "62.50"),
    (5, "2013-01-06 00:08:00", 12, 1, "175.00", "65.00"),
]

# (order_id, product_id, is_primary_item); line ids, times and amounts are filled in.
ORDER_LINES = [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 2, 1), (4, 1, 0), (4, 1, 0),
               (5, 1, 1), (5, 1, 0), (5, 3, 0), (5, 5, 0)]

PRODUCTS = [(1, "2012-03-19 00:00:00", "Product one"), (2, "2013-01-06 13:00:00", "Product two"),
            (3, "2013-12-12 09:00:00", "Product three"), (4, "2014-02-05 10:00:00", "Product four"),
            (5, "2013-11-01 08:00:00", "Product five")]


def _money(v):
    return None if v is None else Decimal(v)


def build(spark, sessions=SESSIONS, pageviews=PAGEVIEWS, orders=ORDERS, lines=ORDER_LINES):
    """The fixture as DataFrames with the declared schemas: (sessions, views, orders,
    items, products)."""
    s = spark.createDataFrame([(i, ts(t), a, b, c, d) for i, t, a, b, c, d in sessions],
                              SCHEMAS["website_sessions"])
    v = spark.createDataFrame([(i, None if t is None else ts(t), sid, u)
                               for i, t, sid, u in pageviews], SCHEMAS["website_pageviews"])
    o = spark.createDataFrame([(i, ts(t), sid, p, _money(pr), _money(c))
                               for i, t, sid, p, pr, c in orders], SCHEMAS["web_orders"])
    when = {row[0]: ts(row[1]) for row in orders}
    it = spark.createDataFrame([(n + 1, when.get(oid, ts("2012-01-01 00:00:00")), oid, pid, prim,
                                 Decimal("10.00"), Decimal("4.00"))
                                for n, (oid, pid, prim) in enumerate(lines)],
                               SCHEMAS["order_items"])
    p = spark.createDataFrame([(i, ts(t), n) for i, t, n in PRODUCTS], SCHEMAS["products"])
    return s, v, o, it, p
