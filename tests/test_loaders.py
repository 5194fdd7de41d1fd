"""Validating loads: repeats collapse, NULL keys and conflicting ids go to quarantine."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import tempfile
from decimal import Decimal

from shoplens.sources.loaders import load_table, validate
from shoplens.sources.schemas import SCHEMAS
from tests.parquet_files import write

T1 = dt.datetime(2012, 5, 1, 10, 0, 0)
T2 = dt.datetime(2012, 5, 1, 11, 0, 0)


def test_sessions_load(spark):
    raw = spark.createDataFrame([
        (1, T1, "gsearch", "nonbrand", "https://g.example", "desktop"),
        (1, T1, "gsearch", "nonbrand", "https://g.example", "desktop"),   # whole repeat
        (2, T1, "GSearch", None, None, "Mobile"),                          # odd spelling, kept
        (3, T1, "gsearch ", "nonbrand", None, "desktop"),                  # conflicting id 3
        (3, T1, "gsearch", "nonbrand", None, "desktop"),
        (None, T1, None, None, None, "desktop"),                           # NULL key
        (4, None, None, None, None, None),                                 # NULL time
    ], SCHEMAS["website_sessions"])
    clean, quarantine = validate(raw, "website_sessions")
    assert sorted(r.website_session_id for r in clean.collect()) == [1, 2]
    assert clean.where("website_session_id = 2").first().utm_source == "GSearch"
    reasons = sorted(((r.website_session_id or 0, r.reason) for r in quarantine.collect()))
    assert reasons == [(0, "null_key"), (3, "conflicting_rows"), (3, "conflicting_rows"),
                       (4, "invalid_row")]


def test_pageviews_keep_untimed_views_and_long_urls(spark):
    long_url = "/products?gclid=" + "x" * 1200
    raw = spark.createDataFrame([
        (10, None, 1, "/home"),
        (11, T1, 1, long_url),
        (11, T1, 1, long_url),
        (12, T2, None, "/cart"),
        (13, T2, 5, None),
    ], SCHEMAS["website_pageviews"])
    clean, quarantine = validate(raw, "website_pageviews")
    got = {r.website_pageview_id: r for r in clean.collect()}
    assert set(got) == {10, 11} and got[10].created_at is None and got[11].pageview_url == long_url
    assert sorted(r.website_pageview_id for r in quarantine.collect()) == [12, 13]


def test_order_items_reject_bad_flags(spark):
    m = Decimal("1.00")
    raw = spark.createDataFrame([
        (1, T1, 100, 1, 1, m, m),
        (2, T1, 100, 1, 0, m, m),      # same order and product, new line id: kept
        (3, T1, 100, 2, 2, m, m),      # is_primary_item outside 0/1
        (4, T1, 100, 2, 0, m, None),   # NULL cost
    ], SCHEMAS["order_items"])
    clean, quarantine = validate(raw, "order_items")
    assert sorted(r.order_item_id for r in clean.collect()) == [1, 2]
    assert sorted(r.order_item_id for r in quarantine.collect()) == [3, 4]


def test_load_writes_clean_and_quarantine_tables(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    m = Decimal("9.99")
    write([(1, T1, 7, 1, m, None), (1, T1, 7, 1, m, None), (2, T2, 7, 2, m, m),
           (2, T2, 7, 2, m, Decimal("1.00"))], "web_orders", f"{folder}/web_orders.parquet")
    out = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/run"
    clean = load_table(spark, "web_orders", f"{folder}/web_orders.parquet", out)
    rows = clean.collect()
    assert [(r.order_id, r.cogs_usd) for r in rows] == [(1, None)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_quarantine_is_the_same_broadcast_joined_or_not(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    m = Decimal("9.99")
    write([(1, T1, 7, 1, m, None), (1, T1, 7, 1, m, None), (2, T2, 7, 2, m, m),
           (2, T2, 7, 2, m, Decimal("1.00")), (3, T2, 8, 1, m, m), (None, T2, 9, 1, m, m)],
          "web_orders", f"{folder}/web_orders.parquet")
    quarantined = []
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for limit in ("10m", "-1"):
        for name in limits:
            spark.conf.set(name, limit)
        out = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/run"
        load_table(spark, "web_orders", f"{folder}/web_orders.parquet", out)
        quarantined.append(Counter((r.order_id, r.reason, r.cogs_usd) for r in
                                   spark.read.parquet(f"{out}/quarantine").collect()))
    for name in limits:
        spark.conf.unset(name)
    assert quarantined[0] == quarantined[1] == Counter([
        (None, "null_key", m), (2, "conflicting_rows", m), (2, "conflicting_rows", Decimal("1.00"))])


def test_quarantine_without_rejected_keys_holds_only_null_keys(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    m = Decimal("9.99")
    write([(1, T1, 7, 1, m, m), (1, T1, 7, 1, m, m), (None, T2, 9, 1, m, m)],
          "web_orders", f"{folder}/web_orders.parquet")
    out = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/run"
    clean = load_table(spark, "web_orders", f"{folder}/web_orders.parquet", out)
    assert [r.order_id for r in clean.collect()] == [1]
    assert [(r.order_id, r.reason) for r in
            spark.read.parquet(f"{out}/quarantine").collect()] == [(None, "null_key")]
