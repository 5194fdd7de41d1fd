"""Estimated distinct counts stay within 5% (or 5 visits for groups under 100)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions import week_start
from shoplens.plans import pages, traffic
from shoplens.sources import read_table


def _within(estimate, exact):
    if exact < 100:
        return abs(estimate - exact) <= 5
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_pages(spark, data_root, folder):
    views = read_table(spark, f"{data_root}/{folder}", "website_pageviews")
    got = {r.pageview_url: r.sessions for r in pages.approx_top_pages(views).collect()}
    exact = {r.pageview_url: r.n for r in views.groupBy("pageview_url")
             .agg(F.count_distinct("website_session_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[u], exact[u]) for u in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_weekly_sessions_by_channel(spark, data_root, folder):
    s = read_table(spark, f"{data_root}/{folder}", "website_sessions")
    keys = ["week_start", "utm_source", "utm_campaign", "device_type"]
    got = {tuple(r[k] for k in keys): r.sessions
           for r in traffic.approx_weekly_sessions_by_channel(s).collect()}
    exact = {tuple(r[k] for k in keys): r.n for r in
             s.groupBy(week_start("created_at").alias("week_start"), *keys[1:])
             .agg(F.count_distinct("website_session_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)
