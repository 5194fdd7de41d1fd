"""Streaming reports: late and repeated rows, a stop and a resume, and a final table equal
to the batch computation."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import week_start
from shoplens.streaming import reports as streams
from tests import fixture_tables as fx
from tests.compare import rows_of
from tests.parquet_files import write


def _landing(spark, table, chunks):
    """A landing folder receiving ``chunks`` one file at a time; returns (folder, add)."""
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = {"n": 0}

    def add(k):
        for rows in chunks[state["n"]:state["n"] + k]:
            write(rows, table, f"{folder}/part-{state['n']:04d}.parquet")
            state["n"] += 1
    return folder, add


def _views_in_arrival_order():
    rows = [(i, fx.ts(t), s, u) for i, t, s, u in fx.PAGEVIEWS]
    late = rows[::-1][:6]            # the newest views arrive first ...
    rest = rows[:-6]                 # ... and the older ones after them
    repeats = rows[3:9]              # some views arrive twice
    return [late, rest[:12], repeats, rest[12:]]


def test_session_funnel_stream_resumes_without_loss_or_double_count(spark):
    chunks = _views_in_arrival_order()
    folder, add = _landing(spark, "website_pageviews", chunks)
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    job = streams.VISIT_FUNNEL_FLAGS
    add(2)
    job.run(spark, folder, out, max_files_per_trigger=1)
    partial = job.result(spark, out).count()
    add(2)
    job.run(spark, folder, out, max_files_per_trigger=1)   # restart from the checkpoint
    got = job.result(spark, out)

    views = fx.build(spark)[1]
    want = (views.dropDuplicates(["website_pageview_id"]).groupBy("website_session_id")
            .agg(F.count(F.lit(1)).alias("n_views"),
                 *[F.bool_or(F.col("pageview_url").isin(urls)).alias(flag)
                   for flag, urls in streams.VISIT_FUNNEL.items()]))
    assert 0 < partial <= got.count()
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())
    visit12 = got.where("website_session_id = 12").first()
    assert visit12.n_views == 9 and visit12.to_thankyou and visit12.to_billing


def test_top_pages_stream_counts_repeats_once(spark):
    folder, add = _landing(spark, "website_pageviews", _views_in_arrival_order())
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    add(3)
    streams.run_top_pages(spark, folder, out, max_files_per_trigger=1)
    add(1)
    streams.run_top_pages(spark, folder, out, max_files_per_trigger=2)
    got = streams.top_pages_result(spark, out)
    views = fx.build(spark)[1]
    want = views.groupBy("pageview_url").agg(
        F.count_distinct("website_session_id").alias("sessions"),
        F.count_distinct("website_pageview_id").alias("views"))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_weekly_sessions_stream_places_late_rows_in_their_week(spark):
    rows = [(i, fx.ts(t), a, b, c, d) for i, t, a, b, c, d in fx.SESSIONS]
    chunks = [rows[8:], rows[:3], rows[2:8], rows[:1]]   # late and repeated visits
    folder, add = _landing(spark, "website_sessions", chunks)
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    job = streams.WEEKLY_SESSIONS_BY_DEVICE
    add(1)
    job.run(spark, folder, out)
    add(3)
    job.run(spark, folder, out, max_files_per_trigger=1)
    sessions = fx.build(spark)[0]
    want = (sessions.groupBy(week_start("created_at").alias("week_start"))
            .agg(F.count_distinct("website_session_id").alias("all_sessions"),
                 F.count_if(F.col("device_type") == "desktop").alias("desktop_sessions"),
                 F.count_if(F.col("device_type") == "mobile").alias("mobile_sessions")))
    assert rows_of(job.result(spark, out).collect()) == rows_of(want.collect())


def test_monthly_sales_stream(spark):
    rows = [(i, fx.ts(t), s, p, Decimal(pr), None if i == 2 else Decimal(c))
            for i, t, s, p, pr, c in fx.ORDERS]
    folder, add = _landing(spark, "web_orders", [rows[3:], rows[:3]])
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    job = streams.MONTHLY_SALES
    add(1)
    job.run(spark, folder, out)
    add(1)
    job.run(spark, folder, out)
    got = {(r.yr, r.mo): tuple(r)[2:] for r in job.result(spark, out).collect()}
    assert got == {(2012, 3): (1, Decimal("50.00"), Decimal("30.00")),
                   (2012, 5): (1, Decimal("50.00"), None),
                   (2012, 8): (1, Decimal("49.99"), Decimal("30.49")),
                   (2013, 1): (2, Decimal("335.00"), Decimal("207.50"))}


def test_empty_changelog_reads_as_empty_table(spark):
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    assert streams.MONTHLY_SALES.result(spark, out).count() == 0


def test_session_funnel_stream_needs_no_state_store(spark):
    folder, add = _landing(spark, "website_pageviews", _views_in_arrival_order())
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    add(4)
    streams.VISIT_FUNNEL_FLAGS.run(spark, folder, out, max_files_per_trigger=2)
    assert os.path.isdir(f"{out}/checkpoint/commits")
    assert not os.path.exists(f"{out}/checkpoint/state")
