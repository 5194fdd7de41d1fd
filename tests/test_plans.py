"""Plan checks: Spark operators only, no all-pairs joins, no window over one partition,
and filters and column pruning that reach the Parquet scan."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from shoplens import jobs
from shoplens.plans import users

BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and not name.startswith("load_") and not name.endswith("_stream"))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_uses_spark_operators_only(spark, small, name):
    plan = plan_of(getattr(jobs, name)(spark, small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                      "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"
    for partition_spec in re.findall(r"windowspecdefinition.*\], \[(.*?)\], \[", plan):
        assert partition_spec.strip(), f"{name} has a window over a single partition"


def test_time_filter_and_pruning_reach_the_scan(spark, small):
    plan = plan_of(jobs.top_pages(spark, small))
    assert "PushedFilters: [IsNotNull(created_at), LessThan(created_at," in plan
    assert "ReadSchema: struct<created_at:timestamp_ntz,website_session_id:bigint,pageview_url:string>" in plan


def test_segment_filter_reaches_the_scan(spark, small):
    plan = plan_of(jobs.source_conversion(spark, small))
    assert "EqualTo(utm_source,gsearch)" in plan and "EqualTo(utm_campaign,nonbrand)" in plan


def test_funnel_reads_only_funnel_pages(spark, small):
    plan = plan_of(jobs.conversion_funnel(spark, small))
    assert "In(pageview_url, [" in plan


def test_landing_page_test_threshold_is_a_subquery(spark, small):
    plan = plan_of(jobs.landing_page_test(spark, small))
    assert "Subquery" in plan


@pytest.mark.parametrize("name", ["session_next_view", "session_next_page", "next_page_paths",
                                  "next_page_paths_monthly"])
def test_next_view_is_keyed_on_visit_and_view(spark, small, name):
    # The view after an anchor is looked up by (visit, view id); no join may pair an
    # anchor with its visit's views under a range condition.
    plan = plan_of(getattr(jobs, name)(spark, small))
    for line in plan.splitlines():
        if "Join condition" in line and "None" not in line:
            assert "website_pageview_id" not in line and "_pv" not in line, f"{name}: {line}"


def test_page_reach_shuffles_page_bitmaps_once_for_all_periods(spark, small):
    plan = plan_of(jobs.page_reach(spark, small))
    assert re.search(r"hashpartitioning\(pageview_url#\d+, who#\d+, word#\d+L?,", plan)
    assert not re.search(r"hashpartitioning\(grain#\d+, period_start#\d+, pageview_url#\d+, who", plan)


def test_channel_attribution_has_more_tasks_for_more_visits(spark, small, monkeypatch):
    monkeypatch.setattr(users, "VISITS_PER_TASK", 50)
    visits = spark.read.parquet(f"{small}/website_sessions.parquet").count()
    plan = plan_of(jobs.channel_attribution(spark, small))
    assert f", {-(-visits // 50)}), REPARTITION_BY_NUM" in plan
