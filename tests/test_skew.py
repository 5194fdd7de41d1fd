"""Path operators stay exact when one visit holds most of the views."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from shoplens.operators import paths
from shoplens.operators.paths import first_anchors, next_view, view_transitions, visit_runs
from shoplens.plans.pages import page_exit_cost
from shoplens.plans.paths import (
    click_path_segments,
    common_page_paths,
    next_page_paths_monthly,
    page_transition_counts,
)
from shoplens.sources.schemas import SCHEMAS

URLS = ["/home", "/products", "/cart", "/lander-1", "/the-original-mr-fuzzy"]


def _log(n_hot=3000, n_small=200, seed=7):
    """A made-up log: visit 1 is a crawler holding most views; ids are sparse and rows
    repeat."""
    rnd = random.Random(seed)
    rows, next_id = [], 1000
    for visit in [1] * n_hot + [v for v in range(2, n_small + 2) for _ in range(rnd.randint(1, 4))]:
        next_id += rnd.randint(1, 50)
        rows.append((next_id, None, visit, rnd.choice(URLS)))
    rows += rnd.sample(rows, 100)
    rnd.shuffle(rows)
    return rows


def _brute_transitions(rows):
    by_visit = {}
    for pv, _, visit, url in set(rows):
        by_visit.setdefault(visit, []).append((pv, url))
    out = Counter()
    for visit, views in by_visit.items():
        views.sort()
        for i, (_, url) in enumerate(views):
            out[(url, views[i + 1][1] if i + 1 < len(views) else None)] += 1
    return out


def test_transitions_with_a_hot_visit(spark):
    rows = _log()
    views = spark.createDataFrame(rows, SCHEMAS["website_pageviews"]).repartition(5)
    got = Counter({(r.from_url, r.to_url): r.n for r in view_transitions(views)
                   .groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("n")).collect()})
    assert got == _brute_transitions(rows)


def test_next_view_with_a_hot_visit_in_many_groups(spark):
    rows = _log()
    views = spark.createDataFrame(rows, SCHEMAS["website_pageviews"])
    anchors = (views.where(F.col("pageview_url") == "/products")
               .withColumn("grp", (F.col("website_pageview_id") / 5000).cast("int")))
    got = {(r.grp, r.website_session_id): (r.next_pv, r.next_url)
           for r in next_view(views, first_anchors(anchors, ["grp"]), ["grp"]).collect()}

    by_visit = {}
    for pv, _, visit, url in set(rows):
        by_visit.setdefault(visit, []).append((pv, url))
    want = {}
    for visit, vs in by_visit.items():
        vs.sort()
        firsts = {}
        for pv, url in vs:
            if url == "/products":
                firsts.setdefault(int(pv / 5000), pv)
        for grp, a in firsts.items():
            later = [v for v in vs if v[0] > a]
            want[(grp, visit)] = later[0] if later else (None, None)
    assert len(want) > 20 and got == want


def test_views_after_anchors_counts_pairs_with_a_hot_visit(spark):
    from shoplens.operators.paths import views_after_anchors

    rows = _log(n_hot=2500)
    views = spark.createDataFrame(rows, SCHEMAS["website_pageviews"]).repartition(4)
    label = (F.when(F.col("pageview_url") == "/cart", "c")
             .when(F.col("pageview_url") == "/the-original-mr-fuzzy", "m"))
    got = Counter({(r.website_session_id, r.anchor_label, r.landing_page): r.pairs
                   for r in views_after_anchors(views, label, ["c", "m"]).collect()})

    want = Counter()
    by_visit = {}
    for pv, _, visit, url in set(rows):
        by_visit.setdefault(visit, []).append((pv, url))
    names = {"/cart": "c", "/the-original-mr-fuzzy": "m"}
    for visit, vs in by_visit.items():
        vs.sort()
        for i, (pv, url) in enumerate(vs):
            if url in names:
                later = vs[i + 1:]
                for _, later_url in later:
                    want[(visit, names[url], later_url)] += 1
                if not later:
                    want[(visit, names[url], None)] += 1
    assert got == want


def test_views_per_task_stay_bounded_as_the_log_grows(spark, monkeypatch):
    monkeypatch.setattr(paths, "VIEWS_PER_TASK", 200)
    for n_hot in (3000, 12000):
        views = spark.createDataFrame(_log(n_hot), SCHEMAS["website_pageviews"])
        held = visit_runs(views).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert held < 3 * 200


@pytest.mark.parametrize("report", [
    page_transition_counts,
    page_exit_cost,
    next_page_paths_monthly,
    common_page_paths,
    click_path_segments,
])
def test_shuffles_of_views_have_as_many_tasks_as_views_need(spark, monkeypatch, report):
    monkeypatch.setattr(paths, "VIEWS_PER_TASK", 200)
    views = spark.createDataFrame(_log(12000), SCHEMAS["website_pageviews"])
    tasks, plans, checkpoint = ceil(views.count() / 200), [], DataFrame.checkpoint

    def planned(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return checkpoint(rows, *args)

    monkeypatch.setattr(DataFrame, "checkpoint", planned)
    plans.append(report(views)._jdf.queryExecution().executedPlan().toString())
    shuffles = re.findall(r"Exchange hashpartitioning\((?:website_session_id|_run|path|from_url)#"
                          r".*website_session_id#.* (\d+)\), (\w+)|"
                          r"Exchange hashpartitioning\(website_session_id#.* (\d+)\), (\w+)",
                          "\n".join(plans))
    assert shuffles and {"".join(s) for s in shuffles} == {f"{tasks}REPARTITION_BY_NUM"}
