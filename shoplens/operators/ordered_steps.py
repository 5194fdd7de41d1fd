"""Funnel steps passed in order within a time limit.

Of all ways to reach a step, the one whose first view is latest leaves the most time for the
steps to come, so that start is all that has to be remembered per step. A run of views is
summarised by the best starts inside it, and by how late a start from before must be to get
from one step to another within the run. Summaries of successive runs combine, so a long visit
is never put in order as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import at
from shoplens.operators.columns import PVID, SID, TS, URL
from shoplens.operators.paths import visit_runs

_ANY, _NEVER = "0001-01-01", "9999-12-31"


def steps_in_order(views: DataFrame, steps: Sequence[Sequence[str]], limit: timedelta) -> DataFrame:
    """Per visit that passes the first step: ``passed``, the number of ``steps`` (lists of page
    URLs) it passes by views with rising ids, none later than ``limit`` after the first."""
    step = F.coalesce(*[F.when(F.col(URL).isin(list(urls)), i) for i, urls in enumerate(steps)])
    useful = views.where(step.isNotNull() & F.col(TS).isNotNull())
    runs = (visit_runs(useful, F.col(TS).alias("at"), step.alias("step"))
            .groupBy(SID, "_run")
            .agg(F.array_sort(F.collect_list(F.struct(PVID, "at", "step"))).alias("views")))
    summaries = runs.select(SID, "_run", _summary(F.col("views"), len(steps), limit).alias("_s"))
    visits = summaries.groupBy(SID).agg(
        F.array_sort(F.collect_list(F.struct("_run", "_s.best", "_s.needed"))).alias("runs"))
    best = F.aggregate("runs", _no_starts(len(steps)), _after_run)
    passed = F.size(F.filter(best, lambda start: start.isNotNull()))
    return visits.select(SID, passed.alias("passed")).where("passed > 0")


def _no_starts(count: int) -> Column:
    return F.array_repeat(F.lit(None).cast("timestamp_ntz"), count)


def _summary(views: Column, count: int, limit: timedelta) -> Column:
    """``best``: per step, the latest start within the run that gets there. ``needed``: per
    step passed before the run, and per step, the earliest start that gets there."""
    needed = F.array(*[F.array(*[at(_ANY if i == j else _NEVER) for j in range(count)])
                       for i in range(count)])

    def after_view(state: Column, view: Column) -> Column:
        step, oldest = view["step"], view["at"] - F.lit(limit)
        before = F.get(state["best"], step - 1)
        start = F.when(step == 0, view["at"]).when(before >= oldest, before)
        best = F.transform(state["best"], lambda old, i: F.when(
            i == step, F.greatest(old, start)).otherwise(old))
        needed = F.transform(state["needed"], lambda row: F.transform(row, lambda old, i: F.when(
            (i == step) & (step > 0), F.least(old, F.greatest(F.get(row, step - 1), oldest))
        ).otherwise(old)))
        return F.struct(best.alias("best"), needed.alias("needed"))

    start = F.struct(_no_starts(count).alias("best"), needed.alias("needed"))
    return F.aggregate(views, start, after_view)


def _after_run(best: Column, run: Column) -> Column:
    """The best starts after a further run."""
    return F.transform(run["best"], lambda own, step: F.greatest(own, F.array_max(F.transform(
        best, lambda start, i: F.when(start >= run["needed"][i][step], start)))))
