"""Click paths: the view after an anchor, page-to-page transitions and ordered paths.

View order inside a visit is id order, never time order. None of these operators
orders a whole visit inside one task: a visit may hold a large share of all views.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.columns import PVID, SID, URL

# Bounds the memory of a task that puts views in order. Partitions sized by their shuffled
# bytes don't: page URLs repeat, so a few bytes unpack to hundreds in memory.
VIEWS_PER_TASK = 400_000


def first_anchors(anchors: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group and visit, the smallest anchor view id: ``anchor_pv``."""
    return anchors.groupBy(*groups, SID).agg(F.min(PVID).alias("anchor_pv"))


def next_view(views: DataFrame, firsts: DataFrame, groups: Sequence[str],
              page: str | None = None) -> DataFrame:
    """Per row of ``firsts`` (groups, visit, ``anchor_pv``): the visit's view with the
    smallest id above ``anchor_pv``, whatever its URL or time, as ``next_pv`` and
    ``next_url``; both NULL when the visit ends at the anchor.

    Anchors are views of the same table, so the view after an anchor is that view's
    transition (see :func:`view_transitions`). Looking it up is an equi-join on the
    unique (visit, view id) pair: a long visit's rows spread over all tasks, and no
    anchor is ever compared with the other views of its visit. If all anchors are views of
    one ``page``, only the steps from there are looked up.
    """
    ids = id_range(views)
    steps = view_transitions(views, ids)
    if page is not None:
        steps = steps.where(F.col("from_url") == page)
    steps = steps.select(SID, F.col(PVID).alias("anchor_pv"), F.col("to_pv").alias("next_pv"),
                         F.col("to_url").alias("next_url"))
    return (firsts.select(*groups, SID, "anchor_pv").repartition(ids.tasks, SID, "anchor_pv")
            .join(steps.repartition(ids.tasks, SID, "anchor_pv"), [SID, "anchor_pv"], "left"))


class IdRange(NamedTuple):
    """The view ids of a table, and the ``tasks`` that hold about ``VIEWS_PER_TASK`` views each."""

    tasks: int
    low: int
    span: int


def id_range(views: DataFrame) -> IdRange:
    """Reads all view ids once. Steps that move views or visits between tasks use ``tasks``."""
    rows, low, high = views.agg(F.count(F.lit(1)), F.min(PVID), F.max(PVID)).first()
    tasks = max(views.sparkSession.sparkContext.defaultParallelism, ceil(rows / VIEWS_PER_TASK))
    return IdRange(tasks, low, high - low + 1 if rows else 1)


def visit_runs(views: DataFrame, *columns, ids: IdRange | None = None) -> DataFrame:
    """Distinct views cut into runs by view id.

    Each row carries ``_run``, which never decreases with the view id: the id range of all
    views is cut into equal parts, a few per task. A long visit spans many runs, so per-visit
    ordered work can be done per run and stitched together from small per-run summaries. The
    run follows from the id alone, so a recomputed task agrees with the others and nothing
    has to be written in between.

    There are as many tasks as keep each at about ``VIEWS_PER_TASK`` views. ``ids`` is the
    :func:`id_range` of ``views``, if it is known.
    """
    tasks, low, span = ids or id_range(views)
    run = F.floor((F.col(PVID) - F.lit(low)) / F.lit(span) * (4 * tasks)).cast("int")
    return (views.select(SID, PVID, URL, *columns).withColumn("_run", run)
            .repartition(tasks, "_run", SID).distinct())


def _links(views: DataFrame, ids: IdRange) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`view_transitions` inside runs, with their ``_run``, and between runs.

    Rows of a visit's run, and then a visit's rows, are in one task.
    """
    runs = visit_runs(views, ids=ids)
    in_run = Window.partitionBy("_run", SID).orderBy(PVID)
    inner = (runs.withColumn("to_pv", F.lead(PVID).over(in_run))
             .withColumn("to_url", F.lead(URL).over(in_run))
             .where(F.col("to_pv").isNotNull()))
    summary = (runs.groupBy("_run", SID)
               .agg(F.min(PVID).alias("_first_pv"), F.min_by(URL, PVID).alias("_first_url"),
                    F.max(PVID).alias("_last_pv"), F.max_by(URL, PVID).alias("_last_url"))
               .repartition(ids.tasks, SID))
    by_visit = Window.partitionBy(SID).orderBy("_run")
    boundary = summary.select(SID, F.col("_last_pv").alias(PVID), F.col("_last_url").alias("from_url"),
                              F.lead("_first_pv").over(by_visit).alias("to_pv"),
                              F.lead("_first_url").over(by_visit).alias("to_url"))
    return inner.withColumnRenamed(URL, "from_url"), boundary


def view_transitions(views: DataFrame, ids: IdRange | None = None) -> DataFrame:
    """Every distinct view with the id and URL of the next view of its visit.

    Columns: visit id, view id, ``from_url``, ``to_pv`` and ``to_url`` (both NULL for a
    visit's last view). A window ordered by view id links the views inside each run
    (see :func:`visit_runs`); the last view of a run is then linked to the first view of
    the visit's next run through a per-run summary, so no task ever orders a whole visit.
    """
    inner, boundary = _links(views, ids or id_range(views))
    columns = [SID, PVID, "from_url", "to_pv", "to_url"]
    return inner.select(*columns).unionByName(boundary.select(*columns))


def count_visits(rows: DataFrame, by: Sequence[str], tasks: int) -> DataFrame:
    """Per ``by`` group of ``rows`` (visit id, ``by`` and a number ``n``): the sum of ``n`` and
    ``sessions``, the distinct visits. Works in ``tasks`` tasks, whatever the rows' bytes."""
    return (rows.repartition(tasks, SID, *by).groupBy(SID, *by).agg(F.sum("n").alias("n"))
            .groupBy(*by).agg(F.sum("n").alias("n"), F.count(SID).alias("sessions")))


def count_transitions(views: DataFrame) -> DataFrame:
    """Per ``from_url`` and ``to_url`` (NULL for exits): ``n``, the view pairs, and
    ``sessions``, the distinct visits with one.

    A long visit's equal steps are first counted per run, where they already lie together.
    """
    ids, step = id_range(views), ["from_url", "to_url"]
    inner, boundary = _links(views, ids)
    counted = inner.groupBy("_run", SID, *step).agg(F.count(F.lit(1)).alias("n")).drop("_run")
    return count_visits(counted.unionByName(boundary.groupBy(SID, *step).agg(
        F.count(F.lit(1)).alias("n"))), step, ids.tasks)


def views_after_anchors(views: DataFrame, label: Column, labels: Sequence[str]) -> DataFrame:
    """The (anchor view, later view) pairs of each visit, counted instead of listed.

    ``label`` gives a view's anchor label (one of ``labels``) or NULL. Output: one row
    per visit, anchor label and ``landing_page`` (URL of a later view of the visit, or
    NULL for an anchor that is the visit's last view) with ``pairs``, the number of
    (anchor, later view) pairs giving that row. Listing the pairs would grow with the
    square of a visit's length; instead each view is weighted by the number of anchors
    before it, from running counts per run plus the anchors of the visit's earlier runs.
    """
    flags = [(F.col("_label") == name).cast("int") for name in labels]
    ids = id_range(views)
    runs = visit_runs(views, label.alias("_label"), ids=ids)
    before = Window.partitionBy("_run", SID).orderBy(PVID).rowsBetween(
        Window.unboundedPreceding, -1)
    weighted = runs.select("_run", SID, URL, *[
        F.coalesce(F.sum(flag).over(before), F.lit(0)).alias(f"_in_{i}")
        for i, flag in enumerate(flags)])
    per_url = (weighted.groupBy("_run", SID, URL)
               .agg(F.count(F.lit(1)).alias("_views"),
                    *[F.sum(f"_in_{i}").alias(f"_in_{i}") for i in range(len(labels))]))

    earlier = Window.partitionBy(SID).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    summary = runs.groupBy("_run", SID).agg(
        F.max(PVID).alias("_last_pv"), F.max_by("_label", PVID).alias("_last_label"),
        *[F.sum(flag).alias(f"_n_{i}") for i, flag in enumerate(flags)]).repartition(ids.tasks, SID)
    offsets = summary.select("_run", SID, "_last_pv", "_last_label", *[
        F.coalesce(F.sum(f"_n_{i}").over(earlier), F.lit(0)).alias(f"_off_{i}")
        for i in range(len(labels))])

    totals = (per_url.join(offsets.repartition(ids.tasks, "_run", SID), ["_run", SID])
              .repartition(ids.tasks, SID, URL).groupBy(SID, URL)
              .agg(*[F.sum(F.col(f"_off_{i}") * F.col("_views") + F.col(f"_in_{i}"))
                     .alias(f"_p_{i}") for i in range(len(labels))]))
    stacked = totals.select(SID, F.col(URL).alias("landing_page"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("anchor_label"), F.col(f"_p_{i}").cast("bigint").alias("pairs"))
        for i, name in enumerate(labels)])).alias("_r")).select(SID, "_r.*", "landing_page")
    last = (offsets.groupBy(SID).agg(F.max_by("_last_label", "_last_pv").alias("anchor_label"))
            .where(F.col("anchor_label").isNotNull())
            .select(SID, "anchor_label", F.lit(None).cast("string").alias("landing_page"),
                    F.lit(1).cast("bigint").alias("pairs")))
    return (stacked.where(F.col("pairs") > 0)
            .select(SID, "anchor_label", "landing_page", "pairs")
            .unionByName(last))


def click_paths(views: DataFrame) -> DataFrame:
    """One row per visit with views: ``path``, the URLs of its distinct views in id
    order, and ``n_views``. The set of (id, URL) pairs is built with partial
    aggregation and sorted once per visit."""
    pairs = F.array_sort(F.collect_set(F.struct(F.col(PVID), F.col(URL))))
    return (views.groupBy(SID).agg(pairs.alias("_pairs"))
            .select(SID, F.transform("_pairs", lambda p: p[URL]).alias("path"),
                    F.size("_pairs").cast("bigint").alias("n_views")))


def path_segments(views: DataFrame, size: int) -> DataFrame:
    """Click paths in segments of ``size`` views (the last may be shorter), one row each:
    ``segment`` (from 0) and ``path``, the URLs of its distinct views in id order.

    A view's place in its visit is its place in its run (see :func:`visit_runs`) plus the
    views in earlier runs, so no task ever holds more of a visit than a run.
    """
    ids = id_range(views)
    runs = visit_runs(views, ids=ids)
    earlier = Window.partitionBy(SID).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (runs.groupBy("_run", SID).agg(F.count(F.lit(1)).alias("_n")).repartition(ids.tasks, SID)
               .select("_run", SID, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
               .repartition(ids.tasks, "_run", SID))
    place = F.row_number().over(Window.partitionBy("_run", SID).orderBy(PVID)) - 1
    placed = runs.withColumn("_place", place).join(offsets, ["_run", SID])
    segment = F.floor((F.col("_before") + F.col("_place")) / size).alias("segment")
    pairs = F.array_sort(F.collect_list(F.struct(F.col(PVID), F.col(URL))))
    return (placed.select(SID, segment, PVID, URL).repartition(ids.tasks, SID, "segment")
            .groupBy(SID, "segment").agg(pairs.alias("_pairs"))
            .select(SID, "segment", F.transform("_pairs", lambda p: p[URL]).alias("path")))
