"""Runs of successive pages that many visits share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.columns import PVID, SID
from shoplens.operators.paths import count_visits, id_range, view_transitions
from shoplens.session import work_dir


def common_runs(views: DataFrame, percent: float) -> DataFrame:
    """The longest runs of two or more successive pages that at least ``percent`` % of the
    visits contain: ``path`` and ``sessions``. Runs inside a longer one are left out.

    A run can't be more common than its parts. So common runs of one length are found first,
    and a longer one is made of two that start at successive views. Views are joined by id, so
    a long visit is spread over all tasks. Few runs can be common (at most ``100 / percent``
    times the average length of a visit), so tables of runs are small enough to broadcast.
    """
    work_dir(views.sparkSession)
    ids = id_range(views)
    steps = view_transitions(views, ids).checkpoint()
    visits = steps.where("to_pv is null").agg(F.count(SID)).scalar()  # each has one last view
    # One row per view that a run starts at, with the view after it.
    starts = steps.where("to_pv is not null").select(SID, PVID, "to_pv", F.array("from_url", "to_url").alias("path"))
    found = []
    while True:
        # A long visit's equal runs are first counted in many parts of it.
        part = F.pmod(F.hash(PVID), F.lit(ids.tasks)).alias("_part")
        parts = (starts.select(SID, part, "path").repartition(ids.tasks, SID, "_part")
                 .groupBy(SID, "_part", "path").agg(F.count(F.lit(1)).alias("n")))
        common = (count_visits(parts, ["path"], ids.tasks)
                  .where(100 * F.col("sessions") >= visits * percent).checkpoint())
        if found:
            inner = common.select(F.explode(F.array(
                F.slice("path", 1, F.size("path") - 1), F.slice("path", 2, F.size("path") - 1))
            ).alias("path")).distinct()
            found[-1] = found[-1].join(F.broadcast(inner), "path", "left_anti")
        found.append(common.select("path", "sessions"))
        if common.isEmpty():
            return reduce(DataFrame.unionByName, found)
        kept = starts.join(F.broadcast(common.select("path")), "path")
        follower = kept.select(SID, F.col(PVID).alias("to_pv"), F.col("path").alias("_next"))
        starts = kept.repartition(ids.tasks, SID, "to_pv").join(
            follower.repartition(ids.tasks, SID, "to_pv"), [SID, "to_pv"]).select(
            SID, PVID, "to_pv",
            F.concat("path", F.slice("_next", -1, 1)).alias("path")).checkpoint()
