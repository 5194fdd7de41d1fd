"""Users' visits in order of time.

One user may own a large share of all visits, so no task ever orders a whole user. Visits are
ordered within a user's day, and small per-day summaries carry results over to later days.
Ties in time are ordered by visit id.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.operators.columns import SID, TS, USER

_DAY = [USER, "_day"]


def _in_day() -> WindowSpec:
    return Window.partitionBy(*_DAY).orderBy(TS, SID)


def _earlier_days() -> WindowSpec:
    return Window.partitionBy(USER).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)


def with_previous_visit(visits: DataFrame, value: Column) -> DataFrame:
    """``visits`` (one row each, with user and time) with ``previous``: ``value``, which must not
    be NULL, of the user's visit before; NULL for the first."""
    days = visits.withColumns({"_day": F.to_date(TS), "_value": value})
    last = days.groupBy(*_DAY).agg(F.max_by("_value", F.struct(TS, SID)).alias("_last"))
    carried = last.select(*_DAY, F.last("_last").over(_earlier_days()).alias("_carried"))
    linked = days.withColumn("previous", F.lag("_value").over(_in_day())).join(carried, _DAY)
    return linked.withColumn("previous", F.coalesce("previous", "_carried")).drop(
        "_day", "_value", "_carried")


def with_journey_start(visits: DataFrame, pause: timedelta) -> DataFrame:
    """``visits`` with ``started_at``, the time of the first visit of its journey. A journey
    goes on as long as the next visit starts at most ``pause`` after the one before."""
    begins = F.col("previous").isNull() | (F.col(TS) > F.col("previous") + F.lit(pause))
    marked = with_previous_visit(visits, F.col(TS)).select(
        *visits.columns, F.to_date(TS).alias("_day"), F.when(begins, F.col(TS)).alias("_start"))
    latest = marked.groupBy(*_DAY).agg(F.max("_start").alias("_latest"))
    carried = latest.select(*_DAY, F.max("_latest").over(_earlier_days()).alias("_carried"))
    so_far = _in_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.withColumn("started_at", F.max("_start").over(so_far)).join(carried, _DAY)
            .withColumn("started_at", F.coalesce("started_at", "_carried"))
            .select(*visits.columns, "started_at"))
