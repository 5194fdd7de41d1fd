"""Exact distinct counts that can be added up, from stored bitmaps.

Visits and users are numbered so that those of the same days lie close together. A bitmap row
holds which of 64 successive numbers viewed a page on a day. Combining rows of any days and
pages is a bitwise OR, so a visitor seen twice still counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.columns import SID, TS, URL, USER
from shoplens.operators.visits import visit_users

WORD = 64


def _numbered(rows: DataFrame, by: str, name: str) -> DataFrame:
    """``rows`` with a number that rises with the unique column ``by``. To be written before
    use: numbers are given by partition."""
    return (rows.repartitionByRange(by).sortWithinPartitions(by)
            .withColumn(name, F.monotonically_increasing_id()))


def write_daily_reach(views: DataFrame, users: DataFrame, folder: str) -> DataFrame:
    """Write and return the bitmaps: ``day`` (NULL for views without a time), ``pageview_url``,
    ``who`` (``sessions`` or ``users``), ``word`` and ``bits``. ``folder`` also gets the
    numbers of visits and users."""
    spark = views.sparkSession
    seen = views.select(SID).distinct().join(visit_users(users), SID, "left")
    _numbered(seen, SID, "_session").write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")
    # New users of a day get successive numbers.
    firsts = visits.where(F.col(USER).isNotNull()).groupBy(USER).agg(F.min(SID).alias("_first"))
    _numbered(firsts, "_first", "_user").write.parquet(f"{folder}/users")
    numbers = visits.join(spark.read.parquet(f"{folder}/users").select(USER, "_user"), USER, "left")

    # Views of a page on the same day set the same bit. Making them distinct before the join would
    # shuffle them twice, and in an order that compresses badly.
    days = views.select(SID, F.to_date(TS).alias("day"), URL)
    who = F.inline(F.array(*[F.struct(F.lit(name).alias("who"), F.col(column).alias("n"))
                             for name, column in (("sessions", "_session"), ("users", "_user"))]))
    bit = F.expr(f"shiftleft(1L, int(n % {WORD}))")
    (days.join(numbers, SID).select("day", URL, who).where("n is not null")
     .groupBy("day", URL, "who", F.floor(F.col("n") / WORD).alias("word"))
     .agg(F.bit_or(bit).alias("bits")).write.parquet(f"{folder}/reach"))
    return spark.read.parquet(f"{folder}/reach")


def count_reach(reach: DataFrame, *by: Column | str) -> DataFrame:
    """Distinct ``sessions`` and ``users`` of the bitmap rows in ``reach``, per group."""
    names = reach.select(*by).columns
    merged = reach.groupBy(*by, "who", "word").agg(F.bit_or("bits").alias("bits"))
    counts = [F.coalesce(F.sum(F.when(F.col("who") == who, F.bit_count("bits"))), F.lit(0))
              .cast("bigint").alias(who) for who in ("sessions", "users")]
    return merged.groupBy(*names).agg(*counts)
