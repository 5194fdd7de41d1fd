"""Validating load jobs: raw landed rows in, one clean row per key out.

Each job reads a raw table with its declared schema, collapses rows repeated whole,
sends invalid rows to a quarantine table and writes the clean table. A key whose rows
differ in any column is not guessed at: all of its rows are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.sources.schemas import KEYS, REQUIRED, SCHEMAS


def _row_is_valid(table: str) -> Column:
    valid = F.lit(True)
    for column in REQUIRED[table]:
        valid = valid & F.col(column).isNotNull()
    if table == "order_items":
        valid = valid & F.col("is_primary_item").isin(0, 1)
    return valid


def judge_keys(raw: DataFrame, table: str) -> DataFrame:
    """One row per non-NULL key of raw ``table``: its smallest whole row, and ``outcome``
    (``clean``, ``conflicting_rows`` or ``invalid_row``)."""
    key = KEYS[table]
    # A key's rows are all identical exactly when its smallest and largest whole row
    # are equal (NULL fields compared as values). Both are combined map-side, so one
    # shuffle of at most one row per key and task decides every key, however often a
    # row is repeated.
    row = F.struct(*raw.columns)
    outcome = (F.when(~F.col("_row").eqNullSafe(F.col("_max_row")), "conflicting_rows")
               .when(F.col("_all_valid"), "clean").otherwise("invalid_row"))
    return (raw.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(row).alias("_row"), F.max(row).alias("_max_row"),
                 F.bool_and(_row_is_valid(table)).alias("_all_valid"))
            .select("_row.*", outcome.alias("outcome")))


def split(raw: DataFrame, judged: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of raw ``table`` given its :func:`judge_keys`.

    clean: one row per key whose rows are all identical and valid, values unchanged.
    quarantine: the raw rows with a NULL key, and all raw rows of a key that has an
    invalid row or rows that differ, with a ``reason``.
    """
    key = KEYS[table]
    clean = judged.where(F.col("outcome") == "clean").drop("outcome")
    rejected = (judged.where(F.col("outcome").isin("conflicting_rows", "invalid_row"))
                .select(key, F.col("outcome").alias("reason")))
    nameless = raw.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    return clean, nameless.unionByName(
        raw.join(rejected, key).select(*raw.columns, "reason"))


def validate(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows of ``table`` into (clean, quarantine); see :func:`split`."""
    return split(raw, judge_keys(raw, table), table)


def load_table(spark: SparkSession, table: str, source: str, out_dir: str) -> DataFrame:
    """Validate raw ``table`` read from ``source`` and return its clean rows.

    Writes one row per key to ``<out_dir>/keys``, in a folder per outcome, then the
    quarantined raw rows to ``<out_dir>/quarantine``. The rejected keys are read back from
    their own folders, so Spark knows their size and joins them accordingly.
    """
    raw = spark.read.schema(SCHEMAS[table]).parquet(source)
    judge_keys(raw, table).write.partitionBy("outcome").parquet(f"{out_dir}/keys")
    schema = StructType([*SCHEMAS[table].fields, StructField("outcome", StringType())])
    judged = spark.read.schema(schema).parquet(f"{out_dir}/keys")
    clean, quarantine = split(raw, judged, table)
    quarantine.write.parquet(f"{out_dir}/quarantine")
    return clean
