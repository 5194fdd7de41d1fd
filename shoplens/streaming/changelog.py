"""A changelog sink: each micro-batch appends the rows it updated; readers take the
latest row per key.

Streaming aggregations run in update mode, so every micro-batch emits the current
value of each key it touched. ``write_batch`` stores them under ``batch_id=<n>``,
overwriting that folder, so a micro-batch replayed after a failure rewrites the same
rows instead of adding them twice. ``current_state`` reads the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def writer(table_dir: str):
    """A ``foreachBatch`` function appending each micro-batch's updates to ``table_dir``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    return write_batch


def current_state(spark: SparkSession, table_dir: str, schema: StructType,
                  keys: Sequence[str]) -> DataFrame:
    """The latest row per key of a changelog table, with the columns of ``schema``."""
    logged = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        log = spark.read.schema(logged).parquet(table_dir)
    except Exception as err:  # no micro-batch has written yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
