"""Reading the shop's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir``: ``<data_dir>/<name>.parquet``.

    The location may be one Parquet file or a folder of Parquet files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema (no schema inference).

    Column pruning and filters of the reports reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
