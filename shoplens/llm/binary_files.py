"""Binary files written and read by Spark's own readers and writers, so they can lie in any
store that Spark reaches and survive lost executors like any other output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's text writer ends every file with this separator: an empty Zstandard skippable
# frame, which Zstandard readers pass over.
FILE_END = "P*M\x18\0\0\0\0"


def write_files(rows: DataFrame, column: str, folder: str) -> None:
    """Write each value of the binary ``column`` to a file of its own in ``folder``. Files
    follow the order of the rows by name. Partitions without rows leave empty files."""
    (rows.select(F.col(column).cast("string").alias("value"))
     .write.option("lineSep", FILE_END).option("maxRecordsPerFile", 1).text(folder))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of the files in ``folder`` that are not empty."""
    return (spark.read.format("binaryFile").load(folder).where("length > 0")
            .select("path", "content"))
