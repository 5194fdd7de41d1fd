"""Exact deduplication as a stateful stream.

Documents arrive as a stream of files. Keyed state on disk (RocksDB, checkpointed to the
shared folder) remembers, for every digest of a normalised text, the smallest document id,
the file that holds it and the number of copies. State never expires, so a copy is found
however late it arrives, and a stopped stream resumes from its checkpoint. A digest hit
counts only after the bytes of both texts have been compared.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Many small state partitions would each reserve 4 MB of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str | Column = "text") -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def update_index(spark: SparkSession, source: str, schema: StructType, state_dir: str,
                 digest: Callable[[Column], Column] = sha256) -> None:
    """Add the Parquet files of ``source`` that are new since the last call to the index
    in ``state_dir``. ``source`` is a folder of files or one file."""
    # By default, new files a week older than the newest one seen would be skipped.
    reader = spark.readStream.schema(schema).option("maxFileAge", "100000d")
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.getFileStatus(path).isDirectory():
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    entries = (reader.parquet(source)
               .select(digest(normalised()).alias("digest"),
                       F.struct("doc_id", F.col("_metadata.file_path").alias("locator")).alias("at"))
               .groupBy("digest").agg(F.min("at"), F.count(F.lit(1))))
    with _settings(spark, ROCKSDB):
        query = (entries.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", state_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def read_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """The index, straight from the state store: ``digest``, ``keep_id``, ``locator`` (the
    file holding the kept text) and ``copies``."""
    return spark.read.format("statestore").load(state_dir).select(
        "key.digest", F.col("value.min.doc_id").alias("keep_id"),
        F.col("value.min.locator").alias("locator"), F.col("value.count").alias("copies"))


def text_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per different text: ``digest``, ``text``, ``keep_id``, ``copies``.

    Grouping by the text itself compares all bytes. Copies collapse in the task that reads
    them, so a text with very many copies is not gathered in one place.
    """
    return (docs.select("doc_id", normalised().alias("text"))
            .groupBy(digest(F.col("text")).alias("digest"), "text")
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))


def find_copies(docs: DataFrame, index: DataFrame,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``, ``locator`` (the file holding the kept text).

    ``index`` must cover ``docs``. Texts are equal if their normalised bytes are, and the
    smallest ``doc_id`` of equal texts is kept (a null id counts as smallest). Null and
    empty texts are equal. Rows that repeat the kept id and text are all kept.

    The bytes behind every digest are compared before the index is believed. Where
    different texts share a digest, their groups come from the texts themselves and the
    locator is null.
    """
    text = normalised()
    rows = docs.select("doc_id", digest(text).alias("digest"), sha256(text).alias("text_sha256"))
    found = rows.join(index, "digest")
    groups = text_groups(docs, digest)
    clashing = groups.groupBy("digest").count().where("count > 1").select("digest")
    if not clashing.isEmpty():
        own = (docs.select("doc_id", digest(text).alias("digest"), text.alias("text"))
               .join(groups.join(clashing, "digest"), ["digest", "text"])
               .withColumn("text_sha256", sha256(F.col("text"))).withColumn("locator", F.lit(None)))
        found = found.join(clashing, "digest", "left_anti").unionByName(own.drop("text"))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256", "locator")
