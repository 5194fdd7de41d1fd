"""Streaming versions of four reports, kept current while rows arrive.

Each job reads a raw table as an append-only file stream (new files are new rows),
deduplicates on the table's key where rows may arrive twice, aggregates in update mode
and appends the updated rows to a changelog table (see ``changelog``). Late rows count
in their own week, month or visit however late they are, so no watermark drops state:
deduplication state grows with the number of distinct keys and is kept in the
configured state store (RocksDB in the recommended settings). A checkpoint folder makes
a stopped job resume where it left off without losing or double counting rows.

The per-visit funnel keeps its views in files instead: a state store with an entry per view
costs many times what sorting the views does.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shoplens.functions import rate, week_start
from shoplens.operators.columns import COGS, ORDER, PRICE, PVID, SID, TS, URL
from shoplens.operators.paths import visit_runs
from shoplens.plans import params as P
from shoplens.sources.schemas import SCHEMAS
from shoplens.streaming.changelog import current_state, writer


def read_stream(spark: SparkSession, table: str, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` with the table's declared schema.

    ``source`` is a folder of Parquet files, or one file, in which case its folder is
    watched for that file name only.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_folder(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


@dataclass
class StreamJob:
    """A streaming aggregation with its output schema and key."""

    name: str
    table: str
    keys: tuple
    schema: StructType
    build: callable

    def start(self, spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Start over ``source``, keeping state in ``<out_dir>/checkpoint`` and the
        changelog in ``<out_dir>/table``, and return the running query. With
        ``available_now`` it processes every file present and stops; starting it again
        later resumes from the checkpoint."""
        updates = self.build(read_stream(spark, self.table, source, max_files_per_trigger))
        query = (updates.writeStream.outputMode("update")
                 .foreachBatch(self.writer(spark, out_dir))
                 .option("checkpointLocation", f"{out_dir}/checkpoint")
                 .queryName(f"{self.name}_{os.path.basename(out_dir)}"))
        query = query.trigger(availableNow=True) if available_now else query
        return query.start()

    def writer(self, spark: SparkSession, out_dir: str) -> callable:
        """What each micro-batch of ``build`` is handed to."""
        return writer(f"{out_dir}/table")

    def run(self, spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
            max_files_per_trigger: int | None = None, timeout: float | None = None) -> None:
        """:meth:`start`, then with ``available_now`` wait until every present file
        is processed."""
        handle = self.start(spark, source, out_dir, available_now, max_files_per_trigger)
        if available_now:
            _finish(handle, timeout)

    def result(self, spark: SparkSession, out_dir: str) -> DataFrame:
        """The current table written by :meth:`run`."""
        return current_state(spark, f"{out_dir}/table", self.schema, self.keys)


def _weekly_device(stream: DataFrame) -> DataFrame:
    visits = stream.select(SID, TS, "device_type").dropDuplicates([SID])
    return (visits.groupBy(week_start(TS).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("all_sessions"),
                 F.count_if(F.col("device_type") == "desktop").alias("desktop_sessions"),
                 F.count_if(F.col("device_type") == "mobile").alias("mobile_sessions")))


def _page_views(stream: DataFrame) -> DataFrame:
    views = stream.select(PVID, URL).dropDuplicates([PVID])
    return views.groupBy(URL).agg(F.count(F.lit(1)).alias("views"))


def _page_sessions(stream: DataFrame) -> DataFrame:
    pairs = stream.select(URL, SID).dropDuplicates([URL, SID])
    return pairs.groupBy(URL).agg(F.count(F.lit(1)).alias("sessions"))


def _monthly_sales(stream: DataFrame) -> DataFrame:
    return (stream.groupBy(F.year(TS).alias("yr"), F.month(TS).alias("mo"))
            .agg(F.count(F.lit(1)).alias("number_of_sales"),
                 F.sum(PRICE).alias("total_revenue"),
                 F.sum(F.col(PRICE) - F.col(COGS)).alias("total_margin")))


# Funnel flags kept per visit: column -> pages.
VISIT_FUNNEL = {
    "to_products": [P.PRODUCTS],
    "to_product_page": list(P.PRODUCT_PAGES),
    "to_cart": [P.CART],
    "to_shipping": [P.SHIPPING],
    "to_billing": list(P.BILLING_PAGES),
    "to_thankyou": [P.THANK_YOU],
}


def _visit_funnel(views: DataFrame) -> DataFrame:
    """The funnel row of each visit, from its distinct views."""
    return (views.groupBy(SID)
            .agg(F.count(F.lit(1)).alias("n_views"),
                 *[F.bool_or(F.col(URL).isin(urls)).alias(flag)
                   for flag, urls in VISIT_FUNNEL.items()]))


class VisitFunnelJob(StreamJob):
    """Keeps the views seen so far in ``<out_dir>/views``, a folder per micro-batch.

    A micro-batch adds its distinct views, then writes the rows of its visits anew from all
    their views. Of earlier views it reads those in the range of its visit ids, so batches of
    recent visits skip most of the history. A replayed micro-batch overwrites its own folders.
    """

    def writer(self, spark: SparkSession, out_dir: str) -> callable:
        write_rows, folder = writer(f"{out_dir}/table"), f"{out_dir}/views"
        schema = StructType([StructField(SID, LongType()), StructField(PVID, LongType()),
                             StructField(URL, StringType()), StructField("batch_id", LongType())])

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            writer(folder)(visit_runs(batch).select(SID, PVID, URL), batch_id)
            log = spark.read.schema(schema).parquet(folder)
            views = log.where(F.col("batch_id") == batch_id).drop("batch_id")
            if batch_id > 0:
                low, high = views.agg(F.min(SID), F.max(SID)).first()
                earlier = log.where((F.col("batch_id") < batch_id) & F.col(SID).between(low, high))
                known = earlier.drop("batch_id").join(views.select(SID).distinct(), SID, "left_semi")
                views = views.unionByName(known).distinct()
            write_rows(_visit_funnel(views), batch_id)
        return write_batch


WEEKLY_SESSIONS_BY_DEVICE = StreamJob(
    "weekly_sessions_by_device", "website_sessions", ("week_start",),
    StructType([StructField("week_start", DateType()),
                StructField("all_sessions", LongType()),
                StructField("desktop_sessions", LongType()),
                StructField("mobile_sessions", LongType())]),
    _weekly_device)

PAGE_VIEWS = StreamJob(
    "page_views", "website_pageviews", (URL,),
    StructType([StructField(URL, StringType()), StructField("views", LongType())]),
    _page_views)

PAGE_SESSIONS = StreamJob(
    "page_sessions", "website_pageviews", (URL,),
    StructType([StructField(URL, StringType()), StructField("sessions", LongType())]),
    _page_sessions)

MONTHLY_SALES = StreamJob(
    "monthly_sales", "web_orders", ("yr", "mo"),
    StructType([StructField("yr", IntegerType()), StructField("mo", IntegerType()),
                StructField("number_of_sales", LongType()),
                StructField("total_revenue", DecimalType(22, 2)),
                StructField("total_margin", DecimalType(23, 2))]),
    _monthly_sales)

VISIT_FUNNEL_FLAGS = VisitFunnelJob(
    "visit_funnel", "website_pageviews", (SID,),
    StructType([StructField(SID, LongType()), StructField("n_views", LongType())]
               + [StructField(flag, BooleanType()) for flag in VISIT_FUNNEL]),
    lambda stream: stream.select(SID, PVID, URL))


def top_pages_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct visits and views per URL, from the two page changelogs under ``out_dir``."""
    sessions = PAGE_SESSIONS.result(spark, f"{out_dir}/sessions")
    views = PAGE_VIEWS.result(spark, f"{out_dir}/views")
    return sessions.join(views, URL, "full").select(
        URL, F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.coalesce("views", F.lit(0)).alias("views"))


def run_top_pages(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None, timeout: float | None = None) -> None:
    """Run both page streams (distinct visits per URL, distinct views per URL) side by
    side; they read the same files but keep separate state and changelogs."""
    handles = [job.start(spark, source, f"{out_dir}/{part}", available_now, max_files_per_trigger)
               for job, part in ((PAGE_SESSIONS, "sessions"), (PAGE_VIEWS, "views"))]
    if available_now:
        for handle in handles:
            _finish(handle, timeout)


def _finish(handle: StreamingQuery, timeout: float | None) -> None:
    """Wait for an available-now query; raise its error, or a timeout, if it did not end."""
    if handle.awaitTermination(timeout) is False:
        handle.stop()
        raise TimeoutError(f"stream {handle.name} did not finish within {timeout} s")


# Kept per visit: its week and channel, NULL until the visit arrives, and its orders so far.
VISIT_ORDERS = StructType([
    StructField(SID, LongType()),
    StructField("visit", StructType([StructField("week_start", DateType()),
                                     StructField("utm_source", StringType()),
                                     StructField("utm_campaign", StringType())])),
    StructField("orders", LongType()), StructField("revenue", DecimalType(22, 2))])


def run_conversion(spark: SparkSession, sessions: str, orders: str, out_dir: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None,
                   timeout: float | None = None) -> None:
    """Stream visits and orders side by side into one table with a row per visit.

    Either may come first: an order waits in its visit's row for the visit to arrive. Repeated
    visits change nothing. Starting again with the same ``out_dir`` resumes from the checkpoint.
    """
    visit = F.struct(week_start(TS).alias("week_start"), "utm_source", "utm_campaign")
    visits = read_stream(spark, "website_sessions", sessions, max_files_per_trigger).select(
        SID, visit.alias("visit"), F.lit(None).cast("decimal(12,2)").alias(PRICE))
    placed = read_stream(spark, "web_orders", orders, max_files_per_trigger).select(
        SID, F.lit(None).cast(VISIT_ORDERS["visit"].dataType).alias("visit"), PRICE)
    updates = visits.unionByName(placed).groupBy(SID).agg(
        F.max("visit").alias("visit"), F.count(PRICE).alias("orders"), F.sum(PRICE).alias("revenue"))
    query = (updates.writeStream.outputMode("update").foreachBatch(writer(f"{out_dir}/table"))
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .queryName(f"conversion_{os.path.basename(out_dir)}"))
    handle = (query.trigger(availableNow=True) if available_now else query).start()
    if available_now:
        _finish(handle, timeout)


def conversion_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Weekly visits, orders, revenue and conversion per source and campaign, from what
    :func:`run_conversion` has written so far. Orders without a visit count nowhere."""
    visits = current_state(spark, f"{out_dir}/table", VISIT_ORDERS, [SID]).where("visit is not null")
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    return (visits.select("visit.*", "orders", "revenue")
            .groupBy("week_start", "utm_source", "utm_campaign")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"), revenue)
            .withColumn("session_to_order_conv_rt", rate("orders", "sessions")))
