"""The per-visit fact table and the key integrity report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.columns import ORDER, PVID, SID, TS
from shoplens.operators.integrity import dangling, repeat_checks
from shoplens.operators.visits import distinct_visits, view_profile, visit_orders


def session_summary(sessions: DataFrame, views: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per visit: its source columns as stored, landing page (smallest-id view),
    distinct views, bounce flag, orders and revenue at any time.

    The three inputs are each reduced to one row per visit, then joined on the visit id;
    all three sides are partitioned by the visit id, so the joins add no shuffle.
    """
    visits = distinct_visits(sessions, TS, "utm_source", "utm_campaign", "http_referer",
                             "device_type")
    depth = view_profile(views).select(SID, "landing_page", "total_views")
    total_views = F.coalesce(F.col("total_views"), F.lit(0))
    return (visits.join(depth, SID, "left").join(visit_orders(orders), SID, "left")
            .select(SID, TS, "utm_source", "utm_campaign", "http_referer", "device_type",
                    "landing_page", total_views.alias("total_views"),
                    (total_views == 1).alias("bounced"),
                    F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
                    F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)")
                    .alias("revenue")))


def key_integrity_report(sessions: DataFrame, views: DataFrame, orders: DataFrame,
                         items: DataFrame, products: DataFrame) -> DataFrame:
    """Violations of the key assumptions the reports rely on: always fourteen rows of
    (table_name, check_name, violating_rows), 0 when clean."""
    def rows(table: str, checks: DataFrame, names: dict) -> DataFrame:
        return checks.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                     F.col(col).cast("bigint").alias("violating_rows"))
            for check, col in names.items()])).alias("r")).select("r.*")

    repeats = {"repeated_rows": "repeated_rows", "conflicting_ids": "conflicting_ids"}
    s = rows("website_sessions", repeat_checks(sessions, SID), repeats)
    v = rows("website_pageviews",
             repeat_checks(views, PVID, null_column=TS)
             .withColumn("missing_session", dangling(views, PVID, SID, sessions, SID)),
             dict(repeats, null_time="null_rows", missing_session="missing_session"))
    o = rows("web_orders",
             repeat_checks(orders, ORDER)
             .withColumn("missing_session", dangling(orders, ORDER, SID, sessions, SID))
             .withColumn("no_lines", dangling(orders, ORDER, ORDER, items, ORDER)),
             dict(repeats, missing_session="missing_session", no_lines="no_lines"))
    i = rows("order_items",
             repeat_checks(items, "order_item_id")
             .withColumn("missing_order", dangling(items, "order_item_id", ORDER, orders, ORDER))
             .withColumn("missing_product",
                         dangling(items, "order_item_id", "product_id", products, "product_id")),
             dict(repeats, missing_order="missing_order", missing_product="missing_product"))
    return s.unionByName(v).unionByName(o).unionByName(i)
