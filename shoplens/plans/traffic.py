"""Traffic reports: where visits come from, how they trend and how they convert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import in_range, rate, week_start
from shoplens.functions.ratios import per_unit
from shoplens.operators.columns import SID, TS
from shoplens.operators.conversion import conversion
from shoplens.operators.visits import distinct_visits, segment
from shoplens.plans import params as P

_CHANNEL = ("utm_source", "utm_campaign", "device_type")


def traffic_sources(sessions: DataFrame, end: str = P.TRAFFIC_SOURCES_END) -> DataFrame:
    """Visits before ``end`` per utm_source, utm_campaign and http_referer, exactly as
    stored (NULL is a group of its own), smallest groups first."""
    keys = ["utm_source", "utm_campaign", "http_referer"]
    return (sessions.where(in_range(TS, end=end))
            .groupBy(*keys).agg(F.count_distinct(SID).alias("total_sessions"))
            .orderBy("total_sessions", *keys))


def source_conversion(sessions: DataFrame, orders: DataFrame,
                      end: str = P.SOURCE_CONVERSION_END,
                      cohort: dict = P.PAID_NONBRAND) -> DataFrame:
    """One row: visits of the segment created before ``end``, their orders placed at
    any time, and orders per visit (may exceed 1)."""
    visits = distinct_visits(sessions.where(in_range(TS, end=end) & segment(**cohort)))
    counts = conversion(visits, orders)
    return counts.select("sessions", "orders",
                         rate("orders", "sessions").alias("session_to_order_conv_rt"))


def weekly_paid_sessions(sessions: DataFrame, end: str = P.WEEKLY_PAID_END,
                         cohort: dict = P.PAID_NONBRAND) -> DataFrame:
    """Visits of the segment before ``end`` per Sunday-to-Saturday week, labelled by the
    earliest visit date of the week."""
    return (sessions.where(in_range(TS, end=end) & segment(**cohort))
            .groupBy(week_start(TS).alias("_week"))
            .agg(F.min(F.to_date(TS)).alias("start_of_week"),
                 F.count_distinct(SID).alias("sessions"))
            .drop("_week"))


def device_conversion(sessions: DataFrame, orders: DataFrame,
                      end: str = P.DEVICE_CONVERSION_END) -> DataFrame:
    """Visits, orders and orders per visit by device_type (as stored) for all visits
    created before ``end``."""
    visits = distinct_visits(sessions.where(in_range(TS, end=end)), "device_type")
    return (conversion(visits, orders, by=["device_type"])
            .select("device_type", "sessions", "orders",
                    rate("orders", "sessions").alias("session_to_order_conv_rt")))


def weekly_sessions_by_device(sessions: DataFrame, end: str = P.WEEKLY_DEVICE_END,
                              devices: tuple = ("desktop", "mobile")) -> DataFrame:
    """Visits before ``end`` per week, one column per device. Visits of other or NULL
    devices still make their week appear and can set its ``start_of_week``."""
    visits = sessions.where(in_range(TS, end=end)).select(SID, TS, "device_type").distinct()
    counts = [F.count_if(F.col("device_type") == d).alias(f"{d}_sessions") for d in devices]
    return (visits.groupBy(week_start(TS).alias("_week"))
            .agg(F.min(F.to_date(TS)).alias("start_of_week"), *counts)
            .drop("_week"))


def weekly_sessions_by_channel(sessions: DataFrame) -> DataFrame:
    """Visits per week_start (Sunday), utm_source, utm_campaign and device_type over the
    whole history, values exactly as stored."""
    visits = sessions.select(SID, TS, *_CHANNEL).distinct()
    return (visits.groupBy(week_start(TS).alias("week_start"), *_CHANNEL)
            .agg(F.count(F.lit(1)).alias("sessions")))


def approx_weekly_sessions_by_channel(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct visits per week, source, campaign and device.

    Uses mergeable HLL sketches (relative standard error about 0.8% with the default
    ``lg_config_k``); small groups are counted almost exactly and repeated rows do not
    inflate the estimate. The set of groups is exact.
    """
    return (sessions.groupBy(week_start(TS).alias("week_start"), *_CHANNEL)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(SID, lg_config_k))
                 .cast("double").alias("sessions")))


def monthly_conversion_by_channel(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per visit month, source, campaign and device: visits, their orders at any time,
    revenue, conversion and revenue per visit."""
    visits = distinct_visits(sessions, TS, *_CHANNEL)
    counts = conversion(visits, orders,
                        by=[F.year(TS).alias("yr"), F.month(TS).alias("mo"), *_CHANNEL])
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)"))
    return counts.select(
        "yr", "mo", *_CHANNEL, "sessions", "orders", revenue.alias("revenue"),
        rate("orders", "sessions").alias("session_to_order_conv_rt"),
        per_unit(revenue, "sessions").alias("revenue_per_session"))


def channel_group(source: str = "utm_source", campaign: str = "utm_campaign",
                  referer: str = "http_referer") -> Column:
    """Channel group of a visit from its tracking values, compared exactly as stored:
    direct type-in (no source, no referrer), organic search (no source, a referrer),
    paid nonbrand, paid brand, paid social (the pilot campaign), other paid."""
    return (F.when(F.col(source).isNull() & F.col(referer).isNull(), "direct_type_in")
            .when(F.col(source).isNull(), "organic_search")
            .when(F.col(campaign) == "nonbrand", "paid_nonbrand")
            .when(F.col(campaign) == "brand", "paid_brand")
            .when(F.col(campaign) == "pilot", "paid_social")
            .otherwise("other_paid"))


def channel_group_monthly(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per visit month and channel group: visits, their orders at any time and
    orders per visit, to follow how the channel mix shifts from paid to free traffic."""
    visits = distinct_visits(sessions, TS, "utm_source", "utm_campaign", "http_referer")
    counts = conversion(visits, orders, by=[F.year(TS).alias("yr"), F.month(TS).alias("mo"),
                                            channel_group().alias("channel_group")])
    return counts.select("yr", "mo", "channel_group", "sessions", "orders",
                         rate("orders", "sessions").alias("session_to_order_conv_rt"))


def weekday_hour_sessions(sessions: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday ... 7 = Saturday) and hour of the visit's start: visits,
    the number of dates of that weekday holding any visit, and the average visits per
    such day (rounded half up to 2 places), for staffing and bid schedules."""
    visits = distinct_visits(sessions, TS)
    per_slot = (visits.groupBy(F.dayofweek(TS).alias("weekday"), F.hour(TS).alias("hour"))
                .agg(F.count(F.lit(1)).alias("sessions")))
    # At most seven rows, so broadcasting them is bounded whatever the data size.
    days = (visits.select(F.to_date(TS).alias("_day")).distinct()
            .groupBy(F.dayofweek("_day").alias("weekday")).agg(F.count(F.lit(1)).alias("days")))
    return (per_slot.join(F.broadcast(days), "weekday")
            .select("weekday", "hour", "sessions", "days",
                    rate("sessions", "days", 2).alias("avg_sessions")))
