"""User reports: what brought buyers, who comes back, and carts left behind."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import per_unit, rate
from shoplens.operators.columns import ITEM, ORDER, PRICE, PVID, REFUND, SID, TS, URL, USER
from shoplens.operators.conversion import conversion
from shoplens.operators.visits import distinct_visits, join_views, visit_orders, visit_users
from shoplens.plans import params as P

_CHANNEL = ["utm_source", "utm_campaign"]
_MONEY = "decimal(22,2)"
# Bounds the memory of a task that puts visits in order.
VISITS_PER_TASK = 400_000


def repeat_visit_conversion(sessions: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders, conversion and revenue per visit of users' first and repeat visits.

    ``visit_type`` is NULL for visits of unknown users. The first visit is found by an
    aggregate and joined back by visit id, so a user with very many visits is no hot key.
    """
    visits = distinct_visits(sessions, TS).join(visit_users(users), SID, "left")
    firsts = (visits.where(F.col(USER).isNotNull()).groupBy(USER)
              .agg(F.min_by(SID, F.struct(TS, SID)).alias(SID))
              .select(SID, F.lit("first").alias("_first")))
    kind = F.when(F.col(USER).isNotNull(), F.coalesce("_first", F.lit("repeat")))
    typed = visits.join(firsts, SID, "left").select(SID, kind.alias("visit_type"))
    revenue = F.coalesce("revenue", F.lit(0).cast(_MONEY))
    return conversion(typed, orders, by=["visit_type"]).select(
        "visit_type", "sessions", "orders",
        rate("orders", "sessions").alias("session_to_order_conv_rt"),
        per_unit(revenue, "sessions").alias("revenue_per_session"))


def acquisition_cohorts(sessions: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of users' first visit and months since: users who visited, their share of
    the cohort, and the orders and revenue of that month's visits."""
    month = (F.year(TS) * 12 + F.month(TS) - 1).alias("_month")
    monthly = (distinct_visits(sessions, TS).join(visit_users(users), SID)
               .join(visit_orders(orders), SID, "left")
               .groupBy(USER, month)
               .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    # From here on a user has at most one row per month.
    cohort = F.min("_month").over(Window.partitionBy(USER)).alias("_cohort")
    counts = (monthly.select("*", cohort)
              .groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users"),
                   F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                   F.coalesce(F.sum("revenue"), F.lit(0)).cast(_MONEY).alias("revenue")))
    # All users of a cohort are active in its first month.
    everyone = F.max("active_users").over(Window.partitionBy("_cohort"))
    return (counts.withColumn("cohort_users", everyone)
            .select(F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_yr"),
                    (F.col("_cohort") % 12 + 1).alias("cohort_mo"), "months_since", "cohort_users",
                    "active_users", rate("active_users", "cohort_users").alias("retention_rt"),
                    "orders", "revenue"))


def channel_attribution(sessions: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue credited to the source and campaign of the first visit, of the
    ordering visit, and in equal parts of all visits up to it.

    The n-th visit's order gives 1/n to each visit up to the n-th, so a visit earns the sum
    of these parts over its own and all later visits. Places and sums are taken within a
    user's day and completed by per-day totals: a user with very many visits is spread over
    as many tasks as days, and no order is joined to its visits. There are as many tasks as keep
    each at about ``VISITS_PER_TASK`` visits.
    """
    known = F.col(USER).isNotNull()
    tasks = max(sessions.sparkSession.sparkContext.defaultParallelism,
                ceil(sessions.count() / VISITS_PER_TASK))
    sessions, users, orders = [t.repartition(tasks, SID) for t in (sessions, users, orders)]
    visits = (distinct_visits(sessions, TS, *_CHANNEL)
              .join(visit_users(users), SID, "left").join(visit_orders(orders), SID, "left")
              .select(SID, TS, *_CHANNEL, known.alias("_known"),
                      F.coalesce(USER, SID).alias("_buyer"), F.to_date(TS).alias("_day"),
                      F.coalesce("orders", F.lit(0)).alias("orders"),
                      F.coalesce("revenue", F.lit(0)).cast(_MONEY).alias("revenue")))
    buyer, day = ["_known", "_buyer"], ["_known", "_buyer", "_day"]
    visits = visits.repartition(tasks, *day)
    totals = Window.partitionBy(*buyer).rowsBetween(Window.unboundedPreceding, -1)

    earlier = (visits.groupBy(*day).agg(F.count(F.lit(1)).alias("_n")).repartition(tasks, *buyer)
               .select(*day, F.coalesce(F.sum("_n").over(totals.orderBy("_day")), F.lit(0))
                       .alias("_before")).repartition(tasks, *day))
    place = F.row_number().over(Window.partitionBy(*day).orderBy(TS, SID)) + F.col("_before")
    parts = (visits.join(earlier, day).withColumn("_place", place)
             .withColumn("_orders", F.col("orders") / F.col("_place"))
             .withColumn("_revenue", F.col("revenue").cast("double") / F.col("_place")))

    newest_first = totals.orderBy(F.desc("_day"))
    later = (parts.groupBy(*day).agg(F.sum("_orders").alias("_o"), F.sum("_revenue").alias("_r"))
             .repartition(tasks, *buyer)
             .select(*day, *[F.coalesce(F.sum(c).over(newest_first), F.lit(0.0)).alias(f"_later{c}")
                             for c in ("_o", "_r")]).repartition(tasks, *day))
    same_day = (Window.partitionBy(*day).orderBy(F.desc(TS), F.desc(SID))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shared = (parts.withColumn("_o", F.sum("_orders").over(same_day))
              .withColumn("_r", F.sum("_revenue").over(same_day)).join(later, day)
              .groupBy(*_CHANNEL)
              .agg(F.sum("orders").alias("last_orders"), F.sum("revenue").alias("last_revenue"),
                   F.sum(F.col("_o") + F.col("_later_o")).alias("linear_orders"),
                   F.sum(F.col("_r") + F.col("_later_r")).alias("linear_revenue")))
    first = (visits.groupBy(*buyer)
             .agg(F.min_by(F.struct(*_CHANNEL), F.struct(TS, SID)).alias("_first"),
                  F.sum("orders").alias("first_orders"), F.sum("revenue").alias("first_revenue"))
             .groupBy("_first.utm_source", "_first.utm_campaign")
             .agg(F.sum("first_orders").alias("first_orders"),
                  F.sum("first_revenue").alias("first_revenue")))

    types = {"first_orders": "bigint", "first_revenue": _MONEY, "last_orders": "bigint",
             "last_revenue": _MONEY, "linear_orders": "double", "linear_revenue": "double"}
    return (shared.unionByName(first, allowMissingColumns=True).groupBy(*_CHANNEL)
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
                   for name, kind in types.items()]))


def abandoned_carts(views: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Visits that viewed the cart but never ordered: user, time of the last cart view, the
    product page seen last before it, and the furthest checkout step."""
    page, view = F.col(URL), F.col(PVID)
    in_cart = F.when(page == P.CART, view)
    step = (F.when(F.bool_or(page.isin(*P.BILLING_PAGES)), "billing")
            .when(F.bool_or(page == P.SHIPPING), "shipping").otherwise("cart"))
    carts = (views.where(page.isin(P.CART, P.SHIPPING, *P.BILLING_PAGES)).groupBy(SID)
             .agg(F.max(in_cart).alias("_cart"), F.max_by(TS, in_cart).alias("cart_at"),
                  step.alias("last_step"))
             .where(F.col("_cart").isNotNull())
             .join(orders.select(SID), SID, "left_anti"))
    products = views.where(page.isin(*P.PRODUCT_PAGES)).select(SID, PVID, URL)
    seen = (join_views(products, carts.select(SID, "_cart")).where(view < F.col("_cart"))
            .groupBy(SID).agg(F.max_by(URL, PVID).alias("product_seen")))
    return (carts.join(seen, SID, "left").join(visit_users(users), SID, "left")
            .select(SID, USER, "cart_at", "product_seen", "last_step"))


def user_summary(sessions: DataFrame, users: DataFrame, orders: DataFrame, items: DataFrame,
                 refunds: DataFrame) -> DataFrame:
    """One row per user: time and channel of the first visit, last visit, visits, orders placed
    by them, last order, revenue and refunds. Everything is summed per visit first."""
    returned = (refunds.groupBy(ITEM).agg(F.sum(REFUND).alias("_r")).join(items, ITEM)
                .groupBy(ORDER).agg(F.sum("_r").alias("refunded")))
    placed = (orders.join(returned, ORDER, "left").groupBy(SID)
              .agg(F.count(ORDER).alias("orders"), F.max(TS).alias("last_order_at"),
                   F.sum(PRICE).alias("revenue"), F.sum("refunded").alias("refunded")))
    visits = (distinct_visits(sessions, TS, *_CHANNEL).join(visit_users(users), SID)
              .join(placed, SID, "left"))
    first = F.min_by(F.struct(TS, *_CHANNEL), F.struct(TS, SID)).alias("_first")
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
            for name, kind in (("orders", "bigint"), ("revenue", _MONEY), ("refunded", _MONEY))]
    return (visits.groupBy(USER)
            .agg(first, F.max(TS).alias("last_visit_at"), F.count(F.lit(1)).alias("sessions"),
                 F.max("last_order_at").alias("last_order_at"), *sums)
            .select(USER, F.col(f"_first.{TS}").alias("first_visit_at"),
                    F.col("_first.utm_source").alias("first_source"),
                    F.col("_first.utm_campaign").alias("first_campaign"), "last_visit_at",
                    "sessions", "orders", "last_order_at", "revenue", "refunded"))
