"""Per-visit building blocks: distinct visits, view profiles, order totals and page flags.

Every function returns at most one row per visit, computed with aggregations that
combine partial results before the shuffle, so a visit holding a large share of all
page views never has its rows gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.columns import LEAD_PRODUCT, ORDER, PRICE, PVID, SID, URL, USER


def segment(**values: str) -> Column:
    """Exact-match predicate on visit columns, e.g. ``segment(utm_source="gsearch")``.

    Values are compared as stored: case, blanks and spelling variants do not match.
    """
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return cond


def distinct_visits(sessions: DataFrame, *columns: str) -> DataFrame:
    """One row per visit id, carrying ``columns``.

    Rows that share a visit id are whole copies of one visit, so any one stands for it.
    """
    return sessions.select(SID, *columns).dropDuplicates([SID])


def visit_users(users: DataFrame) -> DataFrame:
    """One row per visit whose user is known: ``user_id``."""
    return users.where(F.col(USER).isNotNull()).select(SID, USER).dropDuplicates([SID])


def join_views(views: DataFrame, per_visit: DataFrame, spread: int = 16) -> DataFrame:
    """``views`` joined to the one row that ``per_visit`` has for their visit.

    A visit's views are spread over ``spread`` join keys and its row is repeated for each,
    so a visit that holds a large share of all views does not end up in one task.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    return (views.withColumn("_part", F.pmod(F.hash(PVID), F.lit(spread)))
            .join(per_visit.withColumn("_part", parts), [SID, "_part"]).drop("_part"))


def view_profile(views: DataFrame, after: Column | None = None) -> DataFrame:
    """One row per visit that has views, over all of its views at any time.

    Columns: ``first_pv`` and ``landing_page`` (smallest view id and its URL),
    ``last_pv`` and ``exit_page`` (largest id and its URL), ``total_views`` (distinct
    view ids). With ``after`` (a view-id threshold), also ``first_pv_after`` and
    ``landing_page_after``: the smallest id strictly above it and that view's URL.
    View order is id order, never time order. Unused columns are pruned by the optimizer.
    """
    pv = F.col(PVID)
    aggs = [
        F.min(pv).alias("first_pv"),
        F.min_by(URL, pv).alias("landing_page"),
        F.max(pv).alias("last_pv"),
        F.max_by(URL, pv).alias("exit_page"),
        F.count_distinct(pv).alias("total_views"),
    ]
    if after is not None:
        later = F.when(pv > after, pv)
        aggs += [F.min(later).alias("first_pv_after"),
                 F.min_by(URL, later).alias("landing_page_after")]
    return views.groupBy(SID).agg(*aggs)


def visit_orders(orders: DataFrame, lead_products: Sequence[int] = ()) -> DataFrame:
    """One row per visit with orders: ``orders``, ``revenue`` (sum of price_usd) and,
    per product id ``p`` in ``lead_products``, ``orders_led_by_p``.

    Order ids are unique in the orders table, so counting rows counts distinct orders.
    """
    aggs = [F.count(ORDER).alias("orders"), F.sum(PRICE).alias("revenue")]
    aggs += [F.count_if(F.col(LEAD_PRODUCT) == p).alias(f"orders_led_by_{p}")
             for p in lead_products]
    return orders.groupBy(SID).agg(*aggs)


def page_flags(views: DataFrame, pages: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per visit with views: per label, 1 if the visit viewed one of its URLs, else 0.

    Flags are independent of one another and of view order.
    """
    aggs = [F.max(F.when(F.col(URL).isin(list(urls)), 1).otherwise(0)).alias(label)
            for label, urls in pages.items()]
    return views.groupBy(SID).agg(*aggs)
