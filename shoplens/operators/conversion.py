"""Visits, orders and revenue per group of visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.columns import SID
from shoplens.operators.visits import visit_orders


def conversion(visits: DataFrame, orders: DataFrame, by: Sequence[Column | str] = (),
               lead_products: Sequence[int] = ()) -> DataFrame:
    """Per group of visits: ``sessions``, ``orders`` placed by them at any time,
    ``revenue`` (NULL when the group has no order) and ``orders_led_by_p``.

    ``visits`` holds one row per visit. Orders are first reduced to one row per visit
    and then joined one to one, so no distinct count is needed to undo join fan-out.
    Orders of visits absent from ``visits`` count nowhere.
    """
    per_visit = visit_orders(orders, lead_products)
    joined = visits.join(per_visit, SID, "left")
    aggs = [
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ]
    aggs += [F.coalesce(F.sum(f"orders_led_by_{p}"), F.lit(0)).cast("bigint")
             .alias(f"orders_led_by_{p}") for p in lead_products]
    return joined.groupBy(*by).agg(*aggs)
