"""Order totals and cross-sell of add-on products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.columns import COGS, ORDER, PRICE


def sales(orders: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Per group of orders: ``orders``, ``revenue`` (sum of price_usd) and ``margin``
    (sum of price_usd minus cogs_usd over orders whose cost is known; NULL if none).

    Order ids are unique in the orders table, so counting rows counts distinct orders.
    """
    return orders.groupBy(*by).agg(
        F.count(ORDER).alias("orders"),
        F.sum(PRICE).alias("revenue"),
        F.sum(F.col(PRICE) - F.col(COGS)).alias("margin"),
    )


def addon_flags(items: DataFrame, products: Sequence[int]) -> DataFrame:
    """One row per order with an add-on line (``is_primary_item = 0``): per product
    id ``p``, ``addon_p`` is true when one of the order's add-on lines is ``p``.
    Repeated lines count once; products outside ``products`` get no column."""
    product = F.col("product_id")
    return (items.where(F.col("is_primary_item") == 0)
            .groupBy(ORDER)
            .agg(*[F.bool_or(product == p).alias(f"addon_{p}") for p in products]))


def cross_sell(orders: DataFrame, items: DataFrame, products: Sequence[int],
               by: Sequence[Column | str]) -> DataFrame:
    """Per group of orders: ``orders``, ``add_on_orders`` (orders with any add-on
    line) and ``xsold_p`` per product id: orders holding ``p`` as an add-on.

    The add-on condition is applied to the lines before the left join, so orders
    without add-ons, or without any lines, stay in ``orders``. Lines of orders absent
    from ``orders`` are ignored.
    """
    flags = addon_flags(items, products).withColumn("_has_addon", F.lit(True))
    joined = orders.join(flags, ORDER, "left")
    aggs = [F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_has_addon")).alias("add_on_orders")]
    aggs += [F.count_if(F.col(f"addon_{p}")).alias(f"xsold_p{p}") for p in products]
    return joined.groupBy(*by).agg(*aggs)
