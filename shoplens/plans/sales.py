"""Sales reports: monthly sales, product launches and cross-sell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import in_range, per_unit, rate
from shoplens.operators.columns import COGS, ITEM, LEAD_PRODUCT, ORDER, PRICE, REFUND, SID, TS, URL
from shoplens.operators.conversion import conversion
from shoplens.operators.sales import cross_sell, sales
from shoplens.operators.visits import distinct_visits
from shoplens.plans import params as P


def monthly_sales(orders: DataFrame, end: str = P.MONTHLY_SALES_END) -> DataFrame:
    """Per calendar month of the order, for orders before ``end``: orders, revenue and
    margin (orders with unknown cost count in revenue only)."""
    return (sales(orders.where(in_range(TS, end=end)),
                  by=[F.year(TS).alias("yr"), F.month(TS).alias("mo")])
            .select("yr", "mo", F.col("orders").alias("number_of_sales"),
                    F.col("revenue").alias("total_revenue"),
                    F.col("margin").alias("total_margin")))


def order_lag_by_month(sessions: DataFrame, orders: DataFrame,
                       late_after_minutes: int = 60) -> DataFrame:
    """Per calendar month of the order: orders, those whose visit is known
    (``matched_orders``), and for those the average and longest time from the visit's
    start to the order in minutes (whole seconds, rounded half up to 2 places) and the
    orders placed more than ``late_after_minutes`` after the visit started. Long lags
    show buyers who come back to an open tab; negative ones flag clock problems. The
    wall-clock difference is exact in a UTC session (the recommended setting)."""
    visits = distinct_visits(sessions, TS).select(SID, F.col(TS).alias("_visit_at"))
    lag = F.timestamp_diff("SECOND", F.col("_visit_at"), F.col(TS))
    per_month = (orders.select(SID, TS).join(visits, SID, "left")
                 .groupBy(F.year(TS).alias("yr"), F.month(TS).alias("mo"))
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.count(lag).alias("matched_orders"),
                      F.sum(lag.cast("decimal(38,0)")).alias("_lag_sum"),
                      F.max(lag).alias("_lag_max"),
                      F.count_if(lag > late_after_minutes * 60).alias("late_orders")))
    return per_month.select(
        "yr", "mo", "orders", "matched_orders",
        rate("_lag_sum", F.col("matched_orders") * 60, 2).alias("avg_minutes_to_order"),
        rate("_lag_max", F.lit(60), 2).alias("max_minutes_to_order"), "late_orders")


def order_basket_monthly(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per calendar month of the order: orders, their order lines (``items``), lines per
    order, average order value (price_usd of the order, rounded half up to 2 places),
    orders holding at least one add-on line, their share, and the price of all add-on
    lines. It shows whether cross-selling grows the basket over time.

    Lines are summed per order first (a few per order, combined before the shuffle),
    then joined to the orders, so orders without lines count with none and lines of
    unknown orders are ignored. Order and line ids are unique, so rows are counted.
    """
    addon = F.col("is_primary_item") == 0
    per_order = (items.groupBy(ORDER)
                 .agg(F.count(F.lit(1)).alias("_lines"),
                      F.count_if(addon).alias("_addon_lines"),
                      F.sum(F.when(addon, F.col(PRICE))).alias("_addon_revenue")))
    per_month = (orders.select(ORDER, TS, PRICE).join(per_order, ORDER, "left")
                 .groupBy(F.year(TS).alias("yr"), F.month(TS).alias("mo"))
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.coalesce(F.sum("_lines"), F.lit(0)).alias("items"),
                      F.sum(PRICE).alias("_revenue"),
                      F.count_if(F.col("_addon_lines") > 0).alias("add_on_orders"),
                      F.coalesce(F.sum("_addon_revenue"), F.lit(0)).alias("add_on_revenue")))
    return per_month.select(
        "yr", "mo", "orders", "items", rate("items", "orders").alias("items_per_order"),
        per_unit("_revenue", "orders", 2).alias("avg_order_value"), "add_on_orders",
        rate("add_on_orders", "orders").alias("add_on_rate"), "add_on_revenue")


def product_line_sales_monthly(items: DataFrame) -> DataFrame:
    """Per calendar month of the order line and product: lines sold, those sold as the
    lead product and as an add-on, revenue and margin of the lines. Unlike the
    lead-product view of sales, a product's cross-sold units count here too.

    One aggregation over the lines, combined before the shuffle; line ids are unique,
    so rows are counted.
    """
    lead = F.col("is_primary_item") == 1
    return (items.groupBy(F.year(TS).alias("yr"), F.month(TS).alias("mo"), "product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(lead).alias("lead_lines"),
                 F.count_if(~lead).alias("add_on_lines"),
                 F.sum(PRICE).alias("revenue"),
                 F.sum(F.col(PRICE) - F.col(COGS)).alias("margin")))


def monthly_product_sales(orders: DataFrame) -> DataFrame:
    """Per calendar month and lead product, over the whole history: orders, revenue, margin."""
    return sales(orders, by=[F.year(TS).alias("yr"), F.month(TS).alias("mo"), LEAD_PRODUCT])


def product_launch_trend(sessions: DataFrame, orders: DataFrame, start: str = P.LAUNCH_START,
                         end: str = P.LAUNCH_END,
                         products: Sequence[int] = P.LAUNCH_PRODUCTS) -> DataFrame:
    """Per visit month, for visits created strictly between ``start`` and ``end``:
    orders at any time, conversion, revenue per visit and orders led by each product."""
    visits = distinct_visits(sessions.where(in_range(TS, start, end)), TS)
    counts = conversion(visits, orders, by=[F.year(TS).alias("yr"), F.month(TS).alias("mo")],
                        lead_products=products)
    return counts.select(
        "yr", "mo", "orders", rate("orders", "sessions").alias("session_to_order_conv_rt"),
        per_unit("revenue", "sessions").alias("revenue_per_session"),
        *[F.col(f"orders_led_by_{p}").alias(f"prod{p}_orders") for p in products])


def product_first_seen(views: DataFrame, url: str = P.LOVE_BEAR) -> DataFrame:
    """One row: the earliest time of a view of ``url`` (NULL when there is none)."""
    return views.where(F.col(URL) == url).agg(F.min(TS).alias("first_launched"))


def _lead(orders: DataFrame, *extra) -> DataFrame:
    return orders.select(ORDER, *extra, F.col(LEAD_PRODUCT).alias("product"))


def cross_sell_counts(orders: DataFrame, items: DataFrame,
                      products: Sequence[int] = P.CROSS_SELL_PRODUCTS) -> DataFrame:
    """Per lead product, over all orders: orders holding each product as an add-on."""
    counts = cross_sell(_lead(orders), items, products, by=["product"])
    return counts.select("product", *[f"xsold_p{p}" for p in products])


def cross_sell_rates(orders: DataFrame, items: DataFrame,
                     products: Sequence[int] = P.CROSS_SELL_PRODUCTS) -> DataFrame:
    """Per lead product: the share of its orders holding each product as an add-on."""
    counts = cross_sell(_lead(orders), items, products, by=["product"])
    return counts.select("product", *[rate(f"xsold_p{p}", "orders").alias(f"p{p}_xsold_rt")
                                      for p in products])


def cross_sell_by_quarter(orders: DataFrame, items: DataFrame,
                          products: Sequence[int] = P.ALL_PRODUCTS) -> DataFrame:
    """Per calendar quarter of the order and lead product: orders, orders with any
    add-on, and orders holding each product as an add-on."""
    lead = _lead(orders, F.year(TS).alias("yr"), F.quarter(TS).alias("qtr"))
    return cross_sell(lead, items, products, by=["yr", "qtr", "product"])


def _refunded_items(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Order lines with ``refunded``, the sum of their refunds (NULL if there is none)."""
    per_item = refunds.groupBy(ITEM).agg(F.sum(REFUND).alias("refunded"))
    return items.join(per_item, ITEM, "left")


def product_refund_rates(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per month of sale and product: lines sold, lines with a refund, their share and the
    money paid back. Refunds count in the month of the sale."""
    refunded = F.coalesce(F.sum("refunded"), F.lit(0)).cast("decimal(22,2)")
    return (_refunded_items(items, refunds)
            .groupBy(F.year(TS).alias("yr"), F.month(TS).alias("mo"), "product_id")
            .agg(F.count(ITEM).alias("items_sold"), F.count("refunded").alias("items_refunded"),
                 refunded.alias("refunded"))
            .select("yr", "mo", "product_id", "items_sold", "items_refunded",
                    rate("items_refunded", "items_sold").alias("refund_rt"), "refunded"))


def order_reconciliation(orders: DataFrame, items: DataFrame, refunds: DataFrame,
                         views: DataFrame) -> DataFrame:
    """Per order found among the orders or the order lines: the charge, its lines' total, the
    gap between them, refunds, and whether the visit saw the thank-you page.

    Refunds of unknown lines are in no row; see :func:`stray_refunds`.
    """
    lines = (_refunded_items(items, refunds).groupBy(ORDER)
             .agg(F.count(ITEM).alias("order_lines"), F.sum(PRICE).alias("lines_total"),
                  F.sum("refunded").alias("refunded")))
    thanked = (views.where(F.col(URL) == P.THANK_YOU).select(SID).distinct()
               .withColumn("_thanked", F.lit(True)))
    charges = (orders.join(thanked, SID, "left")
               .select(ORDER, F.col(PRICE).alias("charged"),
                       F.coalesce("_thanked", F.lit(False)).alias("confirmed")))
    total, refunded = [F.coalesce(c, F.lit(0)).cast("decimal(22,2)")
                       for c in ("lines_total", "refunded")]
    return charges.join(lines, ORDER, "full").select(
        ORDER, "charged", F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
        total.alias("lines_total"), (F.col("charged") - total).alias("price_gap"),
        refunded.alias("refunded"), "confirmed")


def stray_refunds(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds whose order line is unknown, unchanged."""
    return refunds.join(items.select(ITEM), ITEM, "left_anti").select(*refunds.columns)
