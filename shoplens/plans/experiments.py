"""How certain the landing page and billing page tests are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.columns import SID, URL
from shoplens.operators.visits import visit_orders
from shoplens.plans import params as P
from shoplens.plans.pages import tested_visits

NORMAL_95 = 1.96


def difference_of_means(visits: DataFrame, test: str) -> DataFrame:
    """One row: visits per side, difference of the sides' means and its 95 % interval.

    ``visits`` has one row per visit with its value on each side, ``old`` and ``new``, NULL on
    a side it isn't on. Whole visits are the unit of chance, so one on both sides counts as one
    draw. The interval follows from sums that one pass over the visits collects.
    """
    old, new = F.col("old").cast("double"), F.col("new").cast("double")
    both = old.isNotNull() & new.isNotNull()
    sums = visits.agg(
        F.count("old").alias("n_old"), F.count("new").alias("n_new"),
        F.avg(old).alias("old"), F.avg(new).alias("new"),
        F.sum(old * old).alias("old_squares"), F.sum(new * new).alias("new_squares"),
        F.coalesce(F.sum(old * new), F.lit(0.0)).alias("products"), F.count_if(both).alias("both"),
        F.coalesce(F.sum(F.when(both, old)), F.lit(0.0)).alias("old_in_both"),
        F.coalesce(F.sum(F.when(both, new)), F.lit(0.0)).alias("new_in_both"))
    shared = F.expr("products - new * old_in_both - old * new_in_both + both * old * new")
    variance = (_share("old") + _share("new")
                - 2 * F.try_divide(shared, F.expr("double(n_old) * n_new")))
    margin = NORMAL_95 * F.sqrt(F.greatest(variance, F.lit(0.0)))
    difference = F.col("new") - F.col("old")
    return sums.select(
        F.lit(test).alias("test"), F.col("n_old").alias("old_sessions"),
        F.col("n_new").alias("new_sessions"), difference.alias("difference"),
        F.when(difference.isNotNull(), difference - margin).alias("ci_low"),
        F.when(difference.isNotNull(), difference + margin).alias("ci_high"))


def _share(side: str) -> Column:
    """The variance of one side's mean."""
    return F.try_divide(F.expr(f"{side}_squares - n_{side} * {side} * {side}"),
                        F.expr(f"double(n_{side}) * n_{side}"))


def ab_test_confidence(sessions: DataFrame, views: DataFrame, orders: DataFrame) -> DataFrame:
    """Bounces of the old and the new landing page, and orders per visit of the old and the new
    billing page, with the 95 % interval of their difference."""
    page = F.col("landing_page")
    landing = tested_visits(sessions, views).select(
        *[F.when(page == url, F.col("bounced").cast("int")).alias(side)
          for side, url in (("old", P.HOME), ("new", P.LANDER_1))])
    placed = F.coalesce("orders", F.lit(0))
    billing = (views.where(F.col(URL).isin(*P.BILLING_PAGES)).groupBy(SID)
               .agg(F.bool_or(F.col(URL) == P.BILLING).alias("saw_old"),
                    F.bool_or(F.col(URL) == P.BILLING_2).alias("saw_new"))
               .join(visit_orders(orders), SID, "left")
               .select(F.when(F.col("saw_old"), placed).alias("old"),
                       F.when(F.col("saw_new"), placed).alias("new")))
    return difference_of_means(landing, "landing page").unionByName(
        difference_of_means(billing, "billing page"))
