"""Funnels: step flags per visit, anchored steps after a page view, and step counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.columns import PVID, SID, URL


def anchored_steps(views: DataFrame, anchors: DataFrame, steps: Mapping[str, Sequence[str]],
                   label: str = "label") -> DataFrame:
    """Per ``label`` and visit of ``anchors``: 0/1 per step, 1 when the visit has a view
    of one of the step's URLs with a larger id than one of its anchors of that label.

    ``anchors`` holds anchor views (``label``, visit id, view id). A step view follows
    some anchor exactly when the visit's largest id among the step's views exceeds its
    smallest anchor id, so two per-visit aggregates replace the expansion of every
    anchor into all later views of its visit. Steps are independent; their order does
    not matter.
    """
    pv = F.col(PVID)
    first = anchors.groupBy(label, SID).agg(F.min(PVID).alias("anchor_pv"))
    step_urls = sorted({u for urls in steps.values() for u in urls})
    last_step = (views.where(F.col(URL).isin(step_urls))
                 .groupBy(SID)
                 .agg(*[F.max(F.when(F.col(URL).isin(list(urls)), pv)).alias(f"_last_{name}")
                        for name, urls in steps.items()]))
    joined = first.join(last_step, SID, "left")
    flags = [F.coalesce((F.col(f"_last_{name}") > F.col("anchor_pv")).cast("int"), F.lit(0))
             .alias(name) for name in steps]
    return joined.select(label, SID, *flags)


def step_counts(flags: DataFrame, steps: Sequence[str], by: Sequence[str] = (),
                total: str = "sessions") -> DataFrame:
    """Per group: ``total`` visits and, per step flag column, the visits flagged 1."""
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(F.col(step) == 1).alias(step) for step in steps]
    return flags.groupBy(*by).agg(*aggs)
