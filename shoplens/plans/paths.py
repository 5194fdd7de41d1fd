"""Path reports: where visitors go next, page transitions and whole click paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import at, in_range, rate
from shoplens.operators.columns import PVID, SID, TS, URL
from shoplens.operators.common_runs import common_runs
from shoplens.operators.paths import (
    click_paths,
    count_transitions,
    first_anchors,
    next_view,
    path_segments,
)
from shoplens.plans import params as P


def anchor_view_periods(views: DataFrame, anchor: str = P.PRODUCTS, start: str = P.PATHS_START,
                        cutover: str = P.PATHS_CUTOVER, end: str = P.PATHS_END,
                        labels: tuple = (P.PRE_LAUNCH, P.POST_LAUNCH)) -> DataFrame:
    """Distinct ``anchor`` views created strictly between ``start`` and ``end``,
    labelled with the period before or from ``cutover``."""
    period = F.when(F.col(TS) < at(cutover), labels[0]).otherwise(labels[1])
    return (views.where((F.col(URL) == anchor) & in_range(TS, start, end))
            .select(SID, PVID, period.alias("time_period")).distinct())


def _next_after_period_anchor(views: DataFrame, anchor: str = P.PRODUCTS, **kw) -> DataFrame:
    firsts = first_anchors(anchor_view_periods(views, anchor, **kw), ["time_period"])
    return next_view(views, firsts, ["time_period"], anchor)


def session_next_view(views: DataFrame, **kw) -> DataFrame:
    """Per period and visit: the id of the view right after its first anchor view."""
    return (_next_after_period_anchor(views, **kw)
            .select("time_period", SID, F.col("next_pv").alias("min_next_pv")))


def session_next_page(views: DataFrame, **kw) -> DataFrame:
    """Per period and visit: the URL of the view right after its first anchor view
    (named ``landing_page``); NULL when the visit ends there."""
    return (_next_after_period_anchor(views, **kw)
            .select("time_period", SID, F.col("next_url").alias("landing_page")))


def next_page_paths(views: DataFrame, targets: tuple = (P.MR_FUZZY, P.LOVE_BEAR),
                    target_names: tuple = ("mrfuzzy", "lovebear"), **kw) -> DataFrame:
    """Per period: visits on the anchor page, those with a next view, and those going
    straight to each target page, each also as a share of the visits."""
    nxt = _next_after_period_anchor(views, **kw)
    counts = [F.count(F.lit(1)).alias("sessions"), F.count("next_pv").alias("w_next_pg")]
    counts += [F.count_if(F.col("next_url") == t).alias(f"to_{n}")
               for t, n in zip(targets, target_names)]
    agg = nxt.groupBy("time_period").agg(*counts)
    cols = ["time_period", "sessions", "w_next_pg",
            rate("w_next_pg", "sessions").alias("pct_w_next_pg")]
    for n in target_names:
        cols += [f"to_{n}", rate(f"to_{n}", "sessions").alias(f"pct_to_{n}")]
    return agg.select(*cols)


def next_page_paths_monthly(views: DataFrame, anchor: str = P.PRODUCTS) -> DataFrame:
    """Per month of the anchor view and next page: visits whose first anchor view of
    that month is followed by that page (NULL when the visit ends there)."""
    anchors = (views.where((F.col(URL) == anchor) & F.col(TS).isNotNull())
               .select(SID, PVID, F.year(TS).alias("yr"), F.month(TS).alias("mo")))
    nxt = next_view(views, first_anchors(anchors, ["yr", "mo"]), ["yr", "mo"], anchor)
    return (nxt.groupBy("yr", "mo", F.col("next_url").alias("next_page"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def session_click_paths(views: DataFrame) -> DataFrame:
    """Per visit with views: its URLs in view-id order and their number."""
    return click_paths(views)


def click_path_segments(views: DataFrame, size: int = 1000) -> DataFrame:
    """Click paths cut into rows of at most ``size`` views, so that a crawler's visit does
    not become one huge row. Segments in order give the whole path."""
    return path_segments(views, size)


def page_transition_counts(views: DataFrame) -> DataFrame:
    """Per (from_url, to_url), including exits (to_url NULL): view pairs and visits."""
    return count_transitions(views).select(
        "from_url", "to_url", F.col("n").alias("transitions"), "sessions")


def common_page_paths(views: DataFrame, percent: float = 1) -> DataFrame:
    """The longest sequences of pages, without gaps, that ``percent`` % of all visits with a
    view or more share, with their length and the visits that contain them."""
    return common_runs(views, percent).select(
        "path", F.size("path").alias("n_pages"), "sessions")
