"""Funnel reports: site funnel flags and rates, billing A/B test and product funnels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import in_range, rate, week_start
from shoplens.operators.columns import ORDER, PVID, SID, TS, URL
from shoplens.operators.funnel import anchored_steps, step_counts
from shoplens.operators.ordered_steps import steps_in_order
from shoplens.operators.paths import views_after_anchors
from shoplens.operators.visits import distinct_visits, page_flags, segment, visit_orders
from shoplens.plans import params as P

# Site funnel of the paid-search analysis: flag column -> pages. Only '/billing'
# counts as the billing step there.
SITE_FUNNEL = {
    "product_made_it": [P.PRODUCTS],
    "mrfuzzy_made_it": [P.MR_FUZZY],
    "cart_made_it": [P.CART],
    "shipping_made_it": [P.SHIPPING],
    "billing_made_it": [P.BILLING],
    "thankyou_made_it": [P.THANK_YOU],
}

# Whole-site funnel: any product page, either billing page.
WEEKLY_FUNNEL = {
    "to_products": [P.PRODUCTS],
    "to_product_page": list(P.PRODUCT_PAGES),
    "to_cart": [P.CART],
    "to_shipping": [P.SHIPPING],
    "to_billing": list(P.BILLING_PAGES),
    "to_thankyou": [P.THANK_YOU],
}

# Steps after a product page view; the launch-period analysis counts '/billing-2' only.
PRODUCT_STEPS = {
    "to_cart": [P.CART],
    "to_shipping": [P.SHIPPING],
    "to_billing": [P.BILLING_2],
    "to_thankyou": [P.THANK_YOU],
}
PRODUCT_STEPS_ANY_BILLING = dict(PRODUCT_STEPS, to_billing=list(P.BILLING_PAGES))


def _all_urls(steps: Mapping[str, Sequence[str]]) -> list[str]:
    return sorted({u for urls in steps.values() for u in urls})


def _label(column: str, labels: Mapping[str, str]) -> Column:
    """Relabel exact values of ``column`` through ``labels``."""
    expr = None
    for value, label in labels.items():
        expr = (F.when(F.col(column) == value, label) if expr is None
                else expr.when(F.col(column) == value, label))
    return expr


def _flags_for(visits: DataFrame, views: DataFrame,
               steps: Mapping[str, Sequence[str]]) -> DataFrame:
    """Visits left-joined to their page flags; visits without matching views get zeros.
    Only views of funnel pages are read, so the URL filter reaches the scan."""
    flags = page_flags(views.where(F.col(URL).isin(_all_urls(steps))), steps)
    joined = visits.join(flags, SID, "left")
    return joined.select(*[c for c in visits.columns],
                         *[F.coalesce(F.col(s), F.lit(0)).alias(s) for s in steps])


def session_funnel_flags(sessions: DataFrame, views: DataFrame, start: str = P.FUNNEL_START,
                         end: str = P.FUNNEL_END, cohort: dict = P.PAID_NONBRAND,
                         steps: Mapping[str, Sequence[str]] = SITE_FUNNEL) -> DataFrame:
    """Per segment visit created strictly between ``start`` and ``end``: a 0/1 flag per
    funnel page it viewed at any time. Flags are unordered; no views give all zeros."""
    visits = distinct_visits(sessions.where(in_range(TS, start, end) & segment(**cohort)))
    return _flags_for(visits, views, steps)


def conversion_funnel(sessions: DataFrame, views: DataFrame, start: str = P.FUNNEL_START,
                      end: str = P.FUNNEL_END, cohort: dict = P.PAID_NONBRAND) -> DataFrame:
    """One row: segment visits, visits reaching each funnel page, and each count over
    the one before (named for the step being left). Rates may exceed 1."""
    flags = session_funnel_flags(sessions, views, start, end, cohort, SITE_FUNNEL)
    counts = step_counts(flags, list(SITE_FUNNEL))
    names = {"product_made_it": "to_product", "mrfuzzy_made_it": "to_mrfuzzy",
             "cart_made_it": "to_cart", "shipping_made_it": "to_shipping",
             "billing_made_it": "to_billing", "thankyou_made_it": "to_thankyou"}
    counts = counts.select("sessions", *[F.col(k).alias(v) for k, v in names.items()])
    chain = [("lander", "sessions", "to_product"), ("product", "to_product", "to_mrfuzzy"),
             ("mrfuzzy", "to_mrfuzzy", "to_cart"), ("cart", "to_cart", "to_shipping"),
             ("shipping", "to_shipping", "to_billing"), ("billing", "to_billing", "to_thankyou")]
    return counts.select("*", *[rate(num, den).alias(f"{name}_clickthrough_rt")
                                for name, den, num in chain])


def weekly_site_funnel(sessions: DataFrame, views: DataFrame,
                       steps: Mapping[str, Sequence[str]] = WEEKLY_FUNNEL) -> DataFrame:
    """Per week of the visit: visits, and visits reaching each funnel stage at any time
    (unordered), over the whole history. Views of unknown visits are ignored."""
    visits = distinct_visits(sessions, TS)
    flags = _flags_for(visits, views, steps)
    return step_counts(flags.withColumn("week_start", week_start(TS)), list(steps),
                       by=["week_start"])


def channel_device_funnel(sessions: DataFrame, views: DataFrame,
                          steps: Mapping[str, Sequence[str]] = WEEKLY_FUNNEL) -> DataFrame:
    """Per traffic source, campaign and device, over the whole history: visits, visits
    reaching each funnel stage at any time (unordered), and each stage's count over
    the one before it (``<stage>_rt``), to see which channel loses buyers where.
    Views of unknown visits are ignored; NULL sources and campaigns form groups."""
    keys = ["utm_source", "utm_campaign", "device_type"]
    flags = _flags_for(distinct_visits(sessions, *keys), views, steps)
    counts = step_counts(flags, list(steps), by=keys)
    chain = ["sessions", *steps]
    return counts.select("*", *[rate(num, den).alias(f"{num}_rt")
                                for den, num in zip(chain, chain[1:])])


def billing_variant_exposures(views: DataFrame, orders: DataFrame,
                              variants: tuple = P.BILLING_PAGES) -> DataFrame:
    """Every distinct view of a billing variant paired with every order of its visit
    (or one NULL order), over all time."""
    exposures = views.where(F.col(URL).isin(list(variants))).select(PVID, SID, URL).distinct()
    return (exposures.join(orders.select(SID, ORDER), SID, "left")
            .select(F.col(URL).alias("billing_versions"), SID, ORDER))


def billing_page_test(views: DataFrame, orders: DataFrame,
                      variants: tuple = P.BILLING_PAGES) -> DataFrame:
    """A/B readout per billing variant: exposed visits, their orders at any time, and
    orders per visit. A visit that saw both variants counts for both."""
    exposed = views.where(F.col(URL).isin(list(variants))).select(URL, SID).distinct()
    return (exposed.join(visit_orders(orders), SID, "left")
            .groupBy(F.col(URL).alias("billing_version_seen"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"))
            .withColumn("billing_to_order_rt", rate("orders", "sessions")))


def product_page_views(views: DataFrame, start: str = P.PRODUCT_FUNNEL_START,
                       end: str = P.PRODUCT_FUNNEL_END,
                       pages: tuple = (P.MR_FUZZY, P.LOVE_BEAR)) -> DataFrame:
    """Distinct views of ``pages`` created strictly between ``start`` and ``end``."""
    return (views.where(F.col(URL).isin(list(pages)) & in_range(TS, start, end))
            .select(SID, PVID, F.col(URL).alias("product_page_seen")).distinct())


def views_after_product(views: DataFrame, start: str = P.PRODUCT_FUNNEL_START,
                        end: str = P.PRODUCT_FUNNEL_END,
                        labels: Mapping[str, str] = P.PRODUCT_LABELS) -> DataFrame:
    """Each product page view of the window paired with every later view of its visit,
    as a counted multiset: per visit, ``product_seen`` label and ``landing_page`` (later
    view's URL, NULL for an anchor without later views), ``pairs`` is how many
    (product view, later view) pairs give that row. Distinct views only."""
    label = F.when(in_range(TS, start, end), _label(URL, labels))
    return (views_after_anchors(views, label, list(labels.values()))
            .withColumnRenamed("anchor_label", "product_seen"))


def _product_anchors(views: DataFrame, start, end, labels: Mapping[str, str]) -> DataFrame:
    return (views.where(F.col(URL).isin(list(labels)) & in_range(TS, start, end))
            .select(_label(URL, labels).alias("product_seen"), SID, PVID))


def product_funnel_counts(views: DataFrame, start: str = P.PRODUCT_FUNNEL_START,
                          end: str = P.PRODUCT_FUNNEL_END,
                          labels: Mapping[str, str] = P.PRODUCT_LABELS,
                          steps: Mapping[str, Sequence[str]] = PRODUCT_STEPS) -> DataFrame:
    """Per product page label: visits that viewed it in the window, and those that later
    (larger view id, any time) reached each step."""
    anchors = _product_anchors(views, start, end, labels)
    flags = anchored_steps(views, anchors, steps, label="product_seen")
    return step_counts(flags, list(steps), by=["product_seen"])


def _step_rates(counts: DataFrame) -> list[Column]:
    return [rate("to_cart", "sessions").alias("product_to_cart_rt"),
            rate("to_shipping", "to_cart").alias("cart_to_shipping_rt"),
            rate("to_billing", "to_shipping").alias("shipping_to_billing_rt"),
            rate("to_thankyou", "to_billing").alias("billing_to_thankyou_rt")]


def product_funnel_rates(views: DataFrame, start: str = P.PRODUCT_FUNNEL_START,
                         end: str = P.PRODUCT_FUNNEL_END,
                         labels: Mapping[str, str] = P.PRODUCT_LABELS,
                         steps: Mapping[str, Sequence[str]] = PRODUCT_STEPS) -> DataFrame:
    """Step-to-step rates of :func:`product_funnel_counts`; unordered, so may exceed 1."""
    counts = product_funnel_counts(views, start, end, labels, steps)
    return counts.select("product_seen", *_step_rates(counts))


def product_funnel_all(views: DataFrame, pages: tuple = P.PRODUCT_PAGES,
                       steps: Mapping[str, Sequence[str]] = PRODUCT_STEPS_ANY_BILLING
                       ) -> DataFrame:
    """Per product page (its URL) over the whole history: visits, later steps reached
    and step rates. Either billing page counts as billing."""
    anchors = (views.where(F.col(URL).isin(list(pages)))
               .select(F.col(URL).alias("product_seen"), SID, PVID))
    counts = step_counts(anchored_steps(views, anchors, steps, label="product_seen"),
                         list(steps), by=["product_seen"])
    return counts.select("*", *_step_rates(counts))


# Steps of the checkout, each passed by any of its pages.
CHECKOUT_STEPS = {
    "to_products": [P.PRODUCTS], "to_product_page": list(P.PRODUCT_PAGES), "to_cart": [P.CART],
    "to_shipping": [P.SHIPPING], "to_billing": list(P.BILLING_PAGES), "to_thankyou": [P.THANK_YOU]}


def ordered_funnel(sessions: DataFrame, views: DataFrame, steps: dict = CHECKOUT_STEPS,
                   limit: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Per month of the visit: all visits, and those that pass each step after the one before,
    within ``limit`` of the first. Unlike the unordered funnels, a visit that jumps back and
    forth counts only as far as it gets in order."""
    passed = steps_in_order(views, list(steps.values()), limit)
    visits = distinct_visits(sessions, TS).join(passed, SID, "left")
    return (visits.groupBy(F.year(TS).alias("yr"), F.month(TS).alias("mo"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 *[F.count_if(F.col("passed") > i).alias(name) for i, name in enumerate(steps)]))
