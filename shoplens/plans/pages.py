"""Page reports: top and entry pages, bounces, the landing-page test and exit pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import in_range, per_unit, rate, week_start
from shoplens.operators.columns import PVID, SID, TS, URL
from shoplens.operators.conversion import conversion
from shoplens.operators.markov import goal_chances
from shoplens.operators.paths import count_transitions
from shoplens.operators.reach import count_reach
from shoplens.operators.visits import distinct_visits, join_views, segment, view_profile
from shoplens.plans import params as P
from shoplens.session import work_dir


def top_pages(views: DataFrame, end: str = P.TOP_PAGES_END) -> DataFrame:
    """Distinct visits per URL (as stored) among views before ``end``, most visited first."""
    return (views.where(in_range(TS, end=end))
            .groupBy(URL).agg(F.count_distinct(SID).alias("sessions"))
            .orderBy(F.desc("sessions"), URL))


def approx_top_pages(views: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct visits per URL over all views, from mergeable HLL sketches.

    Sketches start sparse, so the many URLs seen by a handful of visits (tracking
    query strings) stay small and nearly exact; relative standard error is about 0.8%.
    """
    return (views.groupBy(URL)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(SID, lg_config_k))
                 .cast("double").alias("sessions")))


def session_first_view(views: DataFrame, end: str = P.ENTRY_END) -> DataFrame:
    """Per visit with a view before ``end``: the smallest id among those views."""
    return (views.where(in_range(TS, end=end))
            .groupBy(SID).agg(F.min(PVID).alias("first_pv")))


def entry_pages(views: DataFrame, end: str = P.ENTRY_END) -> DataFrame:
    """Visits with a view before ``end``, counted by the URL of the smallest-id such view."""
    return (views.where(in_range(TS, end=end))
            .groupBy(SID).agg(F.min_by(URL, PVID).alias("landing_page"))
            .groupBy("landing_page").agg(F.count(F.lit(1)).alias("session_hitting_page")))


def _entry_cohort(views: DataFrame, end: str) -> DataFrame:
    """Visits with a view before ``end``, and whether they have a single view over all time.

    The cutoff selects visits; later views still undo a bounce. One aggregation over all
    views does both, and a visit has one view if its smallest and largest view ids agree.
    """
    return (views.groupBy(SID)
            .agg(F.bool_or(in_range(TS, end=end)).alias("_in_cohort"),
                 (F.min(PVID) == F.max(PVID)).alias("bounced"))
            .where(F.col("_in_cohort")))


def bounced_sessions(views: DataFrame, end: str = P.ENTRY_END) -> DataFrame:
    """Visits with a view before ``end`` that have exactly one view over their life."""
    return (_entry_cohort(views, end).where("bounced")
            .select(SID, F.lit(1).cast("bigint").alias("total_pv")))


def bounce_rate(views: DataFrame, end: str = P.ENTRY_END) -> DataFrame:
    """One row: visits with a view before ``end``, those with a single view in total,
    and their share."""
    return (_entry_cohort(views, end)
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if("bounced").alias("bounced_sessions"))
            .select("sessions", "bounced_sessions",
                    rate("bounced_sessions", "sessions").alias("bounce_rate")))


def lander_first_seen(views: DataFrame, url: str = P.LANDER_1) -> DataFrame:
    """One row: earliest time and smallest id among timed views of ``url``; the two
    minima are independent."""
    return (views.where((F.col(URL) == url) & F.col(TS).isNotNull())
            .agg(F.min(TS).alias("first_created"), F.min(PVID).alias("first_pageview")))


def page_first_seen_all(views: DataFrame) -> DataFrame:
    """Per URL with a timed view: earliest time and smallest view id (independent)."""
    return (views.where(F.col(TS).isNotNull())
            .groupBy(URL).agg(F.min(TS).alias("first_created"),
                              F.min(PVID).alias("first_pageview")))


def lander_threshold(views: DataFrame, url: str = P.LANDER_1) -> Column:
    """Scalar subquery: the smallest id of a timed view of ``url`` (the test's start).

    It is planned as a subquery evaluated once, never collected into the Python process.
    """
    return (views.where((F.col(URL) == url) & F.col(TS).isNotNull())
            .agg(F.min(PVID)).scalar())


def tested_visits(sessions: DataFrame, views: DataFrame, end: str = P.EXPERIMENT_END,
                  cohort: dict = P.PAID_NONBRAND, url: str = P.LANDER_1) -> DataFrame:
    """Segment visits created before ``end`` with a view after the test's start: the
    first such view, its URL, and whether the visit has a single view on both sides."""
    visits = distinct_visits(sessions.where(in_range(TS, end=end) & segment(**cohort)))
    profile = view_profile(views, after=lander_threshold(views, url))
    return (visits.join(profile, SID, "inner")
            .where(F.col("first_pv_after").isNotNull())
            .select(SID, F.col("first_pv_after").alias("first_pv"),
                    F.col("landing_page_after").alias("landing_page"),
                    (profile["first_pv"] == F.col("last_pv")).alias("bounced")))


def experiment_first_view(sessions: DataFrame, views: DataFrame, end: str = P.EXPERIMENT_END,
                          cohort: dict = P.PAID_NONBRAND, url: str = P.LANDER_1) -> DataFrame:
    """Per test visit: the smallest view id strictly above the test's start."""
    return tested_visits(sessions, views, end, cohort, url).select(SID, "first_pv")


def experiment_landing_page(sessions: DataFrame, views: DataFrame,
                            end: str = P.EXPERIMENT_END, cohort: dict = P.PAID_NONBRAND,
                            url: str = P.LANDER_1) -> DataFrame:
    """Per test visit: the URL of its first view after the test's start, whatever it is."""
    return tested_visits(sessions, views, end, cohort, url).select(SID, "landing_page")


def experiment_bounces(sessions: DataFrame, views: DataFrame, end: str = P.EXPERIMENT_END,
                       cohort: dict = P.PAID_NONBRAND, url: str = P.LANDER_1) -> DataFrame:
    """Test visits with exactly one view in total, judged on the whole visit."""
    return (tested_visits(sessions, views, end, cohort, url)
            .where("bounced").select(SID, F.lit(1).cast("bigint").alias("total_views")))


def landing_page_test(sessions: DataFrame, views: DataFrame, end: str = P.EXPERIMENT_END,
                      cohort: dict = P.PAID_NONBRAND, url: str = P.LANDER_1) -> DataFrame:
    """A/B readout: test visits, bounces and bounce rate per landing page."""
    return (tested_visits(sessions, views, end, cohort, url)
            .groupBy("landing_page")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if("bounced").alias("bounced_sessions"))
            .select("landing_page", "sessions", "bounced_sessions",
                    rate("bounced_sessions", "sessions").alias("bounce_rate")))


def session_view_counts(sessions: DataFrame, views: DataFrame, start: str = P.TREND_START,
                        end: str = P.TREND_END, cohort: dict = P.PAID_NONBRAND) -> DataFrame:
    """Per segment visit created in [start, end): first view id and distinct view count
    over all its views; NULL and 0 without views."""
    visits = distinct_visits(sessions.where(
        in_range(TS, start, end, start_inclusive=True) & segment(**cohort)))
    return (visits.join(view_profile(views), SID, "left")
            .select(SID, "first_pv",
                    F.coalesce(F.col("total_views"), F.lit(0)).alias("total_views")))


def session_landing_views(sessions: DataFrame, views: DataFrame, start: str = P.TREND_START,
                          end: str = P.TREND_END, cohort: dict = P.PAID_NONBRAND,
                          urls: tuple = (P.HOME, P.LANDER_1)) -> DataFrame:
    """Every distinct view of ``urls`` (entry or not) of the segment visits created in
    [start, end), with the visit's first view id and distinct view count."""
    visits = distinct_visits(sessions.where(
        in_range(TS, start, end, start_inclusive=True) & segment(**cohort)))
    depth = visits.join(view_profile(views), SID, "inner").select(SID, "first_pv", "total_views")
    landing = views.where(F.col(URL).isin(list(urls))).select(PVID, SID, URL, TS).distinct()
    return join_views(landing, depth).select(SID, "first_pv", "total_views", URL, TS)


def landing_page_trend(sessions: DataFrame, views: DataFrame, start: str = P.TREND_START,
                       end: str = P.TREND_END, cohort: dict = P.PAID_NONBRAND,
                       home: str = P.HOME, lander: str = P.LANDER_1) -> DataFrame:
    """Per week of the view: pooled bounce rate of the visits with a ``home`` or
    ``lander`` view that week, and visits that viewed each. A visit can count in both
    columns and in two weeks; views without a time form one NULL week."""
    visits = distinct_visits(sessions.where(
        in_range(TS, start, end, start_inclusive=True) & segment(**cohort)))
    bounced = view_profile(views).select(
        SID, (F.col("first_pv") == F.col("last_pv")).alias("_bounced"))
    # Reduced to one row per visit and week before the join, however many views a visit has.
    weekly = (views.where(F.col(URL).isin(home, lander))
              .groupBy(SID, week_start(TS).alias("_week"))
              .agg(F.min(F.to_date(TS)).alias("_day"),
                   F.bool_or(F.col(URL) == home).alias("_home"),
                   F.bool_or(F.col(URL) == lander).alias("_lander")))
    per_visit = weekly.join(visits, SID).join(bounced, SID)
    return (per_visit.groupBy("_week")
            .agg(F.min("_day").alias("start_of_week"),
                 rate(F.count_if("_bounced"), F.count(F.lit(1))).alias("bounce_rate"),
                 F.count_if("_home").alias("home_sessions"),
                 F.count_if("_lander").alias("lander1_sessions"))
            .drop("_week"))


def landing_page_weekly_bounce(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """Per week of the visit and landing page (smallest-id view): visits, bounces and
    bounce rate, over the whole history. Visits without views give no row."""
    visits = distinct_visits(sessions, TS)
    profile = visits.join(view_profile(views), SID, "inner")
    return (profile.groupBy(week_start(TS).alias("week_start"), "landing_page")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("first_pv") == F.col("last_pv")).alias("bounced_sessions"))
            .withColumn("bounce_rate", rate("bounced_sessions", "sessions")))


def landing_page_conversion(sessions: DataFrame, views: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Per landing page: visits, their orders at any time, revenue, conversion and
    revenue per visit, over visits that have views."""
    visits = (distinct_visits(sessions)
              .join(view_profile(views).select(SID, "landing_page"), SID, "inner"))
    counts = conversion(visits, orders, by=["landing_page"])
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)"))
    return counts.select(
        "landing_page", "sessions", "orders", revenue.alias("revenue"),
        rate("orders", "sessions").alias("session_to_order_conv_rt"),
        per_unit(revenue, "sessions").alias("revenue_per_session"))


def exit_pages(views: DataFrame) -> DataFrame:
    """Visits per exit page (URL of the largest-id view) and those with a single view."""
    return (view_profile(views)
            .groupBy("exit_page")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("first_pv") == F.col("last_pv")).alias("single_view_sessions")))


def page_reach(reach: DataFrame) -> DataFrame:
    """Distinct visits and users per page, and of the whole site (``pageview_url`` NULL), by
    week, month, year and over all time, from the bitmaps of ``reach``. Views without a time
    count only over all time."""
    month, year = F.trunc("day", "month"), F.trunc("day", "year")
    grains = {"week": week_start("day"), "month": month, "year": year}
    periods = [F.struct(F.lit(name).alias("grain"), start.alias("period_start"))
               for name, start in grains.items()]
    every = F.struct(F.lit("all").alias("grain"), F.lit(None).cast("date").alias("period_start"))

    def dated(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.inline(F.array(every, *periods))).where(
            "grain = 'all' or period_start is not null")

    # Bitmaps are brought together before they are repeated for each period, not after.
    pages = count_reach(dated(reach.repartition(URL, "who", "word")), "grain", "period_start", URL)
    site = count_reach(dated(reach), "grain", "period_start").withColumn(URL, F.lit(None).cast("string"))
    return pages.unionByName(site)


def page_exit_cost(views: DataFrame, goal: str = P.THANK_YOU) -> DataFrame:
    """Orders lost by visits that end on each page, from how visits move between pages.

    ``order_chance`` is the probability of ever getting from the page to ``goal`` if every
    next page is drawn by the number of visits that make the step. ``lost_orders`` is the number
    of visits that end on the page times the chance they would have had on the pages after it.
    """
    work_dir(views.sparkSession)
    steps = count_transitions(views).select(
        "from_url", "to_url", F.col("sessions").alias("n")).checkpoint()
    pages = steps.groupBy(F.col("from_url").alias("state")).agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("to_url") == goal, F.col("n")).otherwise(0)).alias("to_goal"),
        F.sum(F.when(F.col("to_url").isNull(), F.col("n")).otherwise(0)).alias("exits"))
    others = pages.where(F.col("state") != goal)
    between = (steps.where(F.col("to_url") != goal).withColumnRenamed("from_url", "state")
               .join(others.select("state", "total"), "state")
               .select("state", F.col("to_url").alias("next"), (F.col("n") / F.col("total")).alias("p")))
    chances = goal_chances(
        others.select("state", (F.col("to_goal") / F.col("total")).alias("direct")), between)
    # The chance after a step, over all steps but exits, is the page's own chance scaled up.
    staying = F.try_divide(F.col("total"), F.col("total") - F.col("exits"))
    at_goal = F.col("state") == goal
    lost = F.when(at_goal, 0.0).otherwise(F.coalesce(
        F.col("exits") * F.col("chance") * staying, F.lit(0.0)))
    return pages.join(chances, "state", "left").select(
        F.col("state").alias(URL), F.when(at_goal, 1.0).otherwise(F.col("chance")).alias("order_chance"),
        F.col("exits").cast("bigint").alias("exits"), lost.alias("lost_orders"))
