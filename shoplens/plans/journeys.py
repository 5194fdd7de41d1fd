"""Reports that follow users over many visits: journeys, and what each channel adds to them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.columns import ORDER, SID, TS, USER
from shoplens.operators.journeys import with_journey_start, with_previous_visit
from shoplens.operators.markov import goal_chances
from shoplens.operators.visits import distinct_visits, visit_users
from shoplens.session import work_dir

_CHANNEL = ["utm_source", "utm_campaign"]


def user_journeys(sessions: DataFrame, users: DataFrame, orders: DataFrame,
                  pause: timedelta = timedelta(days=30)) -> DataFrame:
    """Users' visits joined into journeys that end where the next visit starts more than
    ``pause`` later: first and last visit, visits, orders placed by them and the first order."""
    visits = distinct_visits(sessions, TS).join(visit_users(users), SID)
    placed = orders.groupBy(SID).agg(F.count(ORDER).alias("orders"),
                                     F.min(TS).alias("first_order_at"))
    return (with_journey_start(visits, pause).join(placed, SID, "left")
            .groupBy(USER, "started_at")
            .agg(F.max(TS).alias("last_visit_at"), F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                 F.min("first_order_at").alias("first_order_at")))


def channel_removal_effect(sessions: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders credited to each source and campaign by how many would be lost without it.

    A user's visits up to one with an order are a journey through channels; visits of unknown
    users are journeys of their own. The journeys' steps make a Markov chain. A channel's
    ``removal_effect`` is the share of the chance to order that is lost if all steps into the
    channel end without one. ``credited_orders`` shares out all orders in proportion.

    Only step counts between channels enter the chain, one copy of it per removed channel.
    """
    work_dir(sessions.sparkSession)
    state = F.to_json(F.struct(*_CHANNEL), {"ignoreNullFields": "false"})
    placed = orders.groupBy(SID).agg(F.count(ORDER).alias("orders"))
    visits = (distinct_visits(sessions, TS, *_CHANNEL).join(visit_users(users), SID, "left")
              .join(placed, SID, "left")
              .select(SID, TS, USER, *_CHANNEL, state.alias("state"),
                      F.coalesce("orders", F.lit(0)).alias("orders")))
    before = F.struct("state", (F.col("orders") > 0).alias("ordered"))
    known = with_previous_visit(visits.where(F.col(USER).isNotNull()), before)
    # NULL stands for the start: a first visit, or one after an order.
    came_from = F.when(~F.col("previous.ordered"), F.col("previous.state"))
    columns = [*_CHANNEL, "state", "orders"]
    steps = (known.select(*columns, came_from.alias("from"))
             .unionByName(visits.where(F.col(USER).isNull())
                          .select(*columns, F.lit(None).cast("string").alias("from")))
             .groupBy(*_CHANNEL, "state", "from")
             .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("orders") > 0).alias("ordering"),
                  F.sum("orders").alias("orders")).checkpoint())

    # Every visit leaves its channel by exactly one step.
    channels = steps.groupBy(*_CHANNEL, "state").agg(
        F.sum("visits").alias("visits"), F.sum("ordering").alias("ordering"),
        F.sum("orders").alias("orders"),
        F.sum(F.when(F.col("from").isNull(), F.col("visits")).otherwise(0)).alias("starts"))
    between = (steps.where(F.col("from").isNotNull())
               .select(F.col("from").alias("state"), F.col("state").alias("next"),
                       F.col("visits").alias("n"))
               .join(channels.select("state", "visits"), "state")
               .select("state", "next", (F.col("n") / F.col("visits")).alias("p")))

    # One chain without each channel, and one, named '', with all of them.
    every = F.concat(channels.agg(F.collect_list("state")).scalar(), F.array(F.lit("")))
    kept = channels.select("state", "starts", (F.col("ordering") / F.col("visits")).alias("direct"))
    chains = kept.select("*", F.explode(every).alias("removed")).where("removed <> state")
    links = between.select("*", F.explode(every).alias("removed")).where(
        "removed not in (state, next)")
    chances = goal_chances(chains, links, by=["removed"])
    reached = (chances.join(kept.select("state", "starts"), "state").groupBy("removed")
               .agg(F.sum(F.col("starts") * F.col("chance")).alias("reached")))
    whole = reached.where("removed = ''").select("reached").scalar()
    without = reached.where("removed <> ''").withColumnRenamed("removed", "state")
    lost = F.lit(1.0) - F.try_divide(F.coalesce("reached", F.lit(0.0)), whole)
    effects = channels.join(without, "state", "left").select(
        *_CHANNEL, F.greatest(F.coalesce(lost, F.lit(0.0)), F.lit(0.0)).alias("removal_effect"))
    share = F.try_divide("removal_effect", effects.agg(F.sum("removal_effect")).scalar())
    placed_in_all = channels.agg(F.sum("orders")).scalar()
    return effects.select(*_CHANNEL, "removal_effect",
                          F.coalesce(share * placed_in_all, F.lit(0.0)).alias("credited_orders"))
