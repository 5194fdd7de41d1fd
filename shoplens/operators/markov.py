"""Chances of reaching a goal in a Markov chain held in a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_dir


def goal_chances(states: DataFrame, steps: DataFrame, by: Sequence[str] = (),
                 tolerance: float = 1e-9, steps_per_round: int = 6) -> DataFrame:
    """``states`` with ``chance``, the probability of ever reaching the goal from each state.

    ``states`` has ``state`` and ``direct``, the probability of the step to the goal itself.
    ``steps`` has ``state``, ``next`` and ``p``, the probabilities of steps to other states.
    Whatever is missing from 1 ends elsewhere; a state without steps is a dead end. With
    ``by``, both tables hold one chain per value of these columns.

    Chances start at ``direct`` and take in one more step at a time until none changes by more
    than ``tolerance``. They are written out every few steps, so plans stay short.
    """
    work_dir(states.sparkSession)
    states, steps = states.checkpoint(), steps.checkpoint()
    chances = states.select(*by, "state", "direct", F.col("direct").alias("chance"))
    while True:
        for _ in range(steps_per_round):
            ahead = chances.select(*by, F.col("state").alias("next"), F.col("chance").alias("_next"))
            gained = (steps.join(ahead, [*by, "next"]).groupBy(*by, "state")
                      .agg(F.sum(F.col("p") * F.col("_next")).alias("_gained")))
            chances = chances.join(gained, [*by, "state"], "left").select(
                *by, "state", "direct", F.col("chance").alias("_before"),
                (F.col("direct") + F.coalesce("_gained", F.lit(0.0))).alias("chance"))
        chances = chances.checkpoint()
        if chances.where(F.col("chance") - F.col("_before") > tolerance).isEmpty():
            return chances.select(*by, "state", "chance")
        chances = chances.drop("_before")
