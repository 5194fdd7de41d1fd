"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with) for every node of
    ``edges`` (``a``, ``b``).

    Every node repeatedly takes the smallest label among its neighbours, then the label of
    its label, until nothing changes. Labels are checkpointed between steps, so a step's
    plan never includes the ones before it.
    """
    # Turned around row by row: a union would compute the edges twice.
    both = (edges.where("a <> b")
            .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
            .distinct().checkpoint())
    labels = (both.groupBy(F.col("a").alias("node"))
              .agg(F.least(F.min("b"), F.col("a")).alias("component")).checkpoint())
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select(
            "node", F.col("component").alias("before"),
            F.least("component", "near").alias("component"))
        jump = closer.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = (closer.join(jump, "component")
                 .select("node", "before", F.col("next").alias("component")).checkpoint())
        labels = after.drop("before")
        if after.where("component <> before").isEmpty():
            return labels
