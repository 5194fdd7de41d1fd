"""How likely a visit is to order, learnt from past visits."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import in_range
from shoplens.operators.columns import PVID, SID, TS, URL
from shoplens.operators.visits import distinct_visits
from shoplens.plans import params as P

_SOURCE = ["utm_source", "utm_campaign", "device_type"]
_FEATURES = [*_SOURCE, "referer", "first_page", "second_page", "both_pages"]


def first_pages(views: DataFrame) -> DataFrame:
    """Per visit with views, the paths of its first two distinct views without query strings
    (``second_page`` is NULL if there is one only).

    Spark applies a limit on ranks before the shuffle too, so long visits stay small.
    """
    place = F.dense_rank().over(Window.partitionBy(SID).orderBy(PVID))
    page = F.substring_index(URL, "?", 1)
    several = F.min(PVID) < F.max(PVID)
    return (views.select(SID, PVID, URL).withColumn("_place", place).where(F.col("_place") <= 2)
            .groupBy(SID).agg(F.min_by(page, PVID).alias("first_page"),
                              F.when(several, F.max_by(page, PVID)).alias("second_page")))


def visit_features(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """One row per visit: its source and first two pages, no value NULL."""
    visits = (distinct_visits(sessions, TS, *_SOURCE, "http_referer")
              .withColumn("referer", F.substring_index("http_referer", "?", 1))
              .join(first_pages(views), SID, "left"))
    named = visits.select(SID, TS, *[F.coalesce(c, F.lit("none")).alias(c) for c in _FEATURES[:-1]])
    return named.withColumn("both_pages", F.concat_ws(" ", "first_page", "second_page"))


def purchase_propensity(sessions: DataFrame, views: DataFrame, orders: DataFrame,
                        cutover: str = P.PROPENSITY_CUTOVER, n_features: int = 4096) -> DataFrame:
    """Probability that each visit created from ``cutover`` on orders, by a logistic
    regression fitted on all earlier visits.

    Values are hashed to ``n_features`` weights, so the model's size is fixed and unseen
    values need no special case. Without earlier visits every score is 0.
    """
    visits = visit_features(sessions, views)
    newer = visits.where(in_range(TS, cutover, start_inclusive=True))
    bought = orders.select(SID, F.lit(1.0).alias("label")).distinct()
    older = (visits.where(in_range(TS, end=cutover)).join(bought, SID, "left")
             .select(*_FEATURES, F.coalesce("label", F.lit(0.0)).alias("label")))
    if older.isEmpty():
        return newer.select(SID, F.lit(0.0).alias("score"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=n_features),
        LogisticRegression(maxIter=30, regParam=1e-5),
    ]).fit(older)
    return model.transform(newer).select(SID, vector_to_array("probability")[1].alias("score"))
