"""Key checks: repeated rows, conflicting ids, NULL values and dangling references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeat_checks(df: DataFrame, key: str, null_column: str | None = None) -> DataFrame:
    """One row: ``repeated_rows`` (rows minus distinct rows), ``conflicting_ids``
    (distinct non-NULL keys whose rows are not all identical) and, with
    ``null_column``, ``null_rows`` (rows where it is NULL).

    Rows are first reduced to distinct rows with their multiplicity, then to keys, so
    no key's rows are ever gathered in one place.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key_aggs = [F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_rows")]
    if null_column is not None:
        per_key_aggs.append(F.sum(F.when(F.col(null_column).isNull(), F.col("_n"))
                                  .otherwise(0)).alias("_null_rows"))
    per_key = variants.groupBy(key).agg(*per_key_aggs)
    totals = [
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_variants"), F.lit(0)))
        .cast("bigint").alias("repeated_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("_variants") > 1)).alias("conflicting_ids"),
    ]
    if null_column is not None:
        totals.append(F.coalesce(F.sum("_null_rows"), F.lit(0)).cast("bigint").alias("null_rows"))
    return per_key.agg(*totals)


def dangling(child: DataFrame, child_id: str, ref: str, parent: DataFrame,
             parent_key: str) -> Column:
    """Distinct ``child_id`` values whose ``ref`` is absent from ``parent[parent_key]``,
    as a scalar subquery (a NULL reference counts as absent)."""
    columns = [child_id] if child_id == ref else [child_id, ref]
    missing = child.select(*columns).join(
        parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull()),
        ref, "left_anti")
    return missing.agg(F.count_distinct(child_id)).scalar()
