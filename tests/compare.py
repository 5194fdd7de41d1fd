"""Comparing a Spark report with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("website_sessions", "website_pageviews", "web_orders", "order_items", "products")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, int, str, bool)):
        return v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the SQL result as a multiset (column order as
    in the Spark result), else a short description of the difference."""
    rel = con.sql(sql)
    duck_cols = [c.lower() for c in rel.columns]
    spark_cols = [c.lower() for c in spark_df.columns]
    if duck_cols != spark_cols:
        return f"columns differ: spark {spark_cols} vs sql {duck_cols}"
    got = rows_of(spark_df.collect())
    want = rows_of(rel.fetchall())
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}")
