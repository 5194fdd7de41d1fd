"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]],
                schema: str | StructType) -> DataFrame:
    """Apply a per-batch function to ``df``.

    ``make`` runs once per task and returns a function from a record batch to a dict of
    columns (lists or Arrow arrays) for ``schema``, a Spark schema or its DDL string.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            columns = apply(batch)
            yield pa.RecordBatch.from_arrays(
                [_as_array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def _as_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(kind)
    return pa.array(values, type=kind)



def worker_object(key: tuple, make: Callable[[], object]):
    """The object made for ``key`` in this Python worker, kept for its later tasks until
    another key is asked for, so that a worker never holds the objects of two operators.

    Functions of this package reach a worker by value, so their module variables do not
    outlive a task; a module of the worker itself does.
    """
    store = sys.modules.setdefault("_shoplens_worker", ModuleType("_shoplens_worker")).__dict__
    if store.get("key") != key:
        store.pop("value", None)
        store.update(value=make(), key=key)
    return store["value"]
