"""Writing small Parquet files with the declared table schemas, as a landing folder would
receive them."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from shoplens.sources.schemas import SCHEMAS

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
          "timestamp_ntz": pa.timestamp("us"), "decimal(12,2)": pa.decimal128(12, 2)}


def write(rows: list[tuple], table: str, path: str) -> None:
    """Write ``rows`` (tuples in the table's column order) to one Parquet file."""
    schema = SCHEMAS[table]
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields])
    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    pq.write_table(pa.table([pa.array(list(c), type=t.type) for c, t in zip(columns, arrow)],
                            schema=arrow), path)
