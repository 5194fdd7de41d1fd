"""Table schemas, readers and the validating load jobs."""

from shoplens.sources.schemas import SCHEMAS, KEYS, REQUIRED
from shoplens.sources.tables import read_table, table_path

__all__ = ["SCHEMAS", "KEYS", "REQUIRED", "read_table", "table_path"]
