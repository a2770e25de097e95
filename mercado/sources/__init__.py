"""Declared schemas, table loading, views, ingest and upserts."""

from mercado.sources.schemas import KEYS, ORDER_STATUSES, REQUIRED, SCHEMAS, TABLES
from mercado.sources.tables import (
    Tables,
    column_types,
    csv_ingest,
    read_csv_table,
    read_table,
    register_view,
    table_path,
)

__all__ = [
    "KEYS",
    "ORDER_STATUSES",
    "REQUIRED",
    "SCHEMAS",
    "TABLES",
    "Tables",
    "column_types",
    "csv_ingest",
    "read_csv_table",
    "read_table",
    "register_view",
    "table_path",
]
