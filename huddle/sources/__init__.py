"""Declared schemas, readers and writers."""

from huddle.sources.readers import (
    as_text,
    load_tables,
    read_csv,
    read_csv_text,
    read_table,
    read_tagged,
    table_path,
    text_schema,
    tracking_with_week,
)
from huddle.sources.schemas import SCHEMAS
from huddle.sources.writers import write_csv, write_parquet

__all__ = [
    "SCHEMAS",
    "as_text",
    "load_tables",
    "read_csv",
    "read_csv_text",
    "read_table",
    "read_tagged",
    "table_path",
    "text_schema",
    "tracking_with_week",
    "write_csv",
    "write_parquet",
]
