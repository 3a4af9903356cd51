"""Where raw data comes from and where clean data goes."""

from civicsift.sources.catalog import (
    checkpoint_root,
    read_written,
    table_location,
    write_table,
)
from civicsift.sources.tables import RAW_COLUMNS, RAW_TYPES, raw_schema, read_raw_table

__all__ = [
    "RAW_COLUMNS",
    "RAW_TYPES",
    "checkpoint_root",
    "raw_schema",
    "read_raw_table",
    "read_written",
    "table_location",
    "write_table",
]
