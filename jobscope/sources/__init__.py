"""Sources and sinks: catalog tables, lookup rows, Parquet and CSV files."""

from jobscope.sources.files import POSTINGS_SCHEMA, FEED_SCHEMA, read_csv, write_csv, write_files
from jobscope.sources.tables import (
    publish_files,
    read_table,
    register_parquet,
    replace_table,
    write_table,
)

__all__ = [
    "POSTINGS_SCHEMA",
    "FEED_SCHEMA",
    "read_csv",
    "write_csv",
    "write_files",
    "publish_files",
    "read_table",
    "register_parquet",
    "replace_table",
    "write_table",
]
