"""Readers and writers at the edges of the warehouse."""

from eventmart.sources.sinks import (
    append_parquet,
    overwrite_parquet,
    read_slice_store,
    replace_slice,
    write_partitioned,
)
from eventmart.sources.tables import read_table

__all__ = [
    "append_parquet",
    "overwrite_parquet",
    "read_slice_store",
    "read_table",
    "replace_slice",
    "write_partitioned",
]
