"""Audit columns stamped on every dimension, fact and report row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["etl_created_date", "etl_updated_date", "etl_created_by", "etl_updated_by"]


def as_timestamp(value: Column | str | dt.datetime | None) -> Column:
    """A run clock: a column, a ``datetime`` or text (read in the session zone),
    or the query start time when None."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(value))


def with_audit(
    df: DataFrame,
    run_ts: Column | str | dt.datetime | None = None,
    user: str = "etl",
    source: str | None = "Nested_Json",
) -> DataFrame:
    """Append created/updated time and user, then the source label."""
    ts = as_timestamp(run_ts)
    cols = {
        "etl_created_date": ts,
        "etl_updated_date": ts,
        "etl_created_by": F.lit(user),
        "etl_updated_by": F.lit(user),
    }
    if source is not None:
        cols["etl_source"] = F.lit(source)
    return df.withColumns(cols)
