"""Warehouse refresh: land a batch of events, then build the marts from it.

Table folders under the warehouse root:

=============================  ===============================  =========
table                          folder                           write
=============================  ===============================  =========
raw_nested_df                  raw/nested_df                    append
customer_demographic           lg/customer_demographic          append
aggregate_id_fl_fact           lg/aggregate_id_fl_fact          append
id_fl_fact                     lg/id_fl_fact                    append
order_specific_time_summary    lg/order_specific_time_summary   overwrite
time_to_fulfil_order_summary   lg/time_to_fulfil_order_summary  overwrite
probability_summary            lg/probability_summary           overwrite
=============================  ===============================  =========

The dimension and facts get only the new batch; the summaries are rebuilt
from the whole raw zone, so late events reach them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.customers import aggregate_id_fact, customer_demographic, id_fact
from eventmart.operators.events import flat_events
from eventmart.operators.orders import cancellations_by_age, completion_spans, completion_table
from eventmart.session import path_exists
from eventmart.sources.sinks import append_parquet, check_not_reading, overwrite_parquet
from eventmart.sources.views import sql_over_views

TABLE_FOLDERS = {
    "raw_nested_df": "raw/nested_df",
    "customer_demographic": "lg/customer_demographic",
    "aggregate_id_fl_fact": "lg/aggregate_id_fl_fact",
    "id_fl_fact": "lg/id_fl_fact",
    "order_specific_time_summary": "lg/order_specific_time_summary",
    "time_to_fulfil_order_summary": "lg/time_to_fulfil_order_summary",
    "probability_summary": "lg/probability_summary",
}
DEFAULT_TABLES = list(TABLE_FOLDERS)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{TABLE_FOLDERS[table]}"


def query_tables(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Answer an SQL query over the warehouse under ``root``, whose tables go by their names in ``TABLE_FOLDERS``."""
    held = [t for t in TABLE_FOLDERS if path_exists(spark, table_path(root, t))]
    return sql_over_views(spark, {t: spark.read.parquet(table_path(root, t)) for t in held}, query)


def land_events(nested: DataFrame, root: str) -> DataFrame:
    """Flatten a batch and append it to the raw zone; returns the landed batch."""
    flat = flat_events(nested)
    append_parquet(flat, table_path(root, "raw_nested_df"))
    return flat


def fixed_clock(as_of=None, run_ts=None) -> tuple[dt.date | str, dt.datetime | str]:
    """One as-of date and one run time for a whole run."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (as_of if as_of is not None else now.date(), run_ts if run_ts is not None else now)


def rows_held(spark: SparkSession, path: str) -> int:
    """Rows of a table, from the footers of its files; 0 before its first load."""
    return spark.read.parquet(path).count() if path_exists(spark, path) else 0


def event_tables(flat: DataFrame, as_of, run_ts, user: str) -> dict[str, DataFrame]:
    """The dimension and both facts, one row in each for every flat event."""
    return {
        "customer_demographic": customer_demographic(flat, as_of, run_ts, user),
        "aggregate_id_fl_fact": aggregate_id_fact(flat, run_ts, user),
        "id_fl_fact": id_fact(flat, run_ts, user),
    }


def write_summaries(spark: SparkSession, root: str, tables: list[str], as_of, flat: DataFrame | None = None) -> None:
    """Rebuild the summaries named in ``tables`` from the whole flat log.

    The flat log is the raw zone under ``root`` unless ``flat`` is given.
    """
    raw = flat if flat is not None else spark.read.parquet(table_path(root, "raw_nested_df"))
    order_tables = [t for t in ("order_specific_time_summary", "time_to_fulfil_order_summary") if t in tables]
    if order_tables:
        # Computed once; the second table is a copy of the first, read back
        # from the small summary instead of the whole raw zone.
        first = table_path(root, order_tables[0])
        overwrite_parquet(completion_table(completion_spans(raw)), first)
        for other in order_tables[1:]:
            overwrite_parquet(spark.read.parquet(first).sortWithinPartitions("aggregate_id"), table_path(root, other))
    if "probability_summary" in tables:
        overwrite_parquet(cancellations_by_age(raw, as_of), table_path(root, "probability_summary"))


def refresh(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    tables: list[str] | None = None,
    as_of=None,
    run_ts=None,
    user: str = "etl",
) -> DataFrame:
    """Land ``batch`` and build the named tables.

    Returns table_name, rows_written (by this run) and row_count (held after
    it). Unknown table names fail the run before anything is written. The batch
    is read again for each table that it goes to: each needs other columns, so
    this costs less than keeping the flat batch.
    """
    tables = list(DEFAULT_TABLES if tables is None else tables)
    unknown = [t for t in tables if t not in TABLE_FOLDERS]
    if unknown:
        raise ValueError(f"unknown tables: {unknown}")
    as_of, run_ts = fixed_clock(as_of, run_ts)
    for table in {"raw_nested_df", *tables}:
        check_not_reading(batch, table_path(root, table))
    flat = flat_events(batch)
    # The raw zone is always landed: the summaries are rebuilt from it.
    appended = {"raw_nested_df": flat, **event_tables(flat, as_of, run_ts, user)}
    before = {t: rows_held(spark, table_path(root, t)) for t in appended}
    for table, rows in appended.items():
        if table in ("raw_nested_df", *tables):
            append_parquet(rows, table_path(root, table))
    write_summaries(spark, root, tables, as_of)
    # Counted now, since the next run changes the tables.
    held = {t: rows_held(spark, table_path(root, t)) for t in tables}
    return spark.createDataFrame([(t, n - before.get(t, 0), n) for t, n in held.items()], "table_name string, rows_written long, row_count long")
