"""Daily batch landing with a commit log, restart, resend and compaction.

A batch is the set of events landed on one UTC day (by ``received_at``). Every
write goes to a new version folder of its table, and the commit log says which
version holds each day. Readers see only what the log names, so:

* rows of a run that stopped before its commit never show, and a restart lands
  those days again;
* a day that is sent again, or has grown since, replaces its earlier rows;
* compaction swaps all its days in one step, and later days stay visible.

Beside the raw zone each day leaves its share of the summaries: the span of each
order and the cancellations per birthdate, as far as that day's events tell.
The summaries are rebuilt from these shares, so a run reads its own day's events
but never the raw zone, and a day that is sent again takes its old share away.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.times import utc_date
from eventmart.operators.customers import aggregate_id_fact, customer_demographic, id_fact
from eventmart.operators.events import flat_events
from eventmart.operators.orders import (
    cancellations_by_age_from_counts,
    cancellations_by_birthdate,
    completion_spans,
    completion_table,
    widest_spans,
)
from eventmart.plans.warehouse import TABLE_FOLDERS, fixed_clock, table_path
from eventmart.session import path_exists
from eventmart.sources.sinks import append_parquet, overwrite_parquet

COMMIT_LOG = "_commits"
COMMIT_SCHEMA = "table_name string, landing_date date, version string, row_count long, committed_at timestamp"
RAW_ZONE = "raw_nested_df"
ROWS_PER_FILE = 2_000_000
BATCH_TABLES = (RAW_ZONE, "customer_demographic", "aggregate_id_fl_fact", "id_fl_fact")
ORDER_SPANS, CANCELLATIONS = "order_spans", "cancellations"
#: Shares of the summaries, kept for every day of the raw zone.
DAILY_SHARES = {
    ORDER_SPANS: lambda flat: completion_spans(flat, "landing_date"),
    CANCELLATIONS: lambda flat: cancellations_by_birthdate(flat, "landing_date"),
}


def _path(root: str, table: str) -> str:
    return table_path(root, table) if table in TABLE_FOLDERS else f"{root.rstrip('/')}/daily/{table}"


def with_landing_date(flat: DataFrame) -> DataFrame:
    return flat.withColumn("landing_date", utc_date("received_at"))


def batch_sizes(flat_dated: DataFrame) -> dict[dt.date, int]:
    """Rows of each landing day, in date order (one entry per calendar day)."""
    return {r.landing_date: r["count"] for r in flat_dated.groupBy("landing_date").count().orderBy("landing_date").collect()}


def live_batches(spark: SparkSession, root: str, table: str = RAW_ZONE) -> DataFrame:
    """The version that holds each committed day of ``table``, and its rows."""
    path = f"{root}/{COMMIT_LOG}"
    log = spark.read.schema(COMMIT_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], COMMIT_SCHEMA)
    last = F.max_by(F.struct("version", "row_count"), "committed_at").alias("last")
    return log.where(F.col("table_name") == table).groupBy("landing_date").agg(last).select("landing_date", "last.*")


def commit(spark: SparkSession, root: str, tables: Iterable[str], version: str, sizes: dict[dt.date, int]) -> None:
    """Make ``version`` the one that readers see for these days, in a single file."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(t, day, version, n, now) for t in tables for day, n in sizes.items()]
    append_parquet(spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1), f"{root}/{COMMIT_LOG}")


def read_landed(spark: SparkSession, root: str, table: str = RAW_ZONE, pending: tuple[str, list[dt.date]] | None = None) -> DataFrame:
    """The committed days of a table.

    ``pending``, a version and its days, is read as if it were committed.
    """
    live = live_batches(spark, root, table).select("version", "landing_date")
    if pending:
        version, days = pending
        new = spark.createDataFrame([(version, day) for day in days], live.schema)
        live = live.join(new, "landing_date", "left_anti").select(*live.columns).unionByName(new)
    versions = [r.version for r in live.select("version").distinct().collect()]
    path = _path(root, table)
    # Only live versions are listed, however many older ones the folder holds.
    rows = spark.read.option("basePath", path).parquet(*[f"{path}/version={v}" for v in versions])
    # One row per calendar day: small at any size of the table.
    return rows.join(F.broadcast(live), ["version", "landing_date"], "left_semi").drop("version")


def new_version() -> str:
    return f"v-{uuid.uuid4().hex}"


def land_runs(flat_dated: DataFrame, root: str, runs: dict[str, dict[dt.date, int]]) -> None:
    """Write the raw zone of several runs in one pass over their events, not visible until committed.

    ``runs`` gives the rows of each day by the version that the run commits.
    """
    run_of = [(day, i) for i, days in enumerate(runs.values()) for day in days]
    run_of = flat_dated.sparkSession.createDataFrame(run_of, "_day date, _run int")
    # One row per calendar day. Events without a landing time are counted as a day of their own.
    rows = flat_dated.join(F.broadcast(run_of), F.col("landing_date").eqNullSafe(F.col("_day"))).drop("_day")
    sizes = {day: n for days in runs.values() for day, n in days.items()}
    _write_version(rows, table_path(root, RAW_ZONE), sizes, list(runs))


def write_batches(
    flat_dated: DataFrame, sizes: dict[dt.date, int], root: str, tables: tuple[str, ...], as_of, run_ts, user: str, landed: str | None = None
) -> str:
    """Write the batches in ``flat_dated``, of these sizes, to a new version, not visible until committed.

    The raw zone comes first; the other tables are built from its new files, in
    which the days are already apart, so rows are shuffled once and not for each table.
    ``landed`` names the version to use if its raw zone has been written before.
    """
    builders = {
        "customer_demographic": lambda f: customer_demographic(f, as_of, run_ts, user, carry=("landing_date",)),
        "aggregate_id_fl_fact": lambda f: aggregate_id_fact(f, run_ts, user, carry=("landing_date",)),
        "id_fl_fact": lambda f: id_fact(f, run_ts, user, carry=("landing_date",)),
    }
    version = landed or new_version()
    from_raw = RAW_ZONE in tables
    if from_raw:
        raw = f"{table_path(root, RAW_ZONE)}/version={version}"
        if not landed:
            _write_version(flat_dated, raw, sizes)
        flat_dated = flat_dated.sparkSession.read.schema(flat_dated.schema).parquet(raw)
        write_shares(flat_dated, root, version)
    for table in tables:
        if table != RAW_ZONE:
            rows, path = builders[table](flat_dated), f"{table_path(root, table)}/version={version}"
            if from_raw:
                append_parquet(rows, path, ["landing_date"])
            else:
                _write_version(rows, path, sizes)
    return version


def write_shares(flat_dated: DataFrame, root: str, version: str) -> None:
    """Write what each day in ``flat_dated`` adds to the summaries.

    These rows are few, so the days of a version share files.
    """
    for table, share in DAILY_SHARES.items():
        append_parquet(share(flat_dated), f"{_path(root, table)}/version={version}")


def with_shares(tables: tuple[str, ...]) -> tuple[str, ...]:
    """The tables to commit after ``write_batches`` wrote ``tables``."""
    return (*tables, *DAILY_SHARES) if RAW_ZONE in tables else tables


def _add_missing_shares(spark: SparkSession, root: str) -> None:
    """Give days of the raw zone that have no shares theirs, as in a raw zone that was filled by other means."""
    days = live_batches(spark, root)
    held = live_batches(spark, root, CANCELLATIONS).select("landing_date")
    sizes = {r.landing_date: r.row_count for r in days.join(held, "landing_date", "left_anti").collect()}
    if sizes:
        version = new_version()
        write_shares(read_landed(spark, root).where(F.col("landing_date").isin(list(sizes))), root, version)
        commit(spark, root, DAILY_SHARES, version, sizes)


def rebuild_summaries(spark: SparkSession, root: str, as_of, pending: tuple[str, list[dt.date]] | None = None) -> None:
    """Write the order and cancellation summaries over all landed days, ``pending`` ones included."""
    spans, counts = (read_landed(spark, root, table, pending) for table in (ORDER_SPANS, CANCELLATIONS))
    overwrite_parquet(completion_table(widest_spans(spans)), table_path(root, "order_specific_time_summary"))
    overwrite_parquet(cancellations_by_age_from_counts(counts, as_of), table_path(root, "probability_summary"))


def _write_version(rows: DataFrame, path: str, sizes: dict[dt.date, int], versions: list[str] | None = None) -> None:
    """Write days side by side, each in as many parts as the largest of them needs.

    ``path`` is the folder of a version, or that of the table if there are ``versions``, which rows give by number (``_run``).
    """
    parts = math.ceil(max(sizes.values()) / ROWS_PER_FILE)
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
    # An explicit task count: adaptive execution would gather small days in one task. More runs get more tasks, not larger ones.
    most = len(versions or [path]) * max(parts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows, folders = rows.repartition(min(len(sizes) * parts, most), "landing_date", part), ["landing_date"]
    if versions:
        rows, folders = rows.withColumn("version", F.lit(versions)[F.col("_run")]).drop("_run"), ["version", *folders]
    append_parquet(rows, path, folders)


def land_pending_batches(
    spark: SparkSession,
    nested: DataFrame,
    root: str,
    days_per_run: int = 1,
    as_of=None,
    run_ts=None,
    user: str = "etl",
    tables: tuple[str, ...] = BATCH_TABLES,
    stop_after_runs: int | None = None,
) -> list[list[dt.date]]:
    """Land every day of ``nested`` that is new or has more rows than were committed.

    ``nested`` holds whole days as far as they have arrived. Days are landed in
    date order, ``days_per_run`` in each run (a long backlog is cheaper to catch
    up with in larger runs). The raw zone rows of all runs are written first, in one
    pass over ``nested``. A run then writes the other tables of its days, rebuilds the summaries from
    each day's share of them and commits. ``stop_after_runs`` ends the job early. Returns the days of each run.
    """
    as_of, run_ts = fixed_clock(as_of, run_ts)
    flat = with_landing_date(flat_events(nested))
    done = {r.landing_date: r.row_count for r in live_batches(spark, root).collect()}
    sizes = {day: n for day, n in batch_sizes(flat).items() if n > done.get(day, 0)}
    pending = list(sizes)
    groups = [pending[i : i + days_per_run] for i in range(0, len(pending), days_per_run)]
    _add_missing_shares(spark, root)
    runs = {new_version(): {day: sizes[day] for day in days} for days in groups[:stop_after_runs]}
    if runs and RAW_ZONE in tables:
        land_runs(flat, root, runs)
    for version, days in runs.items():
        write_batches(flat.where(F.col("landing_date").isin(list(days))), days, root, tables, as_of, run_ts, user, version)
        rebuild_summaries(spark, root, as_of, (version, list(days)))
        commit(spark, root, with_shares(tables), version, days)
    return groups


def resend_batches(spark: SparkSession, nested: DataFrame, root: str, tables: tuple[str, ...], as_of=None, run_ts=None, user: str = "etl") -> None:
    """Write the days in ``nested`` again; they replace what the tables hold of them."""
    as_of, run_ts = fixed_clock(as_of, run_ts)
    flat = with_landing_date(flat_events(nested))
    sizes = batch_sizes(flat)
    if sizes:
        commit(spark, root, with_shares(tables), write_batches(flat, sizes, root, tables, as_of, run_ts, user), sizes)


def compact_raw_zone(spark: SparkSession, root: str) -> None:
    """Rewrite the committed days of the raw zone into few large files.

    The old files stay for readers that have begun; new readers get the new ones.
    """
    sizes = {r.landing_date: r.row_count for r in live_batches(spark, root).collect()}
    if sizes:
        version = new_version()
        _write_version(read_landed(spark, root), f"{table_path(root, RAW_ZONE)}/version={version}", sizes)
        commit(spark, root, (RAW_ZONE,), version, sizes)
