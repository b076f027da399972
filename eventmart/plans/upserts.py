"""Keyed tables kept current by merging batches instead of rebuilding.

State tables are bucketed by a hash of their key and partitioned by bucket. A
merge reads only the buckets a batch touches, combines them with the batch's
per-key state, stages the result and overwrites just those buckets. Every
state here combines associatively (minimums or a greatest struct), so the
table after any sequence of batches equals a single build over all of them,
whatever order the events arrive in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.times import utc_date
from eventmart.operators.customers import profile_state
from eventmart.operators.events import dedup_events, flat_events
from eventmart.operators.ingest import parse_event_lines
from eventmart.operators.orders import lifecycle_from_state, merge_order_states, order_state
from eventmart.plans.quarantine import quarantine as quarantine_lines
from eventmart.plans.storage import bucket_of
from eventmart.session import path_exists, run_dir, write_mark
from eventmart.sources.sinks import append_parquet, overwrite_parquet, write_partitioned

DEFAULT_BUCKETS = 64


def merge_into(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    key: str | list[str],
    combine: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge per-key ``updates`` into the bucketed table at ``table``.

    Matched keys are combined with their stored rows and rewritten in place;
    unmatched keys are inserted. Buckets the batch does not touch are neither
    read nor written. A table whose first write broke off is refused, since
    part of its rows may be missing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    bucket = bucket_of(F.struct(*keys), buckets)
    begun = f"{table}/_finished_first_write"
    # Spark's own mark may be switched off, so the table keeps one too.
    new = not path_exists(spark, begun) and not path_exists(spark, f"{table}/_SUCCESS")
    if new and path_exists(spark, table) and spark.read.format("binaryFile").load(table).select("path").take(1):
        raise RuntimeError(f"{table} holds files of a write that did not finish: remove them, then merge all batches again")
    # The batch state is read twice (is it empty, or which buckets does it touch; then the merge): keep it.
    upd = updates.withColumn("bucket", bucket).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if new:
            if not upd.isEmpty():  # an empty write would leave a table without a schema
                write_partitioned(combine(upd.drop("bucket")).withColumn("bucket", bucket), table, ["bucket"])
                write_mark(spark, begun)
            return
        touched = [r.bucket for r in upd.select("bucket").distinct().collect()]
        stored = spark.read.parquet(table).where(F.col("bucket").isin(touched))
        merged = combine(stored.drop("bucket").unionByName(upd.drop("bucket"), allowMissingColumns=True))
        staging = run_dir(spark, "merge-staging")
        overwrite_parquet(merged.withColumn("bucket", bucket), staging)
    finally:
        upd.unpersist()
    write_partitioned(spark.read.parquet(staging), table, ["bucket"])


# --- customer dimension ---------------------------------------------------

def _profile_dimension(state: DataFrame) -> DataFrame:
    from eventmart.functions.keys import customer_key_text, md5_key

    return state.select(
        "customer_id",
        "latest",
        F.col("latest.name").alias("name"),
        F.col("latest.birthdate").alias("birthdate"),
        F.col("latest.time").alias("profile_time"),
        md5_key(customer_key_text("customer_id", "latest.birthdate", "latest.name")).alias("customer_hash_key"),
    )


def _combine_profiles(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("customer_id").agg(F.max("latest").alias("latest"))
    return _profile_dimension(merged)


def upsert_customer_dimension(spark: SparkSession, flat_batch: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge a batch of events into the customer dimension at ``table``.

    Changed customers are updated only when the batch holds a later profile
    event than the stored one, so a late event never overwrites a newer profile.
    """
    merge_into(spark, table, profile_state(flat_batch), "customer_id", _combine_profiles, buckets)


DIMENSION_COLUMNS = ["customer_id", "name", "birthdate", "profile_time", "customer_hash_key"]


def read_customer_dimension(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*DIMENSION_COLUMNS)


# --- order lifecycle --------------------------------------------------------

def upsert_order_lifecycle(spark: SparkSession, flat_batch: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge a batch of events into the order lifecycle state table."""
    merge_into(spark, table, order_state(flat_batch), "aggregate_id", merge_order_states, buckets)


def read_order_lifecycle(spark: SparkSession, table: str) -> DataFrame:
    return lifecycle_from_state(spark.read.parquet(table))


def apply_daily_batches(
    spark: SparkSession,
    nested: DataFrame,
    table: str,
    upsert: Callable[[SparkSession, DataFrame, str], None],
    days_per_run: int = 1,
) -> None:
    """Merge the log's daily landing batches (UTC date of received_at) into
    ``table`` in date order, ``days_per_run`` of them in each merge."""
    flat = flat_events(nested).withColumn("landing_date", utc_date("received_at"))
    days = sorted(r.landing_date for r in flat.select("landing_date").distinct().collect())
    for i in range(0, len(days), days_per_run):
        upsert(spark, flat.where(F.col("landing_date").isin(days[i : i + days_per_run])).drop("landing_date"), table)


# --- event store --------------------------------------------------------------

STORE_COLUMNS = ["id", "aggregate_id", "type", "event_timestamp", "birthdate", "customer_id", "name", "origin"]


def build_event_store(spark: SparkSession, nested: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """The deduplicated event store: first delivery per event id, bucketed by id."""
    store = dedup_events(flat_events(nested)).withColumn("origin", F.lit("log")).select(*STORE_COLUMNS)
    overwrite_parquet(store.withColumn("bucket", bucket_of("id", buckets)), table, ["bucket"])


def merge_event_lines(
    spark: SparkSession, lines: DataFrame, table: str, quarantine: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Insert events from raw JSON lines whose ids the store does not hold yet.

    Valid lines are deduplicated by id (smallest line_id wins); ids already
    stored are left untouched, so merging the same lines again inserts
    nothing, in the quarantine table neither. Only the store buckets the batch touches are read, and new rows
    are appended. Invalid lines go to the quarantine table.
    """
    parsed = parse_event_lines(lines)
    quarantine_lines(spark, parsed, quarantine)
    ok = parsed.where((F.col("status") == "ok") & F.col("id").isNotNull())
    cols = [c for c in STORE_COLUMNS if c != "origin"]
    first = ok.groupBy("id").agg(F.min_by(F.struct(*cols[1:]), F.col("line_id")).alias("_e"))
    batch = first.select("id", *[F.col(f"_e.{c}").alias(c) for c in cols[1:]]).withColumn("origin", F.lit("lines"))
    batch = batch.withColumn("bucket", bucket_of("id", buckets))
    touched = [r.bucket for r in batch.select("bucket").distinct().collect()]
    stored_ids = spark.read.parquet(table).where(F.col("bucket").isin(touched)).select("bucket", "id")
    new = batch.join(stored_ids, ["bucket", "id"], "left_anti")
    staging = run_dir(spark, "store-staging")
    overwrite_parquet(new, staging)
    append_parquet(spark.read.parquet(staging), table, ["bucket"])


def read_event_store(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*STORE_COLUMNS)
