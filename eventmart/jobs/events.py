"""Event-log jobs: flattening, landing, deduplication, checks and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.jobs.common import event_log, flat_log
from eventmart.jobs.sqlparts import DEDUP_CTE, EVENT_TIME, FLAT_CTE
from eventmart.operators import events as ops
from eventmart.operators.nested import event_envelope as _envelope
from eventmart.operators.nested import flatten_struct as _flatten
from eventmart.plans.warehouse import land_events, table_path
from eventmart.session import run_dir
from eventmart.sources.sinks import append_parquet, overwrite_parquet, write_partitioned
from eventmart.functions.times import utc_date


def flatten_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flatten(event_log(spark, source_dir))


def event_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    return _envelope(event_log(spark, source_dir))


def raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the event log as one batch into a new raw zone and read it back."""
    root = run_dir(spark, "raw_landing")
    land_events(event_log(spark, source_dir), root)
    return spark.read.parquet(table_path(root, "raw_nested_df"))


def raw_landing_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the flat log partitioned by event date (a folder for NULL dates too)."""
    path = f"{run_dir(spark, 'raw_by_date')}/events"
    flat = flat_log(spark, source_dir).withColumn("event_date", utc_date("event_timestamp"))
    write_partitioned(flat, path, ["event_date"])
    return spark.read.parquet(path).select(*ops.FLAT_COLUMNS, F.col("event_date").cast("date"))


def event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """First delivery per event id, written as the deduplicated log and read back."""
    path = f"{run_dir(spark, 'event_dedup')}/events"
    overwrite_parquet(ops.dedup_events(flat_log(spark, source_dir)), path)
    return spark.read.parquet(path)


def duplicate_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.duplicate_event_report(event_log(spark, source_dir))


def unknown_event_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.unknown_event_types(event_log(spark, source_dir))


def event_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every event; clean rows and rejected rows go to their own tables."""
    root = run_dir(spark, "event_validation")
    overwrite_parquet(ops.checked_events(event_log(spark, source_dir)), f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    overwrite_parquet(checked.where(F.col("reason").isNull()).drop("reason"), f"{root}/clean")
    overwrite_parquet(checked.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    return checked.select("id", "received_at", "reason")


def late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.late_events(flat_log(spark, source_dir))


def hourly_landing_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.hourly_landing_volume(flat_log(spark, source_dir))


def entity_event_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.entity_event_span(flat_log(spark, source_dir))


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.data_quality_profile(flat_log(spark, source_dir))


def pseudonymous_event_export(spark: SparkSession, source_dir: str, secret: str = "change this secret") -> DataFrame:
    """The event log for analysts, without names or real ids, written as a table of its own and read back."""
    path = f"{run_dir(spark, 'export')}/events"
    append_parquet(ops.pseudonymous_events(flat_log(spark, source_dir), secret), path)
    return spark.read.parquet(path)


# --- reference SQL -----------------------------------------------------------

_FLAT_COLS = "id, aggregate_id, type, event_timestamp, received_at, birthdate, customer_id, name"

FLATTEN_STRUCT_SQL = """SELECT id, aggregate_id, type, "timestamp", received_at,
  data.birthdate AS birthdate, data.customer_id AS customer_id, data.name AS name FROM event_log"""

EVENT_ENVELOPE_SQL = """SELECT aggregate_id, data.birthdate AS birthdate, data.customer_id AS customer_id, data.name AS name
FROM event_log"""

RAW_LANDING_SQL = f"WITH {FLAT_CTE}\nSELECT {_FLAT_COLS} FROM flat"

RAW_LANDING_BY_DATE_SQL = f"WITH {FLAT_CTE}\nSELECT {_FLAT_COLS}, CAST(event_timestamp AS DATE) AS event_date FROM flat"

EVENT_DEDUP_SQL = f"WITH {FLAT_CTE}, {DEDUP_CTE}\nSELECT {_FLAT_COLS} FROM dedup"

DUPLICATE_EVENT_REPORT_SQL = """SELECT id, count(*) AS copies, count(DISTINCT received_at) AS deliveries,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(DISTINCT (aggregate_id, type, "timestamp", data)) AS variants
FROM event_log GROUP BY id HAVING count(*) > 1"""

UNKNOWN_EVENT_TYPES_SQL = """SELECT type, count(*) AS rows, lower(trim(type)) AS normalized,
  coalesce(lower(trim(type)) IN ('customer_registered', 'customer_updated', 'order_accepted', 'order_fulfilled',
    'order_cancelled'), false) AS matches_known
FROM event_log
WHERE type IS NULL OR type NOT IN ('customer_registered', 'customer_updated', 'order_accepted', 'order_fulfilled',
  'order_cancelled')
GROUP BY type"""

EVENT_VALIDATION_SQL = f"""SELECT id, received_at,
  CASE WHEN data IS NULL THEN 'null_payload'
       WHEN type IS NULL OR type NOT IN ('customer_registered', 'customer_updated', 'order_accepted', 'order_fulfilled',
         'order_cancelled') THEN 'bad_type'
       WHEN ({EVENT_TIME}) IS NULL THEN 'bad_time'
       WHEN data.customer_id IS NULL OR data.customer_id = '' THEN 'no_customer' END AS reason
FROM event_log"""

LATE_EVENTS_SQL = f"""WITH {FLAT_CTE}
SELECT id, type, event_timestamp, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(event_timestamp)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM flat WHERE event_timestamp IS NOT NULL AND epoch_us(received_at) - epoch_us(event_timestamp) > 3600000000"""

HOURLY_LANDING_VOLUME_SQL = f"""WITH {FLAT_CTE}
SELECT date_trunc('hour', received_at) AS hour, count(*) AS received,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_timestamp) > 3600000000) AS late,
  count(*) FILTER (WHERE event_timestamp IS NULL) AS bad_time, count(DISTINCT id) AS distinct_ids
FROM flat GROUP BY 1"""

ENTITY_EVENT_SPAN_SQL = f"""WITH {FLAT_CTE}
SELECT aggregate_id, count(*) AS event_count, count(DISTINCT id) AS distinct_events,
  min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time
FROM flat GROUP BY aggregate_id"""

DATA_QUALITY_PROFILE_SQL = f"""WITH {FLAT_CTE},
cells AS (
  SELECT column_name, value, is_text FROM (
    SELECT 'id' AS column_name, id AS value, true AS is_text FROM flat
    UNION ALL SELECT 'aggregate_id', aggregate_id, true FROM flat
    UNION ALL SELECT 'type', type, true FROM flat
    UNION ALL SELECT 'event_timestamp', CAST(event_timestamp AS VARCHAR), false FROM flat
    UNION ALL SELECT 'received_at', CAST(received_at AS VARCHAR), false FROM flat
    UNION ALL SELECT 'birthdate', birthdate, true FROM flat
    UNION ALL SELECT 'customer_id', customer_id, true FROM flat
    UNION ALL SELECT 'name', name, true FROM flat))
SELECT column_name, count(*) AS total, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(DISTINCT value) AS distinct_values,
  CAST(min(CASE WHEN is_text THEN length(value) END) AS INTEGER) AS min_length,
  CAST(max(CASE WHEN is_text THEN length(value) END) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE is_text AND trim(value) = '') AS empty
FROM cells GROUP BY column_name"""

# Hourly event counts per type by event time (the streaming job's final table).
HOURLY_EVENT_TYPE_COUNTS_SQL = f"""WITH {FLAT_CTE}
SELECT date_trunc('hour', event_timestamp) AS window_start,
  date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end, type, count(*) AS events
FROM flat WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3"""
