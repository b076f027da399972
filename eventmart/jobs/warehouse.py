"""Whole-warehouse jobs: refresh, daily batches, restart, resend, compaction, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.jobs import REPORT_DATE, REPORT_RUN_TS, REPORT_USER
from eventmart.jobs.common import event_log
from eventmart.jobs.sqlparts import FLAT_CTE
from eventmart.jobs.sqlparts import age_years as _age
from eventmart.jobs.sqlparts import epoch_s as _ep
from eventmart.jobs.sqlparts import valid_date as _vd
from eventmart.operators.events import FLAT_COLUMNS
from eventmart.operators.identity import identity_clusters
from eventmart.plans import batches
from eventmart.plans.corrections import erase_customers, merge_accounts
from eventmart.plans.upserts import apply_daily_batches, read_order_lifecycle, upsert_order_lifecycle
from eventmart.plans.warehouse import query_tables, refresh, table_path
from eventmart.session import run_dir

# The log is a backlog of years; these jobs catch up with it half a year at a time.
BACKLOG_DAYS = 185


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One full run into an empty warehouse; rows held per table afterwards."""
    root = run_dir(spark, "warehouse")
    report = refresh(spark, event_log(spark, source_dir), root, None, REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    return report.select("table_name", "row_count")


def warehouse_incremental_refresh(spark: SparkSession, source_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Two runs into one warehouse, split by landing time: rows written to each table and held after each run."""
    root = run_dir(spark, "warehouse")
    log = event_log(spark, source_dir)
    early = F.col("received_at") < F.lit(cutoff).cast("timestamp")
    runs = [refresh(spark, log.where(part), root, None, REPORT_DATE, REPORT_RUN_TS, REPORT_USER) for part in (early, ~early)]
    first, second = (report.select(F.lit(n).alias("run"), "*") for n, report in enumerate(runs, 1))
    return first.unionByName(second)


def _built(spark: SparkSession, source_dir: str) -> str:
    root = run_dir(spark, "warehouse")
    refresh(spark, event_log(spark, source_dir), root, None, REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    return root


def customer_erasure(spark: SparkSession, source_dir: str, customer_ids: tuple[str, ...] = ("cus_000000000000", "cus_000000000002")) -> DataFrame:
    """The raw zone after two customers had their personal data erased from the whole warehouse."""
    root = _built(spark, source_dir)
    erase_customers(spark, root, customer_ids, REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    return spark.read.parquet(table_path(root, "raw_nested_df")).select(*FLAT_COLUMNS)


def customer_account_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw zone after all accounts of one person were merged throughout the warehouse."""
    root = _built(spark, source_dir)
    clusters = identity_clusters(event_log(spark, source_dir)).where(F.col("cluster_size") > 1)
    merge_accounts(spark, root, clusters, REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    return spark.read.parquet(table_path(root, "raw_nested_df")).select(*FLAT_COLUMNS)


#: Each customer's number of orders and slowest order.
CUSTOMER_ORDERS_QUERY = """
WITH owners AS (SELECT DISTINCT aggregate_id, customer_id FROM aggregate_id_fl_fact)
SELECT customer_id, count(*) AS orders, max(order_completion_in_sec) AS slowest_sec
FROM order_specific_time_summary JOIN owners USING (aggregate_id)
GROUP BY customer_id"""


def warehouse_sql(spark: SparkSession, source_dir: str, query: str = CUSTOMER_ORDERS_QUERY) -> DataFrame:
    """Build the warehouse and answer an analyst's SQL query over its tables."""
    return query_tables(spark, _built(spark, source_dir), query)


def _landed(df: DataFrame) -> DataFrame:
    return df.select(*FLAT_COLUMNS, F.col("landing_date").cast("date"))


def batch_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the log day by day (by landing date); the raw zone after the last day."""
    root = run_dir(spark, "batches")
    batches.land_pending_batches(spark, event_log(spark, source_dir), root, BACKLOG_DAYS, REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    return _landed(batches.read_landed(spark, root))


def landing_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a daily landing after its first runs and an uncommitted batch, then restart it."""
    root = run_dir(spark, "restart")
    log = event_log(spark, source_dir)
    groups = batches.land_pending_batches(
        spark, log, root, BACKLOG_DAYS, REPORT_DATE, REPORT_RUN_TS, REPORT_USER, stop_after_runs=2
    )
    if len(groups) > 2:
        flat = batches.with_landing_date(batches.flat_events(log))
        day = flat.where(F.col("landing_date") == groups[2][0])
        batches.write_batches(day, batches.batch_sizes(day), root, (batches.RAW_ZONE,), REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    batches.land_pending_batches(spark, log, root, BACKLOG_DAYS, REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    return _landed(batches.read_landed(spark, root))


def raw_zone_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land day by day, then compact the raw zone and read it."""
    root = run_dir(spark, "compaction")
    batches.land_pending_batches(spark, event_log(spark, source_dir), root, BACKLOG_DAYS, REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    batches.compact_raw_zone(spark, root)
    return _landed(batches.read_landed(spark, root))


def idempotent_fact_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land day by day, resend the last three days; the id fact afterwards."""
    root = run_dir(spark, "reload")
    log = event_log(spark, source_dir)
    groups = batches.land_pending_batches(spark, log, root, BACKLOG_DAYS, REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    days = [d for g in groups for d in g]
    resend = log.where(F.to_date(F.col("received_at")).isin(days[-3:]))
    batches.resend_batches(spark, resend, root, ("id_fl_fact",), REPORT_DATE, REPORT_RUN_TS, REPORT_USER)
    return batches.read_landed(spark, root, "id_fl_fact").drop("landing_date")


def order_lifecycle_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the log's daily batches into the order lifecycle table in landing order."""
    table = f"{run_dir(spark, 'order_lifecycle')}/orders"
    apply_daily_batches(spark, event_log(spark, source_dir), table, upsert_order_lifecycle, days_per_run=BACKLOG_DAYS)
    return read_order_lifecycle(spark, table)


# --- reference SQL -----------------------------------------------------------

# The raw zone after landing every daily batch: the flat log plus its landing day.
BATCH_LANDING_SQL = f"""WITH {FLAT_CTE}
SELECT id, aggregate_id, type, event_timestamp, received_at, birthdate, customer_id, name,
  CAST(received_at AS DATE) AS landing_date
FROM flat"""

LANDING_RESTART_SQL = BATCH_LANDING_SQL
RAW_ZONE_COMPACTION_SQL = BATCH_LANDING_SQL

# The raw zone without the personal data of the two customers that the job erases.
CUSTOMER_ERASURE_SQL = f"""WITH {FLAT_CTE},
marked AS (
  SELECT *, coalesce(lower(trim(customer_id)) IN ('cus_000000000000', 'cus_000000000002'), false) AS own FROM flat),
hidden AS (SELECT *, own OR (customer_id IS NULL AND bool_or(own) OVER (PARTITION BY aggregate_id)) AS gone FROM marked)
SELECT id, aggregate_id, type, event_timestamp, received_at, CASE WHEN NOT gone THEN birthdate END AS birthdate,
  CASE WHEN NOT gone THEN customer_id END AS customer_id, CASE WHEN NOT gone THEN name END AS name
FROM hidden WHERE lower(trim(aggregate_id)) NOT IN ('cus_000000000000', 'cus_000000000002')"""

WAREHOUSE_SQL_SQL = f"""WITH {FLAT_CTE},
spans AS (
  SELECT aggregate_id, {_ep('max(event_timestamp)')} - {_ep('min(event_timestamp)')} AS seconds
  FROM flat WHERE type IN ('order_accepted', 'order_fulfilled') GROUP BY aggregate_id)
SELECT customer_id, count(*) AS orders, max(seconds) AS slowest_sec
FROM (SELECT DISTINCT aggregate_id, customer_id FROM flat) JOIN spans USING (aggregate_id) GROUP BY customer_id"""

WAREHOUSE_REFRESH_SQL = f"""WITH {FLAT_CTE},
orders AS (SELECT DISTINCT aggregate_id FROM flat WHERE type IN ('order_accepted', 'order_fulfilled')),
ages AS (SELECT DISTINCT {_age(_vd('birthdate'), "DATE '2025-01-01'")} AS a FROM flat WHERE type = 'order_cancelled')
SELECT 'raw_nested_df' AS table_name, count(*) AS row_count FROM flat
UNION ALL SELECT 'customer_demographic', count(*) FROM flat
UNION ALL SELECT 'aggregate_id_fl_fact', count(*) FROM flat
UNION ALL SELECT 'id_fl_fact', count(*) FROM flat
UNION ALL SELECT 'order_specific_time_summary', count(*) FROM orders
UNION ALL SELECT 'time_to_fulfil_order_summary', count(*) FROM orders
UNION ALL SELECT 'probability_summary', count(*) FROM ages"""

_RUN = """SELECT {run} AS run, table_name, rows_written, row_count FROM (
  SELECT unnest(['raw_nested_df', 'customer_demographic', 'aggregate_id_fl_fact', 'id_fl_fact']) AS table_name,
    count(*) FILTER (WHERE {batch}) AS rows_written, count(*) AS row_count FROM landed
  UNION ALL
  SELECT unnest(['order_specific_time_summary', 'time_to_fulfil_order_summary']), n, n
  FROM (SELECT count(DISTINCT aggregate_id) AS n FROM landed WHERE type IN ('order_accepted', 'order_fulfilled'))
  UNION ALL
  SELECT 'probability_summary', n, n
  FROM (SELECT count(*) AS n FROM (SELECT DISTINCT {age} FROM landed WHERE type = 'order_cancelled')))"""
_AGE = _age(_vd("birthdate"), "DATE '2025-01-01'")
_EARLY = "received_at < TIMESTAMP '2024-07-01 00:00:00'"
WAREHOUSE_INCREMENTAL_REFRESH_SQL = f"""WITH {FLAT_CTE}
SELECT * FROM (WITH landed AS (SELECT * FROM flat WHERE {_EARLY}) {_RUN.format(run=1, batch="true", age=_AGE)})
UNION ALL
SELECT * FROM (WITH landed AS (SELECT * FROM flat) {_RUN.format(run=2, batch=f"NOT {_EARLY}", age=_AGE)})"""
