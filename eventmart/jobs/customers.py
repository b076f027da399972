"""Customer jobs: dimension and facts, profiles, identities, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.jobs import REPORT_DATE, REPORT_RUN_TS, REPORT_USER
from eventmart.jobs.common import deduped_log, event_log, flat_log
from eventmart.jobs.orders import LIFECYCLE_CTE
from eventmart.jobs.sqlparts import DEDUP_CTE, FLAT_CTE, key_text, md5_key
from eventmart.jobs.sqlparts import age_years as _age
from eventmart.jobs.sqlparts import epoch_s as _ep
from eventmart.jobs.sqlparts import months as _months
from eventmart.jobs.sqlparts import valid_date as _vd
from eventmart.operators import customers as ops
from eventmart.operators.approx import approx_distinct
from eventmart.operators.events import flat_events
from eventmart.operators.identity import identity_clusters
from eventmart.operators.orders import order_lifecycle
from eventmart.functions.times import utc_date
from eventmart.plans.upserts import read_customer_dimension, upsert_customer_dimension
from eventmart.plans.warehouse import table_path
from eventmart.sources.sinks import append_parquet
from eventmart.session import run_dir


def _built_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Append the event log, as one batch, to a new copy of ``table`` and read it back."""
    root = run_dir(spark, table)
    flat = flat_log(spark, source_dir)
    build = {
        "customer_demographic": lambda: ops.customer_demographic(flat, REPORT_DATE, REPORT_RUN_TS, REPORT_USER),
        "aggregate_id_fl_fact": lambda: ops.aggregate_id_fact(flat, REPORT_RUN_TS, REPORT_USER),
        "id_fl_fact": lambda: ops.id_fact(flat, REPORT_RUN_TS, REPORT_USER),
    }[table]
    append_parquet(build(), table_path(root, table))
    return spark.read.parquet(table_path(root, table))


def customer_demographic(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension appended for the event log as one batch."""
    return _built_table(spark, source_dir, "customer_demographic")


def aggregate_id_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built_table(spark, source_dir, "aggregate_id_fl_fact")


def id_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built_table(spark, source_dir, "id_fl_fact")


def customer_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.customer_surrogate_keys(event_log(spark, source_dir), "md5")


def customer_key_murmur3(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.customer_surrogate_keys(event_log(spark, source_dir), "murmur3")


def customer_latest_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.latest_profile(flat_log(spark, source_dir))


def customer_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.profile_history(deduped_log(spark, source_dir))


def customer_dim_upsert(spark: SparkSession, source_dir: str, split: str = "2024-07-01 00:00:00") -> DataFrame:
    """Build the dimension from events landed before ``split``, then merge the rest."""
    log = event_log(spark, source_dir)
    cut = F.lit(split).cast("timestamp_ntz")
    table = f"{run_dir(spark, 'customer_dim')}/customer_dim"
    upsert_customer_dimension(spark, flat_events(log.where(F.col("received_at") < cut)), table)
    upsert_customer_dimension(spark, flat_events(log.where(F.col("received_at") >= cut)), table)
    return read_customer_dimension(spark, table)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity_clusters(event_log(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str, last_month: str = "2024-12-01") -> DataFrame:
    """Per registration month, the share of customers who order in each month since."""
    flat = flat_log(spark, source_dir)
    return ops.cohort_retention(ops.latest_profile(flat), order_lifecycle(flat), last_month)


def customer_merge_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of ids that seem to be one person, with their names, for review before they are merged."""
    log = event_log(spark, source_dir)
    return ops.merge_candidates(identity_clusters(log), ops.latest_profile(flat_events(log)))


def orphan_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.orphan_order_customers(flat_log(spark, source_dir))


def customer_age_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.customer_age_distribution(ops.latest_profile(flat_log(spark, source_dir)), REPORT_DATE)


def birthdate_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.birthdate_quality(flat_log(spark, source_dir), REPORT_DATE)


def customer_event_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.customer_event_sequence(deduped_log(spark, source_dir))


def customer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.customer_sessions(deduped_log(spark, source_dir))


def customer_activity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.customer_activity_by_month(flat_log(spark, source_dir))


def heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.heavy_customers(flat_log(spark, source_dir))


def approx_daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active customers per UTC day, exact for small days."""
    rows = flat_log(spark, source_dir).where(F.col("event_timestamp").isNotNull() & F.col("customer_id").isNotNull())
    return approx_distinct(
        rows,
        [utc_date("event_timestamp").alias("event_date")],
        "customer_id",
        "approx_customers",
        extra=[F.count(F.lit(1)).alias("events")],
    )


# --- reference SQL -----------------------------------------------------------

_AUDIT = """TIMESTAMP '2025-01-01 00:00:00' AS etl_created_date, TIMESTAMP '2025-01-01 00:00:00' AS etl_updated_date,
  'etl' AS etl_created_by, 'etl' AS etl_updated_by, 'Nested_Json' AS etl_source"""
_B = _vd("birthdate")
_M = _months(_B, "DATE '2025-01-01'")

CUSTOMER_DEMOGRAPHIC_SQL = f"""WITH {FLAT_CTE},
aged AS (
  SELECT *, CAST(floor({_M} / 12) AS BIGINT) AS y, CAST(floor({_M} - 12 * trunc({_M} / 12)) AS BIGINT) AS m FROM flat)
SELECT {md5_key(key_text())} AS customer_hash_key, name, customer_id, birthdate,
  y AS age_in_year, m AS age_in_month,
  CAST(date_diff('day', CAST({_B} + to_months(CAST(12 * y + m AS INTEGER)) AS DATE), DATE '2025-01-01') AS BIGINT) AS age_in_day,
  {_AUDIT}
FROM aged"""

AGGREGATE_ID_FACT_SQL = f"""WITH {FLAT_CTE}
SELECT aggregate_id, name, customer_id, birthdate, {_AUDIT} FROM flat"""

ID_FACT_SQL = f"""WITH {FLAT_CTE}
SELECT id, name, customer_id, birthdate, {_AUDIT} FROM flat"""

CUSTOMER_SURROGATE_KEY_SQL = f"""SELECT data.customer_id AS customer_id, data.birthdate AS birthdate, data.name AS name,
  {md5_key(key_text('data.customer_id', 'data.birthdate', 'data.name'))} AS customer_hash_key, count(*) AS events
FROM event_log WHERE data IS NOT NULL GROUP BY 1, 2, 3"""

_PROFILE_CTE = f"""{FLAT_CTE},
p AS (SELECT * FROM flat WHERE type IN ('customer_registered', 'customer_updated') AND customer_id IS NOT NULL),
latest AS (
  SELECT customer_id, name, birthdate, event_timestamp AS profile_time FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY event_timestamp IS NOT NULL DESC, event_timestamp DESC, received_at DESC, id DESC) AS rn FROM p) WHERE rn = 1),
prof AS (
  SELECT l.*, r.registered_at, r.profile_events FROM latest l JOIN (
    SELECT customer_id, min(event_timestamp) FILTER (WHERE type = 'customer_registered') AS registered_at,
      count(DISTINCT id) AS profile_events FROM p GROUP BY customer_id) r USING (customer_id))"""

CUSTOMER_LATEST_PROFILE_SQL = f"WITH {_PROFILE_CTE}\nSELECT customer_id, name, birthdate, profile_time, registered_at, profile_events FROM prof"

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {LIFECYCLE_CTE}, {_PROFILE_CTE.removeprefix(FLAT_CTE).lstrip(", ")},
members AS (SELECT customer_id, date_trunc('month', registered_at) AS cohort FROM prof WHERE registered_at IS NOT NULL),
offsets AS (SELECT unnest(range(0, 600)) AS step),
orders AS (SELECT DISTINCT customer_id, date_trunc('month', accepted_at) AS month FROM lifecycle)
SELECT CAST(cohort AS DATE) AS cohort_month, step AS month_offset, count(*) AS customers, count(o.customer_id) AS active_customers,
  count(o.customer_id) / count(*) AS retention
FROM members m JOIN offsets ON cohort + to_months(CAST(step AS INT)) <= DATE '2024-12-01'
LEFT JOIN orders o ON o.customer_id = m.customer_id AND o.month = cohort + to_months(CAST(step AS INT))
GROUP BY 1, 2"""

CUSTOMER_DIM_UPSERT_SQL = f"""WITH {_PROFILE_CTE}
SELECT customer_id, name, birthdate, profile_time, {md5_key(key_text())} AS customer_hash_key FROM prof"""

CUSTOMER_AGE_DISTRIBUTION_SQL = f"""WITH {_PROFILE_CTE}
SELECT {_age(_vd('birthdate'), "DATE '2025-01-01'")} AS age_in_year, count(*) AS customers FROM prof GROUP BY 1"""

CUSTOMER_PROFILE_HISTORY_SQL = f"""WITH {FLAT_CTE}, {DEDUP_CTE},
p AS (SELECT * FROM dedup WHERE type IN ('customer_registered', 'customer_updated') AND customer_id IS NOT NULL
      AND event_timestamp IS NOT NULL),
marked AS (
  SELECT *, row_number() OVER w = 1
    OR name IS DISTINCT FROM lag(name) OVER w OR birthdate IS DISTINCT FROM lag(birthdate) OVER w AS starts
  FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, received_at, id))
SELECT customer_id, event_timestamp AS valid_from, lead(event_timestamp) OVER v AS valid_to,
  lead(event_timestamp) OVER v IS NULL AS is_current, name, birthdate
FROM marked WHERE starts WINDOW v AS (PARTITION BY customer_id ORDER BY event_timestamp, received_at, id)"""

ORPHAN_ORDER_CUSTOMERS_SQL = f"""WITH {FLAT_CTE}
SELECT customer_id, count(DISTINCT aggregate_id) AS orders, min(event_timestamp) AS first_event_time
FROM flat WHERE type IN ('order_accepted', 'order_fulfilled', 'order_cancelled') AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM flat WHERE type = 'customer_registered' AND customer_id IS NOT NULL)
GROUP BY customer_id"""

BIRTHDATE_QUALITY_REPORT_SQL = f"""WITH {FLAT_CTE}
SELECT CASE WHEN birthdate IS NULL OR trim(birthdate) = '' THEN 'missing'
            WHEN {_vd('birthdate')} IS NULL THEN 'malformed'
            WHEN {_vd('birthdate')} > DATE '2025-01-01' THEN 'future' ELSE 'valid' END AS quality,
  count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM flat GROUP BY 1"""

_TIMED = f"""{FLAT_CTE}, {DEDUP_CTE},
t AS (SELECT * FROM dedup WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL)"""

CUSTOMER_EVENT_SEQUENCE_SQL = f"""WITH {_TIMED}
SELECT customer_id, id, type, event_timestamp, row_number() OVER w AS seq,
  {_ep('event_timestamp')} - {_ep('lag(event_timestamp) OVER w')} AS gap_seconds
FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, received_at, id)"""

CUSTOMER_SESSIONS_SQL = f"""WITH {_TIMED},
g AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
      OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS opens
  FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, received_at, id)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY event_timestamp, received_at, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
  count(DISTINCT CASE WHEN starts_with(aggregate_id, 'ord_') THEN aggregate_id END) AS orders
FROM s GROUP BY customer_id, sn"""

CUSTOMER_ACTIVITY_BY_MONTH_SQL = f"""WITH {FLAT_CTE},
r AS (SELECT * FROM flat WHERE event_timestamp IS NOT NULL AND customer_id IS NOT NULL),
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(event_timestamp)) AS DATE) AS month
           FROM r WHERE type = 'customer_registered' GROUP BY customer_id),
a AS (SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month, count(DISTINCT customer_id) AS active_customers,
      count(*) AS events FROM r GROUP BY 1)
SELECT a.month, active_customers, coalesce(n.new_customers, 0) AS new_customers, events
FROM a LEFT JOIN (SELECT month, count(*) AS new_customers FROM firsts GROUP BY month) n USING (month)"""

HEAVY_CUSTOMERS_SQL = f"""WITH {FLAT_CTE},
c AS (SELECT customer_id, count(*) AS events FROM flat WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY events DESC) AS INTEGER) AS rank FROM c)
SELECT customer_id, events, rank, events / (SELECT count(*) FROM event_log) AS share FROM r WHERE rank <= 10"""
