"""Order jobs over the event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.jobs import REPORT_DATE, REPORT_RUN_TS
from eventmart.jobs.common import deduped_log, event_log, flat_log
from eventmart.jobs.sqlparts import DEDUP_CTE, FLAT_CTE
from eventmart.jobs.sqlparts import age_years as _age
from eventmart.jobs.sqlparts import epoch_s as _ep
from eventmart.jobs.sqlparts import key_text, md5_key
from eventmart.jobs.sqlparts import valid_date as _vd
from eventmart.operators import orders as ops
from eventmart.operators.events import daily_order_activity as _daily
from eventmart.operators.events import dedup_events, flat_events
from eventmart.operators.customers import latest_profile, profile_history
from eventmart.plans.warehouse import table_path, write_summaries
from eventmart.session import run_dir
from eventmart.sources.sinks import overwrite_parquet


def _summaries(spark: SparkSession, source_dir: str, tables: list[str]) -> str:
    root = run_dir(spark, "summaries")
    write_summaries(spark, root, tables, REPORT_DATE, flat_log(spark, source_dir))
    return root


def order_specific_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order completion summary, overwritten as a sorted table and read back in order."""
    root = _summaries(spark, source_dir, ["order_specific_time_summary"])
    return spark.read.parquet(table_path(root, "order_specific_time_summary")).orderBy("aggregate_id")


def time_to_fulfil(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order completion summary published under its second name."""
    root = _summaries(spark, source_dir, ["order_specific_time_summary", "time_to_fulfil_order_summary"])
    return spark.read.parquet(table_path(root, "time_to_fulfil_order_summary")).orderBy("aggregate_id")


def cancellations_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation events per age at the report date, overwritten as the probability summary."""
    root = _summaries(spark, source_dir, ["probability_summary"])
    return spark.read.parquet(table_path(root, "probability_summary"))


def cancellations_by_age_at_event(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.cancellations_by_age_at_event(flat_log(spark, source_dir))


def summaries_as_of_cutoff(spark: SparkSession, source_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """The order completion summary over only the events landed before ``cutoff``."""
    landed = event_log(spark, source_dir).where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return ops.order_completion(flat_events(landed))


def order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.order_lifecycle(flat_log(spark, source_dir))


def order_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.order_current_status(flat_log(spark, source_dir))


def open_orders_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.open_orders_aging(ops.order_lifecycle(flat_log(spark, source_dir)), REPORT_RUN_TS)


def order_sequence_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.order_sequence_anomalies(flat_log(spark, source_dir))


def order_event_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.order_event_gaps(deduped_log(spark, source_dir))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.customer_order_summary(ops.order_lifecycle(flat_log(spark, source_dir)))


def cancellation_rate_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    flat = flat_log(spark, source_dir)
    return ops.cancellation_rate_by_age(ops.order_lifecycle(flat), latest_profile(flat), REPORT_DATE)


def fulfilment_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.fulfilment_time_quantiles(ops.order_lifecycle(flat_log(spark, source_dir)))


def monthly_order_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the orders accepted in each month ended, for trend reporting."""
    return ops.monthly_order_outcomes(ops.order_lifecycle(flat_log(spark, source_dir)))


def daily_order_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _daily(flat_log(spark, source_dir))


def order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order fact table and read it back."""
    path = f"{run_dir(spark, 'facts')}/order_fact"
    flat = flat_log(spark, source_dir)
    overwrite_parquet(ops.order_fact(ops.order_lifecycle(flat), profile_history(dedup_events(flat))), path)
    return spark.read.parquet(path)


def order_delta_extract(spark: SparkSession, source_dir: str, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    """Orders that the events landed since ``cutoff`` added or changed, written to the delta zone and read back."""
    path = f"{run_dir(spark, 'delta')}/orders"
    overwrite_parquet(ops.changed_orders(flat_log(spark, source_dir), F.col("received_at") < F.lit(cutoff).cast("timestamp")), path)
    return spark.read.parquet(path)


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders accepted, closed and still open on each day up to the day before the report date."""
    return ops.daily_order_backlog(ops.order_lifecycle(flat_log(spark, source_dir)), REPORT_DATE - dt.timedelta(days=1))


def late_event_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.late_event_impact(flat_log(spark, source_dir))


def fulfilment_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.fulfilment_probability(ops.order_lifecycle(flat_log(spark, source_dir)), REPORT_RUN_TS)


# --- reference SQL -----------------------------------------------------------

_COMPLETION_FROM = """SELECT min(event_timestamp) AS order_accepted_time, max(event_timestamp) AS order_fulfilled_time,
  CAST(floor((%(s)s) / 60) AS BIGINT) AS order_completion_in_min, %(s)s AS order_completion_in_sec,
  CAST(floor((%(s)s) / 3600) AS BIGINT) AS order_completion_in_hr, aggregate_id
FROM %(src)s WHERE type IN ('order_accepted', 'order_fulfilled') GROUP BY aggregate_id ORDER BY aggregate_id"""
_SPAN = f"({_ep('max(event_timestamp)')} - {_ep('min(event_timestamp)')})"

ORDER_SPECIFIC_TIME_SQL = f"WITH {FLAT_CTE}\n" + _COMPLETION_FROM % {"s": _SPAN, "src": "flat"}
TIME_TO_FULFIL_SQL = ORDER_SPECIFIC_TIME_SQL
SUMMARIES_AS_OF_CUTOFF_SQL = (
    f"WITH {FLAT_CTE}\n"
    + _COMPLETION_FROM % {"s": _SPAN, "src": "(SELECT * FROM flat WHERE received_at < TIMESTAMP '2024-07-01 00:00:00')"}
)

CANCELLATIONS_BY_AGE_SQL = f"""WITH {FLAT_CTE}
SELECT {_age(_vd('birthdate'), "DATE '2025-01-01'")} AS age_in_year, count(*) AS cancelled_count
FROM flat WHERE type = 'order_cancelled' GROUP BY 1"""

CANCELLATIONS_BY_AGE_AT_EVENT_SQL = f"""WITH {FLAT_CTE}
SELECT {_age(_vd('birthdate'), 'CAST(event_timestamp AS DATE)')} AS age_in_year, count(*) AS cancelled_count
FROM flat WHERE type = 'order_cancelled' GROUP BY 1"""

LIFECYCLE_CTE = f"""{FLAT_CTE},
o AS (SELECT * FROM flat WHERE type IN ('order_accepted', 'order_fulfilled', 'order_cancelled')),
pick AS (
  SELECT aggregate_id, customer_id FROM (
    SELECT aggregate_id, customer_id, row_number() OVER (
      PARTITION BY aggregate_id ORDER BY event_timestamp IS NULL, event_timestamp, id, customer_id) AS rn
    FROM o WHERE customer_id IS NOT NULL) WHERE rn = 1),
times AS (
  SELECT aggregate_id,
    min(event_timestamp) FILTER (WHERE type = 'order_accepted') AS accepted_at,
    min(event_timestamp) FILTER (WHERE type = 'order_fulfilled') AS fulfilled_at,
    min(event_timestamp) FILTER (WHERE type = 'order_cancelled') AS cancelled_at
  FROM o GROUP BY aggregate_id),
lifecycle AS (
  SELECT t.aggregate_id, p.customer_id, accepted_at, fulfilled_at, cancelled_at,
    {_ep('fulfilled_at')} - {_ep('accepted_at')} AS fulfil_seconds,
    CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled' WHEN fulfilled_at IS NOT NULL THEN 'fulfilled' ELSE 'open' END AS status
  FROM times t LEFT JOIN pick p USING (aggregate_id))"""

ORDER_LIFECYCLE_SQL = f"WITH {LIFECYCLE_CTE}\nSELECT * FROM lifecycle"

ORDER_CURRENT_STATUS_SQL = f"""WITH {FLAT_CTE},
o AS (SELECT * FROM flat WHERE type IN ('order_accepted', 'order_fulfilled', 'order_cancelled') AND event_timestamp IS NOT NULL)
SELECT aggregate_id, current_type, status_time, event_count FROM (
  SELECT aggregate_id, type AS current_type, event_timestamp AS status_time,
    count(*) OVER (PARTITION BY aggregate_id) AS event_count,
    row_number() OVER (PARTITION BY aggregate_id ORDER BY event_timestamp DESC, received_at DESC, id DESC) AS rn
  FROM o) WHERE rn = 1"""

OPEN_ORDERS_AGING_SQL = f"""WITH {LIFECYCLE_CTE}
SELECT aggregate_id, customer_id, accepted_at,
  CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(accepted_at)) / 86400000000.0) AS BIGINT) AS days_open
FROM lifecycle WHERE accepted_at IS NOT NULL AND fulfilled_at IS NULL AND cancelled_at IS NULL"""

ORDER_SEQUENCE_ANOMALIES_SQL = f"""WITH {FLAT_CTE},
o AS (SELECT * FROM flat WHERE type IN ('order_accepted', 'order_fulfilled', 'order_cancelled')),
per AS (
  SELECT aggregate_id,
    count(DISTINCT id) FILTER (WHERE type = 'order_accepted') AS accepts,
    count(*) FILTER (WHERE type = 'order_fulfilled') AS fulfils,
    count(*) FILTER (WHERE type = 'order_cancelled') AS cancels,
    min(event_timestamp) FILTER (WHERE type = 'order_accepted') AS fa,
    min(event_timestamp) FILTER (WHERE type = 'order_fulfilled') AS ff
  FROM o GROUP BY aggregate_id)
SELECT aggregate_id, 'no_accept' AS anomaly FROM per WHERE accepts = 0
UNION ALL SELECT aggregate_id, 'multi_accept' FROM per WHERE accepts > 1
UNION ALL SELECT aggregate_id, 'fulfil_before_accept' FROM per WHERE ff < fa
UNION ALL SELECT aggregate_id, 'fulfilled_and_cancelled' FROM per WHERE fulfils > 0 AND cancels > 0"""

ORDER_EVENT_GAPS_SQL = f"""WITH {FLAT_CTE}, {DEDUP_CTE}
SELECT aggregate_id, id, type, event_timestamp,
  lag(type) OVER w AS prev_type,
  {_ep('event_timestamp')} - {_ep('lag(event_timestamp) OVER w')} AS gap_seconds
FROM dedup WHERE starts_with(aggregate_id, 'ord_') AND event_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY aggregate_id ORDER BY event_timestamp, received_at, id)"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""WITH {LIFECYCLE_CTE}
SELECT customer_id, count(*) AS orders,
  count(*) FILTER (WHERE status = 'fulfilled') AS fulfilled,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE status = 'open') AS open_orders,
  min(accepted_at) AS first_accepted_at, max(accepted_at) AS last_accepted_at
FROM lifecycle WHERE customer_id IS NOT NULL GROUP BY customer_id"""

DAILY_ORDER_ACTIVITY_SQL = f"""WITH {FLAT_CTE}
SELECT CAST(event_timestamp AS DATE) AS event_date, type, count(*) AS events, count(DISTINCT aggregate_id) AS orders
FROM flat WHERE type IN ('order_accepted', 'order_fulfilled', 'order_cancelled') AND event_timestamp IS NOT NULL
GROUP BY 1, 2"""

CANCELLATION_RATE_BY_AGE_SQL = f"""WITH {LIFECYCLE_CTE},
prof AS (
  SELECT customer_id, birthdate FROM (
    SELECT customer_id, birthdate, row_number() OVER (
      PARTITION BY customer_id ORDER BY event_timestamp IS NOT NULL DESC, event_timestamp DESC, received_at DESC, id DESC) AS rn
    FROM flat WHERE type IN ('customer_registered', 'customer_updated') AND customer_id IS NOT NULL) WHERE rn = 1)
SELECT {_age(_vd('p.birthdate'), "DATE '2025-01-01'")} AS age_in_year, count(*) AS orders,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate
FROM lifecycle l LEFT JOIN prof p ON l.customer_id = p.customer_id GROUP BY 1"""

MONTHLY_ORDER_OUTCOMES_SQL = f"""WITH {LIFECYCLE_CTE}
SELECT CAST(date_trunc('month', accepted_at) AS DATE) AS month, count(*) AS orders,
  count(*) FILTER (WHERE status = 'fulfilled') AS fulfilled,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE status = 'open') AS open_orders,
  avg(fulfil_seconds) FILTER (WHERE status = 'fulfilled' AND fulfil_seconds >= 0) AS avg_fulfil_seconds,
  count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate
FROM lifecycle WHERE accepted_at IS NOT NULL GROUP BY 1"""

# Each order beside all versions of its customer's profile; at most one was in force.
ORDER_FACT_SQL = f"""WITH {LIFECYCLE_CTE}, {DEDUP_CTE},
events AS (
  SELECT customer_id, event_timestamp AS t, received_at, id, name, birthdate FROM dedup
  WHERE type IN ('customer_registered', 'customer_updated') AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
steps AS (
  SELECT *, row_number() OVER w = 1 OR lag(name) OVER w IS DISTINCT FROM name
    OR lag(birthdate) OVER w IS DISTINCT FROM birthdate AS starts
  FROM events WINDOW w AS (PARTITION BY customer_id ORDER BY t, received_at, id)),
versions AS (
  SELECT *, lead(t) OVER (PARTITION BY customer_id ORDER BY t, received_at, id) AS valid_to FROM steps WHERE starts)
SELECT l.aggregate_id, l.customer_id,
  CASE WHEN v.t IS NOT NULL THEN {md5_key(key_text('v.customer_id', 'v.birthdate', 'v.name'))} END AS customer_hash_key,
  v.t AS profile_valid_from, {_age(_vd('v.birthdate'), 'CAST(accepted_at AS DATE)')} AS age_in_year,
  accepted_at, fulfil_seconds, status
FROM lifecycle l LEFT JOIN versions v
  ON l.customer_id = v.customer_id AND v.t <= accepted_at AND (v.valid_to > accepted_at OR v.valid_to IS NULL)"""

# The state before is the lifecycle over the events landed before the cutoff.
_BEFORE = LIFECYCLE_CTE.replace("FROM event_log)", "FROM event_log WHERE received_at < TIMESTAMP '2024-12-01 00:00:00')")
ORDER_DELTA_EXTRACT_SQL = f"""WITH now AS (WITH {LIFECYCLE_CTE} SELECT * FROM lifecycle),
before AS (WITH {_BEFORE} SELECT * FROM lifecycle)
SELECT CASE WHEN aggregate_id IN (SELECT aggregate_id FROM before) THEN 'update' ELSE 'insert' END AS change, *
FROM (SELECT * FROM now EXCEPT SELECT * FROM before)"""

DAILY_ORDER_BACKLOG_SQL = f"""WITH {LIFECYCLE_CTE},
spans AS (
  SELECT CAST(accepted_at AS DATE) AS began, CAST(greatest(accepted_at, CASE WHEN fulfilled_at < cancelled_at
    OR cancelled_at IS NULL THEN fulfilled_at ELSE cancelled_at END) AS DATE) AS ended,
    fulfilled_at IS NULL AND cancelled_at IS NULL AS never
  FROM lifecycle WHERE accepted_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(began), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT day, count(*) FILTER (WHERE began = day) AS accepted, count(*) FILTER (WHERE ended = day AND NOT never) AS closed,
  count(*) FILTER (WHERE began <= day AND (never OR ended > day)) AS open_orders
FROM days CROSS JOIN spans GROUP BY day"""

# Summaries with and without each day's late events, computed from all events for each day.
LATE_EVENT_IMPACT_SQL = f"""WITH {FLAT_CTE},
o AS (
  SELECT aggregate_id, event_timestamp AS t, CAST(received_at AS DATE) AS day,
    coalesce(epoch_us(received_at) - epoch_us(event_timestamp) > 3600000000, false) AS late
  FROM flat WHERE type IN ('order_accepted', 'order_fulfilled')),
touched AS (SELECT aggregate_id, day, count(*) AS late_rows, min(t) AS oldest FROM o WHERE late GROUP BY ALL),
compared AS (
  SELECT x.aggregate_id, x.day, x.late_rows, x.oldest, count(*) FILTER (WHERE o.day < x.day OR NOT late) AS others,
    (min(t), max(t)) IS DISTINCT FROM (min(t) FILTER (WHERE o.day < x.day OR NOT late), max(t) FILTER (WHERE o.day < x.day OR NOT late)) AS moved
  FROM touched x JOIN o ON o.aggregate_id = x.aggregate_id AND o.day <= x.day GROUP BY ALL)
SELECT day AS landing_date, sum(late_rows) AS late_rows, count(*) FILTER (WHERE others > 0 AND moved) AS changed_orders,
  count(*) FILTER (WHERE others = 0) AS added_orders, min(oldest) FILTER (WHERE others = 0 OR moved) AS oldest_event_time
FROM compared GROUP BY day"""

FULFILMENT_PROBABILITY_SQL = f"""WITH {LIFECYCLE_CTE},
ends AS (
  SELECT *, CASE WHEN fulfilled_at < cancelled_at OR cancelled_at IS NULL THEN fulfilled_at ELSE cancelled_at END AS ended
  FROM lifecycle WHERE accepted_at < TIMESTAMP '2025-01-01'),
spans AS (
  SELECT (epoch_us(CASE WHEN ended < TIMESTAMP '2025-01-01' THEN ended ELSE TIMESTAMP '2025-01-01' END) - epoch_us(accepted_at)) // 3600000000 AS hour,
    CASE WHEN ended < TIMESTAMP '2025-01-01' THEN CASE WHEN ended = cancelled_at THEN 'c' ELSE 'f' END END AS outcome
  FROM ends WHERE ended IS NULL OR ended >= accepted_at),
counts AS (
  SELECT h.hour, count(*) AS at_risk, count(*) FILTER (WHERE s.hour = h.hour AND outcome = 'f') AS f,
    count(*) FILTER (WHERE s.hour = h.hour AND outcome = 'c') AS c
  FROM (SELECT DISTINCT hour FROM spans WHERE outcome IS NOT NULL) h JOIN spans s ON s.hour >= h.hour GROUP BY h.hour),
steps AS (SELECT *, product(1 - (f + c) / at_risk) OVER (ORDER BY hour) AS p FROM counts),
befores AS (SELECT *, coalesce(lag(p) OVER (ORDER BY hour), 1) AS b FROM steps)
SELECT hour, at_risk, f, c, p, sum(f / at_risk * b) OVER (ORDER BY hour), sum(c / at_risk * b) OVER (ORDER BY hour) FROM befores"""
