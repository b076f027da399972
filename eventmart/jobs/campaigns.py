"""Email-campaign jobs over campaign_responses, campaign_dim and load_runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.jobs import REPORT_RUN_TS, REPORT_USER
from eventmart.jobs.common import event_log, flat_log, table
from eventmart.jobs.orders import ORDER_LIFECYCLE_SQL
from eventmart.jobs.sqlparts import kind as _kind
from eventmart.jobs.sqlparts import week_start as _week
from eventmart.operators import campaigns as ops
from eventmart.operators.approx import approx_distinct
from eventmart.operators.events import flat_events
from eventmart.operators.identity import identity_clusters
from eventmart.operators.orders import order_lifecycle
from eventmart.plans import tenant
from eventmart.session import run_dir


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "campaign_responses")


def campaign_sends(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.campaign_sends(_responses(spark, source_dir))


def campaign_response_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.campaign_response_summary(_responses(spark, source_dir))


def campaign_weekly_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.campaign_weekly_avg(_responses(spark, source_dir))


def campaign_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign report over all responses, written to its report store and read back."""
    root = f"{run_dir(spark, 'campaign-report')}/report"
    tenant.write_campaign_report(
        _responses(spark, source_dir),
        table(spark, source_dir, "campaign_dim"),
        table(spark, source_dir, "load_runs"),
        root,
        REPORT_RUN_TS,
        REPORT_USER,
    )
    return tenant.read_campaign_report(spark, root).select(*ops.REPORT_COLUMNS)


def run_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.run_metadata(table(spark, source_dir, "load_runs"))


def campaign_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.campaign_funnel(_responses(spark, source_dir))


def recipient_suppression_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.recipient_suppression_list(_responses(spark, source_dir))


def campaign_weekly_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.campaign_weekly_engagement(_responses(spark, source_dir))


def campaign_response_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.campaign_response_rollup(_responses(spark, source_dir))


def campaign_dim_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.campaign_dim_conflicts(table(spark, source_dir, "campaign_dim"), _responses(spark, source_dir))


def tenant_batch_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.tenant_batch_reconciliation(table(spark, source_dir, "load_runs"), _responses(spark, source_dir))


def campaign_open_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.campaign_open_latency(_responses(spark, source_dir))


def campaign_order_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.campaign_order_attribution(order_lifecycle(flat_log(spark, source_dir)), _responses(spark, source_dir))


def customer_campaign_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    responses = _responses(spark, source_dir)
    lifecycle = order_lifecycle(flat_log(spark, source_dir))
    attribution = ops.campaign_order_attribution(lifecycle, responses)
    return ops.customer_campaign_engagement(responses, lifecycle, attribution)


def approx_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct recipients per campaign and kind, exact for small groups."""
    rows = ops.with_kind(_responses(spark, source_dir)).where(F.col("kind").isNotNull())
    return approx_distinct(
        rows, ["campaign_id", "kind"], "recipient_id", "approx_recipients", extra=[F.count(F.lit(1)).alias("responses")]
    )


def tenant_slice_overwrite(
    spark: SparkSession,
    source_dir: str,
    client: str | None = None,
    brand: str | None = None,
    delta_folder: str | None = None,
) -> DataFrame:
    """Build the report store for every load run's slice, then rebuild one slice.

    Without explicit keys the slice rebuilt is the latest load run's. The
    whole store is returned with its slice keys.
    """
    responses = _responses(spark, source_dir)
    dim = table(spark, source_dir, "campaign_dim")
    runs = table(spark, source_dir, "load_runs")
    if client is None or brand is None or delta_folder is None:
        last = runs.orderBy(F.desc("batch_id")).select("client", "brand", "delta_folder").first()
        client, brand, delta_folder = last.client, last.brand, last.delta_folder
    root = f"{run_dir(spark, 'campaign_report')}/email_campaign_historical"
    tenant.build_store(spark, responses, dim, runs, root, REPORT_RUN_TS, REPORT_USER)
    tenant.rebuild_slice(spark, responses, dim, runs, root, client, brand, delta_folder, REPORT_RUN_TS, REPORT_USER)
    return tenant.read_store(spark, root).select(
        *tenant.SLICE_KEYS,
        "campaign_id",
        "campaign_name",
        "number_of_campaigns_transferred",
        "total_number_of_unsubscribe",
        "etl_batch_id",
        "adls_lg_path",
    )


def campaign_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mailing list for the next campaign of each client and brand."""
    log = event_log(spark, source_dir)
    return ops.campaign_audience(_responses(spark, source_dir), identity_clusters(log), order_lifecycle(flat_events(log)))


def campaign_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report measures of each campaign in every slice of the store, to follow it across weekly loads."""
    root = f"{run_dir(spark, 'campaign_report')}/email_campaign_historical"
    tables = [table(spark, source_dir, t) for t in ("campaign_responses", "campaign_dim", "load_runs")]
    tenant.build_store(spark, *tables, root, REPORT_RUN_TS, REPORT_USER)
    # A renamed campaign repeats its row under each name.
    return tenant.read_store(spark, root).select(
        *tenant.SLICE_KEYS,
        "campaign_id",
        "number_of_campaigns_transferred",
        "total_number_of_open_per_week",
        "total_number_of_click_per_week",
        "total_number_of_unsubscribe",
        "etl_batch_id",
    ).distinct()


# --- reference SQL -----------------------------------------------------------

_R = f"(SELECT *, {_kind()} AS kind, CAST(response_ts AS DATE) AS day FROM campaign_responses)"

CAMPAIGN_SENDS_SQL = f"""SELECT campaign_id, count(DISTINCT response_id) AS number_of_campaigns_transferred,
  min(day) AS date_first_campaign_sent_with_campaign_name, max(day) AS date_last_campaign_sent_with_campaign_name
FROM {_R} WHERE kind = 'sent' GROUP BY campaign_id"""

CAMPAIGN_RESPONSE_SUMMARY_SQL = f"""SELECT campaign_id,
  min(day) FILTER (WHERE kind = 'open') AS first_date_of_open, max(day) FILTER (WHERE kind = 'open') AS last_date_of_open,
  min(day) FILTER (WHERE kind = 'click') AS first_date_of_click, max(day) FILTER (WHERE kind = 'click') AS last_date_of_click,
  min(day) FILTER (WHERE kind = 'unsubscribe') AS first_date_of_unsubscribe,
  max(day) FILTER (WHERE kind = 'unsubscribe') AS last_date_of_unsubscribe,
  count(DISTINCT response_id) FILTER (WHERE kind = 'unsubscribe') AS total_number_of_unsubscribe
FROM {_R} WHERE kind IN ('open', 'click', 'unsubscribe') GROUP BY campaign_id"""

CAMPAIGN_WEEKLY_AVG_SQL = f"""SELECT campaign_id, kind, count(DISTINCT response_id) / count(DISTINCT {_week('day')}) AS avg_per_week
FROM {_R} WHERE kind IN ('open', 'click') AND response_ts IS NOT NULL GROUP BY campaign_id, kind"""

_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?\\d+') THEN try_cast(trim({c}) AS INTEGER) END"

RUN_METADATA_SQL = f"""SELECT batch_id, client, brand, brand_id, delta_folder, lower(load_type) AS load_type,
  {_INT.format(c='raw_copy_time')} AS raw_copy_time, {_INT.format(c='spark_processing_time')} AS spark_processing_time,
  {_INT.format(c='sql_copy_time')} AS sql_copy_time,
  CAST({_INT.format(c='raw_copy_time')} AS BIGINT) + {_INT.format(c='spark_processing_time')}
    + {_INT.format(c='sql_copy_time')} AS total_time,
  started_at
FROM load_runs"""

CAMPAIGN_STATS_SQL = f"""WITH s AS ({CAMPAIGN_SENDS_SQL}),
a AS ({CAMPAIGN_RESPONSE_SUMMARY_SQL}),
w AS ({CAMPAIGN_WEEKLY_AVG_SQL}),
run AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client, brand ORDER BY batch_id DESC) AS rn FROM ({RUN_METADATA_SQL}))
  WHERE rn = 1),
lr AS (SELECT batch_id, lg_path, sql_table_name FROM load_runs)
SELECT run.brand_id, run.load_type, run.raw_copy_time, run.spark_processing_time, run.sql_copy_time,
  lr.lg_path AS adls_lg_path, lr.sql_table_name,
  s.number_of_campaigns_transferred, s.date_first_campaign_sent_with_campaign_name,
  s.date_last_campaign_sent_with_campaign_name, d.campaign_name, s.campaign_id,
  coalesce(wo.avg_per_week, 0) AS total_number_of_open_per_week, a.first_date_of_open, a.last_date_of_open,
  coalesce(wc.avg_per_week, 0) AS total_number_of_click_per_week, a.first_date_of_click, a.last_date_of_click,
  coalesce(a.total_number_of_unsubscribe, 0) AS total_number_of_unsubscribe,
  a.first_date_of_unsubscribe, a.last_date_of_unsubscribe,
  TIMESTAMP '2025-01-01 00:00:00' AS etl_created_date, TIMESTAMP '2025-01-01 00:00:00' AS etl_updated_date,
  'etl' AS etl_created_by, 'etl' AS etl_updated_by, run.batch_id AS etl_batch_id, 'Email Campaign' AS etl_source
FROM s JOIN campaign_dim d ON s.campaign_id = d.campaign_id
LEFT JOIN a ON a.campaign_id = s.campaign_id
LEFT JOIN w wo ON wo.campaign_id = s.campaign_id AND wo.kind = 'open'
LEFT JOIN w wc ON wc.campaign_id = s.campaign_id AND wc.kind = 'click'
LEFT JOIN run ON run.client = d.client AND run.brand = d.brand
LEFT JOIN lr ON lr.batch_id = run.batch_id"""

CAMPAIGN_FUNNEL_SQL = f"""WITH r AS (
  SELECT campaign_id, recipient_id, bool_or(kind = 'sent') AS sent, bool_or(kind = 'open') AS opened,
    bool_or(kind = 'click') AS clicked, bool_or(kind = 'unsubscribe') AS unsub
  FROM {_R} GROUP BY campaign_id, recipient_id)
SELECT campaign_id, count(*) AS recipients_sent, count(*) FILTER (WHERE opened) AS opened,
  count(*) FILTER (WHERE clicked) AS clicked, count(*) FILTER (WHERE unsub) AS unsubscribed,
  count(*) FILTER (WHERE opened) / count(*) AS open_rate, count(*) FILTER (WHERE clicked) / count(*) AS click_rate
FROM r WHERE sent GROUP BY campaign_id"""

RECIPIENT_SUPPRESSION_LIST_SQL = f"""SELECT client, brand, recipient_id, min(response_ts) AS first_unsubscribed_at,
  count(DISTINCT campaign_id) AS campaigns, max(customer_id) AS customer_id
FROM {_R} WHERE kind IN ('unsubscribe', 'unsubscribed') GROUP BY client, brand, recipient_id"""

CAMPAIGN_WEEKLY_ENGAGEMENT_SQL = f"""SELECT campaign_id, {_week('day')} AS week_start,
  count(DISTINCT response_id) FILTER (WHERE kind = 'sent') AS sent,
  count(DISTINCT response_id) FILTER (WHERE kind = 'open') AS opens,
  count(DISTINCT response_id) FILTER (WHERE kind = 'click') AS clicks,
  count(DISTINCT response_id) FILTER (WHERE kind = 'unsubscribe') AS unsubscribes
FROM {_R} WHERE kind IN ('sent', 'open', 'click', 'unsubscribe') AND response_ts IS NOT NULL GROUP BY 1, 2"""

CAMPAIGN_RESPONSE_ROLLUP_SQL = f"""SELECT CASE grouping(client, brand, kind) WHEN 0 THEN 'client_brand_kind' WHEN 3 THEN 'client'
    WHEN 6 THEN 'kind' ELSE 'total' END AS level,
  client, brand, kind, count(DISTINCT response_id) AS responses, count(DISTINCT recipient_id) AS recipients
FROM {_R} GROUP BY GROUPING SETS ((client, brand, kind), (client), (kind), ())"""

CAMPAIGN_DIM_CONFLICTS_SQL = """WITH d AS (SELECT campaign_id, count(*) AS dim_rows FROM campaign_dim GROUP BY campaign_id),
r AS (SELECT campaign_id, count(*) AS responses FROM campaign_responses GROUP BY campaign_id)
SELECT d.campaign_id, 'duplicate' AS issue, d.dim_rows, coalesce(r.responses, 0) AS responses
FROM d LEFT JOIN r USING (campaign_id) WHERE d.dim_rows > 1
UNION ALL
SELECT r.campaign_id, 'missing', 0, r.responses FROM r WHERE r.campaign_id NOT IN (SELECT campaign_id FROM d)"""

TENANT_BATCH_RECONCILIATION_SQL = """WITH a AS (SELECT client, brand, delta_folder, count(*) AS runs FROM load_runs GROUP BY ALL),
b AS (SELECT client, brand, delta_folder, count(*) AS responses FROM campaign_responses GROUP BY ALL),
j AS (SELECT coalesce(a.client, b.client) AS client, coalesce(a.brand, b.brand) AS brand,
        coalesce(a.delta_folder, b.delta_folder) AS delta_folder, coalesce(runs, 0) AS runs,
        coalesce(responses, 0) AS responses
      FROM a FULL OUTER JOIN b ON a.client = b.client AND a.brand = b.brand AND a.delta_folder = b.delta_folder)
SELECT *, CASE WHEN runs = 0 THEN 'no_run' WHEN responses = 0 THEN 'no_data' WHEN runs > 1 THEN 'rerun' ELSE 'ok' END AS status
FROM j"""

CAMPAIGN_OPEN_LATENCY_SQL = f"""WITH f AS (
  SELECT campaign_id, recipient_id, min(response_ts) FILTER (WHERE kind = 'sent') AS s,
    min(response_ts) FILTER (WHERE kind = 'open') AS o
  FROM {_R} WHERE response_ts IS NOT NULL GROUP BY campaign_id, recipient_id),
l AS (SELECT campaign_id, CAST(floor((epoch_us(o) - epoch_us(s)) / 1000000.0) AS BIGINT) AS latency
      FROM f WHERE s IS NOT NULL AND o IS NOT NULL),
k AS (SELECT campaign_id, latency, row_number() OVER (PARTITION BY campaign_id ORDER BY latency) AS pos,
        count(*) OVER (PARTITION BY campaign_id) AS n FROM l WHERE latency >= 0)
SELECT campaign_id, any_value(n) AS recipients, min(latency) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_seconds,
  max(latency) AS max_seconds FROM k GROUP BY campaign_id"""

APPROX_CAMPAIGN_REACH_EXACT_SQL = f"""SELECT campaign_id, kind, CAST(count(DISTINCT recipient_id) AS DOUBLE) AS approx_recipients,
  count(*) AS responses FROM {_R} WHERE kind IS NOT NULL GROUP BY campaign_id, kind"""

# Lifecycle rows of the orders, as a CTE body for the attribution statements.
_LIFECYCLE = ORDER_LIFECYCLE_SQL.replace("SELECT * FROM lifecycle", "SELECT * FROM lifecycle WHERE accepted_at IS NOT NULL AND customer_id IS NOT NULL")

CAMPAIGN_ORDER_ATTRIBUTION_SQL = f"""WITH o AS ({_LIFECYCLE}),
c AS (SELECT customer_id, campaign_id, response_id, response_ts FROM {_R}
      WHERE kind = 'click' AND customer_id IS NOT NULL AND response_ts IS NOT NULL),
m AS (
  SELECT o.aggregate_id, o.customer_id, c.campaign_id, c.response_ts AS click_ts, o.accepted_at,
    row_number() OVER (PARTITION BY o.aggregate_id ORDER BY c.response_ts DESC, c.campaign_id DESC, c.response_id DESC) AS rn
  FROM o JOIN c ON o.customer_id = c.customer_id
   AND c.response_ts <= o.accepted_at AND epoch_us(o.accepted_at) - epoch_us(c.response_ts) <= 604800000000)
SELECT aggregate_id, customer_id, campaign_id, click_ts, accepted_at FROM m WHERE rn = 1"""

CUSTOMER_CAMPAIGN_ENGAGEMENT_SQL = f"""WITH a AS ({CAMPAIGN_ORDER_ATTRIBUTION_SQL}),
l AS ({ORDER_LIFECYCLE_SQL}),
e AS (SELECT customer_id, count(DISTINCT response_id) FILTER (WHERE kind = 'open') AS opens,
        count(DISTINCT response_id) FILTER (WHERE kind = 'click') AS clicks, count(DISTINCT campaign_id) AS campaigns
      FROM {_R} WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT e.customer_id, opens, clicks, campaigns,
  coalesce((SELECT count(*) FROM l WHERE l.customer_id = e.customer_id), 0) AS orders,
  coalesce((SELECT count(*) FROM a WHERE a.customer_id = e.customer_id), 0) AS attributed_orders
FROM e"""

# The report of each slice, computed from all responses up to its folder.
_SLICES_CTE = f"""slices AS (
  SELECT client, brand, delta_folder, max(batch_id) AS etl_batch_id, arg_max(lg_path, batch_id) AS adls_lg_path
  FROM load_runs GROUP BY ALL),
report AS (
  SELECT s.client, s.brand, s.delta_folder, r.campaign_id, etl_batch_id, adls_lg_path,
    count(DISTINCT response_id) FILTER (WHERE kind = 'sent') AS sends,
    count(DISTINCT response_id) FILTER (WHERE kind = 'open' AND day IS NOT NULL) AS opens,
    count(DISTINCT {_week('day')}) FILTER (WHERE kind = 'open') AS open_weeks,
    count(DISTINCT response_id) FILTER (WHERE kind = 'click' AND day IS NOT NULL) AS clicks,
    count(DISTINCT {_week('day')}) FILTER (WHERE kind = 'click') AS click_weeks,
    count(DISTINCT response_id) FILTER (WHERE kind = 'unsubscribe') AS unsubscribes
  FROM slices s JOIN {_R} r ON r.client = s.client AND r.brand = s.brand AND r.delta_folder <= s.delta_folder
  GROUP BY ALL HAVING sends > 0)"""

TENANT_SLICE_OVERWRITE_SQL = f"""WITH {_SLICES_CTE}
SELECT r.client, r.brand, r.delta_folder, r.campaign_id, d.campaign_name, sends, unsubscribes, etl_batch_id, adls_lg_path
FROM report r JOIN campaign_dim d USING (client, brand, campaign_id)"""

CAMPAIGN_REPORT_HISTORY_SQL = f"""WITH {_SLICES_CTE}
SELECT client, brand, delta_folder, campaign_id, sends, coalesce(opens / nullif(open_weeks, 0), 0) AS opens_per_week,
  coalesce(clicks / nullif(click_weeks, 0), 0) AS clicks_per_week, unsubscribes, etl_batch_id
FROM report r SEMI JOIN campaign_dim d USING (client, brand, campaign_id)"""
