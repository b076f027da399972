"""Every job that has a reference SQL statement returns the same rows as it.

Runs over sf0.01 and over the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from eventmart.jobs import campaigns, customers, events, orders, warehouse
from tests.compare import assert_same_rows, duck

CASES = [
    (orders.order_specific_time, orders.ORDER_SPECIFIC_TIME_SQL, True),
    (orders.time_to_fulfil, orders.TIME_TO_FULFIL_SQL, True),
    (orders.summaries_as_of_cutoff, orders.SUMMARIES_AS_OF_CUTOFF_SQL, True),
    (orders.cancellations_by_age, orders.CANCELLATIONS_BY_AGE_SQL, False),
    (orders.cancellations_by_age_at_event, orders.CANCELLATIONS_BY_AGE_AT_EVENT_SQL, False),
    (orders.order_lifecycle, orders.ORDER_LIFECYCLE_SQL, False),
    (orders.order_current_status, orders.ORDER_CURRENT_STATUS_SQL, False),
    (orders.open_orders_aging, orders.OPEN_ORDERS_AGING_SQL, False),
    (orders.order_sequence_anomalies, orders.ORDER_SEQUENCE_ANOMALIES_SQL, False),
    (orders.order_event_gaps, orders.ORDER_EVENT_GAPS_SQL, False),
    (orders.customer_order_summary, orders.CUSTOMER_ORDER_SUMMARY_SQL, False),
    (orders.daily_order_activity, orders.DAILY_ORDER_ACTIVITY_SQL, False),
    (orders.monthly_order_outcomes, orders.MONTHLY_ORDER_OUTCOMES_SQL, False),
    (orders.cancellation_rate_by_age, orders.CANCELLATION_RATE_BY_AGE_SQL, False),
    (customers.customer_demographic, customers.CUSTOMER_DEMOGRAPHIC_SQL, False),
    (customers.aggregate_id_fact, customers.AGGREGATE_ID_FACT_SQL, False),
    (customers.id_fact, customers.ID_FACT_SQL, False),
    (customers.customer_surrogate_key, customers.CUSTOMER_SURROGATE_KEY_SQL, False),
    (customers.customer_latest_profile, customers.CUSTOMER_LATEST_PROFILE_SQL, False),
    (customers.customer_dim_upsert, customers.CUSTOMER_DIM_UPSERT_SQL, False),
    (customers.customer_age_distribution, customers.CUSTOMER_AGE_DISTRIBUTION_SQL, False),
    (customers.customer_profile_history, customers.CUSTOMER_PROFILE_HISTORY_SQL, False),
    (customers.orphan_order_customers, customers.ORPHAN_ORDER_CUSTOMERS_SQL, False),
    (customers.birthdate_quality_report, customers.BIRTHDATE_QUALITY_REPORT_SQL, False),
    (customers.customer_event_sequence, customers.CUSTOMER_EVENT_SEQUENCE_SQL, False),
    (customers.customer_sessions, customers.CUSTOMER_SESSIONS_SQL, False),
    (customers.customer_activity_by_month, customers.CUSTOMER_ACTIVITY_BY_MONTH_SQL, False),
    (customers.heavy_customers, customers.HEAVY_CUSTOMERS_SQL, False),
    (events.flatten_struct, events.FLATTEN_STRUCT_SQL, False),
    (events.event_envelope, events.EVENT_ENVELOPE_SQL, False),
    (events.raw_landing, events.RAW_LANDING_SQL, False),
    (events.raw_landing_by_date, events.RAW_LANDING_BY_DATE_SQL, False),
    (events.event_dedup, events.EVENT_DEDUP_SQL, False),
    (events.duplicate_event_report, events.DUPLICATE_EVENT_REPORT_SQL, False),
    (events.unknown_event_types, events.UNKNOWN_EVENT_TYPES_SQL, False),
    (events.event_validation, events.EVENT_VALIDATION_SQL, False),
    (events.late_events, events.LATE_EVENTS_SQL, False),
    (events.hourly_landing_volume, events.HOURLY_LANDING_VOLUME_SQL, False),
    (events.entity_event_span, events.ENTITY_EVENT_SPAN_SQL, False),
    (events.data_quality_profile, events.DATA_QUALITY_PROFILE_SQL, False),
    (campaigns.campaign_sends, campaigns.CAMPAIGN_SENDS_SQL, False),
    (campaigns.campaign_response_summary, campaigns.CAMPAIGN_RESPONSE_SUMMARY_SQL, False),
    (campaigns.campaign_weekly_avg, campaigns.CAMPAIGN_WEEKLY_AVG_SQL, False),
    (campaigns.run_metadata, campaigns.RUN_METADATA_SQL, False),
    (campaigns.campaign_stats, campaigns.CAMPAIGN_STATS_SQL, False),
    (campaigns.campaign_funnel, campaigns.CAMPAIGN_FUNNEL_SQL, False),
    (campaigns.recipient_suppression_list, campaigns.RECIPIENT_SUPPRESSION_LIST_SQL, False),
    (campaigns.campaign_weekly_engagement, campaigns.CAMPAIGN_WEEKLY_ENGAGEMENT_SQL, False),
    (campaigns.campaign_response_rollup, campaigns.CAMPAIGN_RESPONSE_ROLLUP_SQL, False),
    (campaigns.campaign_dim_conflicts, campaigns.CAMPAIGN_DIM_CONFLICTS_SQL, False),
    (campaigns.tenant_batch_reconciliation, campaigns.TENANT_BATCH_RECONCILIATION_SQL, False),
    (campaigns.campaign_open_latency, campaigns.CAMPAIGN_OPEN_LATENCY_SQL, False),
    (campaigns.campaign_order_attribution, campaigns.CAMPAIGN_ORDER_ATTRIBUTION_SQL, False),
    (campaigns.customer_campaign_engagement, campaigns.CUSTOMER_CAMPAIGN_ENGAGEMENT_SQL, False),
    (warehouse.order_lifecycle_upsert, orders.ORDER_LIFECYCLE_SQL, False),
    (campaigns.tenant_slice_overwrite, campaigns.TENANT_SLICE_OVERWRITE_SQL, False),
    (campaigns.campaign_report_history, campaigns.CAMPAIGN_REPORT_HISTORY_SQL, False),
    (orders.order_fact, orders.ORDER_FACT_SQL, False),
    (orders.order_delta_extract, orders.ORDER_DELTA_EXTRACT_SQL, False),
    (orders.daily_order_backlog, orders.DAILY_ORDER_BACKLOG_SQL, False),
    (orders.late_event_impact, orders.LATE_EVENT_IMPACT_SQL, False),
    (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL, False),
    (warehouse.customer_erasure, warehouse.CUSTOMER_ERASURE_SQL, False),
    (warehouse.warehouse_incremental_refresh, warehouse.WAREHOUSE_INCREMENTAL_REFRESH_SQL, False),
    (orders.fulfilment_probability, orders.FULFILMENT_PROBABILITY_SQL, False),
    (warehouse.warehouse_sql, warehouse.WAREHOUSE_SQL_SQL, False),
    (warehouse.warehouse_refresh, warehouse.WAREHOUSE_REFRESH_SQL, False),
    (warehouse.batch_landing, warehouse.BATCH_LANDING_SQL, False),
    (warehouse.landing_restart, warehouse.LANDING_RESTART_SQL, False),
    (warehouse.raw_zone_compaction, warehouse.RAW_ZONE_COMPACTION_SQL, False),
    (warehouse.idempotent_fact_reload, customers.ID_FACT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, ordered, scale):
    from tests.conftest import data_dir

    source = f"{data_dir()}/{scale}"
    got = job(spark, source).collect()
    expected = duck(source).execute(sql).fetchall()
    assert_same_rows(got, expected, ordered=ordered)
