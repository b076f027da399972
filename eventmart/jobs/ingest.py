"""Jobs over raw JSON event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.jobs.common import event_log, table
from eventmart.operators import ingest as ops
from eventmart.operators.events import FLAT_COLUMNS, flat_events
from eventmart.operators.nested import explode_payload as _explode
from eventmart.plans.quarantine import ingest_lines, read_line_events, replay_quarantine
from eventmart.plans.upserts import build_event_store, merge_event_lines, read_event_store
from eventmart.session import run_dir
from eventmart.sources.json_lines import scan_json_lines
from eventmart.sources.sinks import append_parquet
from pyspark.sql import functions as F


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "event_lines")


def json_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw lines read as JSON with a schema inferred from all of them."""
    return scan_json_lines(_lines(spark, source_dir))


def explode_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    return _explode(_lines(spark, source_dir))


def json_batch_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the lines; valid events go to the raw zone, bad lines to quarantine."""
    root = run_dir(spark, "json_ingest")
    return ingest_lines(spark, _lines(spark, source_dir), f"{root}/raw", f"{root}/quarantine").select(*ops.INGEST_COLUMNS)


def quarantine_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the lines, then replay the quarantine: events recovered from it and lines still in it."""
    root = run_dir(spark, "json_ingest")
    raw, quarantine = f"{root}/raw", f"{root}/quarantine"
    ingest_lines(spark, _lines(spark, source_dir), raw, quarantine)
    replay_quarantine(spark, quarantine, raw)
    events = read_line_events(spark, raw).where(F.col("pos").isNotNull()).withColumn("status", F.lit("recovered"))
    kept = spark.read.parquet(quarantine).select("line_id", F.lit("quarantined").alias("status"))
    return events.unionByName(kept, allowMissingColumns=True).select("line_id", "pos", "status", *ops.INGEST_COLUMNS[1:-1])


def raw_zone_widening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the event log, then event lines with members that it has no columns for; the raw zone afterwards."""
    raw = f"{run_dir(spark, 'wide')}/raw"
    append_parquet(flat_events(event_log(spark, source_dir)), raw)
    lines = ops.with_further_members(ops.parse_event_lines(_lines(spark, source_dir)).where(F.col("status") == "ok"))
    append_parquet(lines.drop("line_id", "source_file", "line", "status"), raw)
    # Files of the first load lack the new columns, which read as NULL.
    found = spark.read.option("mergeSchema", "true").parquet(raw)
    return found.select(*FLAT_COLUMNS, *[name for name, _, _ in ops.FURTHER_MEMBERS])


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.schema_drift_report(_lines(spark, source_dir))


def event_store_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the parsed lines into the deduplicated event store; new ids only."""
    root = run_dir(spark, "event_store")
    store = f"{root}/events"
    build_event_store(spark, event_log(spark, source_dir), store)
    merge_event_lines(spark, _lines(spark, source_dir), store, f"{root}/quarantine")
    return read_event_store(spark, store)
