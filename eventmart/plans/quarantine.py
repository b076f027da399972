"""Event lines that failed to parse, and their way back into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.ingest import parse_event_lines, quarantined_lines, recovered_events
from eventmart.plans.corrections import rewrite_table
from eventmart.session import materialize, path_exists
from eventmart.sources.sinks import append_parquet

#: Events from lines; ``pos`` is set for those recovered from a list of customers.
RAW_SCHEMA = "line_id long, pos int, id string, aggregate_id string, type string, event_timestamp timestamp, birthdate string, customer_id string, name string"


def read_line_events(spark: SparkSession, raw: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(raw)


def quarantine(spark: SparkSession, parsed: DataFrame, table: str) -> None:
    """Add the bad lines among ``parsed`` to the quarantine table, those it holds already left out."""
    bad = quarantined_lines(parsed)
    if path_exists(spark, table):
        bad = materialize(bad.join(spark.read.parquet(table).select("source_file", "line_id"), ["source_file", "line_id"], "left_anti"), "quarantined")
    append_parquet(bad.select("line_id", "source_file", "line"), table)


def ingest_lines(spark: SparkSession, lines: DataFrame, raw: str, table: str) -> DataFrame:
    """Land valid lines in the raw zone and quarantine the others; returns all lines as parsed."""
    parsed = materialize(parse_event_lines(lines), "parsed-lines")
    append_parquet(parsed.where("status = 'ok'").drop("status", "source_file", "line"), raw)
    quarantine(spark, parsed, table)
    return parsed


def replay_quarantine(spark: SparkSession, table: str, raw: str) -> None:
    """Move the lines that can be recovered from the quarantine table to the raw zone.

    Events are added before their lines go. A run that stops in between leaves the
    lines in quarantine; the next one finds their events landed and only removes them.
    """
    landed = read_line_events(spark, raw).where("pos IS NOT NULL").select("line_id", "pos")
    events = recovered_events(spark.read.parquet(table))
    append_parquet(materialize(events.join(landed, ["line_id", "pos"], "left_anti"), "recovered"), raw)
    recovered = events.select("line_id").distinct()
    rewrite_table(spark, table, lambda held: held.join(recovered, "line_id", "left_anti").select(*held.columns))
