"""Input loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.events import dedup_events, flat_events
from eventmart.session import use_utc
from eventmart.sources.tables import read_table


def event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "event_log")


def flat_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return flat_events(event_log(spark, source_dir))


def deduped_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_events(flat_log(spark, source_dir))


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, name)
