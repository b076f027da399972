"""Streams over many small files, and their tables after late and repeated events. All events are made up."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventmart.plans.upserts import merge_into
from eventmart.streaming import jobs

JOBS = {
    "landing": (jobs.stream_raw_landing, lambda spark, t: spark.read.parquet(t)),
    "dedup": (jobs.stream_event_dedup, jobs.read_dedup_table),
    "orders": (jobs.stream_order_completion, jobs.read_order_completion),
    "counts": (jobs.stream_event_type_counts, jobs.read_event_type_counts),
}


def arrive(spark, folder, hours):
    """One small file for each hour: a new order, and a copy of the order of hour 5."""
    for h in hours:
        rows = [(f"e{i}", f"ord_{i}", "order_accepted", f"2024-01-01T{i:02d}:00:00Z", ("1990-01-01", "c", "Ada"), datetime(2024, 1, 2, h)) for i in {h, 5}]
        spark.createDataFrame(rows, jobs.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("name", JOBS)
def test_small_files_share_a_micro_batch(spark, tmp_path, name):
    run, read = JOBS[name]
    source, table, checkpoint = (str(tmp_path / x) for x in ("source", "table", "checkpoint"))
    for hours in ((7, 6, 5), (4, 3)):
        arrive(spark, source, hours)
        run(spark, source, table, checkpoint)
    batches = [f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()]
    assert len(batches) == 2
    got = read(spark, table)
    if name == "landing":
        assert got.count() == 9
    elif name == "dedup":
        assert {(r.id, r.received_at.hour) for r in got.collect()} == {("e3", 3), ("e4", 4), ("e5", 3), ("e6", 6), ("e7", 7)} and got.count() == 5
    elif name == "orders":
        assert sorted(r.aggregate_id for r in got.collect()) == [f"ord_{i}" for i in (3, 4, 5, 6, 7)]
    else:
        assert {r.window_start.hour: r.events for r in got.collect()} == {3: 1, 4: 1, 5: 5, 6: 1, 7: 1}


def test_a_new_table_has_few_files_without_adaptive_execution(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merge_into(spark, table, spark.range(1000).select(F.col("id").alias("k")), "k", lambda df: df.distinct(), 4)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == 4
    assert spark.read.parquet(table).count() == 1000


def test_a_micro_batch_is_combined_once(spark, tmp_path):
    calls = []

    def combine(rows):
        calls.append(rows.columns)
        return rows.distinct()

    write = jobs._merge_sink(str(tmp_path / "t"), "k", combine, 4)
    for ids in (range(3), range(2, 5)):
        write(spark.createDataFrame([(i,) for i in [*ids, *ids]], "k long"), 0)
    assert len(calls) == 2
    assert sorted(r.k for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [0, 1, 2, 3, 4]
