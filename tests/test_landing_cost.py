"""Landing and reports move wide rows no more often than they need to. All events are made up."""

from __future__ import annotations

from datetime import date, datetime

from eventmart.operators.events import duplicate_event_report, flat_events
from eventmart.operators.orders import completion_spans, completion_table
from eventmart.plans import batches
from eventmart.sources.sinks import folders_read
from eventmart.streaming.jobs import EVENT_SCHEMA


def events(spark):
    rows = [(f"e{i % 5}", f"ord_{i}", "order_accepted", "2024-01-01T00:00:00Z", ("1990-01-01", "c", "Ada"), datetime(2024, 1, 1 + i % 3)) for i in range(6)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_a_run_deals_rows_by_day_once(spark, tmp_path, monkeypatch):
    dealt, write = [], batches._write_version
    monkeypatch.setattr(batches, "_write_version", lambda rows, path, *rest: (dealt.append(path), write(rows, path, *rest)))
    batches.land_pending_batches(spark, events(spark), str(tmp_path), 3, "2025-01-01", "2025-01-01 00:00:00")
    assert len(dealt) == 1
    for table in batches.BATCH_TABLES:
        assert batches.read_landed(spark, str(tmp_path), table).count() == 6


def test_several_runs_read_the_log_once(spark, tmp_path, monkeypatch):
    log, root = str(tmp_path / "log"), str(tmp_path / "root")
    undated = spark.createDataFrame([("e9", "ord_9", "order_accepted", "2024-01-01T00:00:00Z", None, None)], EVENT_SCHEMA)
    events(spark).unionByName(undated).write.parquet(log)
    passes, append = [], batches.append_parquet
    monkeypatch.setattr(batches, "append_parquet", lambda df, *rest: (passes.extend(f for f in folders_read(df) if f.endswith("/log")), append(df, *rest)))
    runs = batches.land_pending_batches(spark, spark.read.parquet(log), root, 1, "2025-01-01", "2025-01-01 00:00:00")
    assert runs == [[None], *([date(2024, 1, d)] for d in (1, 2, 3))]
    assert len(passes) == 1
    # Each run has a version of its own. Events without a landing time belong to no day and stay hidden.
    assert batches.live_batches(spark, root).select("version").distinct().count() == 4
    for table in batches.BATCH_TABLES:
        assert batches.read_landed(spark, root, table).count() == 6
    assert batches.land_pending_batches(spark, spark.read.parquet(log), root, 1, "2025-01-01", "2025-01-01 00:00:00") == []


def test_only_repeated_ids_go_through_distinct_counts(spark):
    report = duplicate_event_report(events(spark))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Join LeftSemi")
    assert [(r.id, r.copies, r.deliveries, r.variants) for r in report.collect()] == [("e0", 2, 2, 2)]


def test_stored_order_summaries_are_shuffled_once(spark):
    rows = completion_table(completion_spans(flat_events(events(spark))))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert rows.count() == 6
