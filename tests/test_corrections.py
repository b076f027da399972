"""Changes to a warehouse that already holds rows, stops in the middle included. All events are made up."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventmart.jobs import ingest
from eventmart.operators.customers import merge_candidates
from eventmart.operators.events import flat_events
from eventmart.operators.identity import identity_clusters, identity_links
from eventmart.plans import corrections
from eventmart.plans.quarantine import ingest_lines, read_line_events, replay_quarantine
from eventmart.plans.upserts import build_event_store, merge_event_lines, merge_into, read_event_store
from eventmart.plans.warehouse import TABLE_FOLDERS, event_tables, refresh, table_path
from eventmart.sources.sinks import overwrite_parquet
from tests import reference_python as ref
from tests.compare import duck
from tests.conftest import data_dir
from tests.test_repairs import EVENT

CLOCK = ("2025-01-01", "2025-01-01 00:00:00")


def event(i, subject, kind, customer, name="Ada", born="1990-01-01"):
    return (f"e{i}", subject, kind, "2024-01-01T00:00:00Z", (born, customer, name), None)


EVENTS = [
    event(1, "cus_1", "customer_registered", "cus_1"),
    event(2, "CUS_1 ", "customer_updated", " Cus_1"),
    event(3, "ord_1", "order_accepted", "cus_1"),
    event(3, "ord_1", "order_accepted", "cus_1"),
    event(4, "ord_1", "order_cancelled", None),
    event(5, "ord_2", "order_accepted", None),
    event(6, "cus_2", "customer_registered", "cus_2", "ada"),
    event(7, "ord_3", "order_cancelled", "cus_2"),
    event(8, "cus_3", "customer_registered", "cus_3", "Bo"),
]


def built(spark, root):
    refresh(spark, spark.createDataFrame(EVENTS, EVENT), root, None, *CLOCK)
    return held(spark, root)


def held(spark, root):
    return {t: Counter(map(tuple, spark.read.parquet(table_path(root, t)).collect())) for t in TABLE_FOLDERS}


def test_erasure_reaches_every_table(spark, tmp_path):
    root = str(tmp_path)
    before = built(spark, root)
    corrections.erase_customers(spark, root, ["CUS_1"], *CLOCK)
    after = held(spark, root)
    assert sorted((r[0], r[1], r[6]) for r in after["raw_nested_df"].elements()) == [
        ("e3", "ord_1", None), ("e3", "ord_1", None), ("e4", "ord_1", None), ("e5", "ord_2", None), ("e6", "cus_2", "cus_2"), ("e7", "ord_3", "cus_2"), ("e8", "cus_3", "cus_3")
    ]
    assert not any("cus_1" in str(rows).lower() for rows in after.values())
    # Nothing on disk still names the customer.
    assert not any(b"us_1" in f.read_bytes() for f in tmp_path.rglob("*.parquet"))
    raw = spark.read.parquet(table_path(root, "raw_nested_df"))
    for table, rows in event_tables(raw, *CLOCK, "etl").items():
        assert after[table] == Counter(map(tuple, rows.collect()))
    corrections.erase_customers(spark, root, ["cus_1"], *CLOCK)
    assert held(spark, root) == after


def test_a_stopped_rewrite_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)

    def stop(df, target, *args):
        if target == path:
            spark.range(0).write.mode("overwrite").parquet(path)
            raise InterruptedError
        overwrite_parquet(df, target, *args)

    monkeypatch.setattr(corrections, "overwrite_parquet", stop)
    with pytest.raises(InterruptedError):
        corrections.rewrite_table(spark, path, lambda df: df.where("id != 3"))
    monkeypatch.undo()
    assert spark.read.parquet(path).count() == 0
    corrections.rewrite_table(spark, path, lambda df: df.where("id != 4"))
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2, 5, 6, 7, 8, 9]


def test_merged_accounts_have_one_id(spark, tmp_path):
    root = str(tmp_path)
    built(spark, root)
    clusters = identity_clusters(spark.createDataFrame(EVENTS, EVENT)).where("cluster_size > 1")
    corrections.merge_accounts(spark, root, clusters, *CLOCK)
    after = held(spark, root)
    assert Counter((r[1], r[6]) for r in after["raw_nested_df"].elements()) == Counter(
        {("cus_1", "cus_1"): 3, ("ord_1", "cus_1"): 2, ("ord_1", None): 1, ("ord_2", None): 1, ("ord_3", "cus_1"): 1, ("cus_3", "cus_3"): 1}
    )
    corrections.merge_accounts(spark, root, clusters, *CLOCK)
    assert held(spark, root) == after


def test_merge_candidates_list_ids_and_names(spark):
    clusters = spark.createDataFrame([("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 2), ("e", "d", 2)], "customer_id string, cluster_id string, cluster_size long")
    profiles = spark.createDataFrame([("a", "Ada"), (" A", "ADA"), ("B", None), ("c", "Bo")], "customer_id string, name string")
    got = {tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r)) for r in merge_candidates(clusters, profiles).collect()}
    assert got == {("a", 2, ("a", "b"), 3, ("ADA", "Ada")), ("d", 2, ("d", "e"), 0, ())}


def test_merges_keep_rows_without_success_files(spark, tmp_path):
    option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark._jsc.hadoopConfiguration()
    conf.set(option, "false")
    try:
        table = str(tmp_path / "t")
        largest = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
        for rows in ([("a", 1), ("b", 2)], [("c", 3)], [("a", 4)]):
            merge_into(spark, table, spark.createDataFrame(rows, "k string, v long"), "k", largest)
        assert sorted((r.k, r.v) for r in spark.read.parquet(table).collect()) == [("a", 4), ("b", 2), ("c", 3)]
        broken = str(tmp_path / "broken")
        spark.range(3).write.parquet(broken)
        with pytest.raises(RuntimeError, match="did not finish"):
            merge_into(spark, broken, spark.createDataFrame([("a", 1)], "k string, v long"), "k", largest)
        assert spark.read.parquet(broken).count() == 3
    finally:
        conf.unset(option)


def test_merging_lines_again_changes_nothing(spark, odd, tmp_path):
    store, bad = str(tmp_path / "store"), str(tmp_path / "bad")
    build_event_store(spark, spark.createDataFrame(EVENTS, EVENT), store)
    lines = spark.read.parquet(f"{odd}/event_lines.parquet")
    counts = []
    for _ in range(2):
        merge_event_lines(spark, lines, store, bad)
        counts.append((read_event_store(spark, store).count(), spark.read.parquet(bad).count()))
    assert counts[0] == counts[1] and counts[0][1] > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_recovers_customer_arrays(spark, scale):
    expected = Counter()
    for line_id, line in duck(f"{data_dir()}/{scale}").execute("SELECT line_id, line FROM event_lines").fetchall():
        if ref.ingest_rows([(line_id, line)])[0][-1] == "ok":
            continue
        found = ref.strict_object(line) or {}
        data, names = found.get("data"), [found.get(c) for c in ("id", "aggregate_id", "type")]
        if isinstance(data, list) and data and all(isinstance(x, list) for x in data) and all(isinstance(n, str) for n in names):
            for pos, inner in enumerate(data):
                texts = [x if isinstance(x, str) else None for x in [*inner, None, None, None][:3]]
                expected[(line_id, pos, "recovered", *names, ref.event_time(found.get("timestamp")), *texts)] += 1
        else:
            expected[(line_id, None, "quarantined", *[None] * 7)] += 1
    got = ingest.quarantine_replay(spark, f"{data_dir()}/{scale}").collect()
    assert Counter(map(tuple, got)) == expected and {r.status for r in got} == {"recovered", "quarantined"}


def test_a_stopped_replay_neither_loses_nor_doubles(spark, tmp_path, monkeypatch):
    from eventmart.plans import quarantine

    raw, bad = str(tmp_path / "raw"), str(tmp_path / "bad")
    texts = [json.dumps({"id": "e", "aggregate_id": "a", "type": "t", "data": d}) for d in ({}, [["x", "c", "n"], []], [], [3])]
    ingest_lines(spark, spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id long, source_file string, line string"), raw, bad)

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(quarantine, "rewrite_table", stop)
    with pytest.raises(InterruptedError):
        replay_quarantine(spark, bad, raw)
    monkeypatch.undo()
    for _ in range(2):
        replay_quarantine(spark, bad, raw)
        assert sorted((r.line_id, r.pos if r.pos is not None else -1) for r in read_line_events(spark, raw).collect()) == [(0, -1), (1, 0), (1, 1)]
        assert sorted(r.line_id for r in spark.read.parquet(bad).collect()) == [2, 3]


def test_a_refresh_without_rows_counts(spark, tmp_path):
    built(spark, str(tmp_path))
    report = refresh(spark, spark.createDataFrame([], EVENT), str(tmp_path), None, *CLOCK).collect()
    assert {(r.table_name, r.rows_written) for r in report[:4]} == {(t, 0) for t in list(TABLE_FOLDERS)[:4]}
    assert all(r.row_count > 0 for r in report) and all(r.rows_written == r.row_count for r in report[4:])


def test_names_are_normalized_before_links_are_made(spark):
    nodes, edges = identity_links(spark.createDataFrame(EVENTS, EVENT))
    assert "_normalize_names" not in edges._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.cid for r in nodes.collect()) == ["cus_1", "cus_2", "cus_3"]
    assert [tuple(r) for r in edges.collect()] == [("cus_2", "cus_1")]


def test_merging_accounts_finds_the_clusters_once(spark):
    clusters = identity_clusters(spark.createDataFrame(EVENTS, EVENT)).where("cluster_size > 1")
    assert not any("identity-payloads" in f for f in clusters.inputFiles())
    merged = corrections.with_merged_accounts(flat_events(spark.createDataFrame(EVENTS, EVENT)), clusters)
    assert "Aggregate" not in merged._jdf.queryExecution().optimizedPlan().toString()
    # The list of accounts is short, so no event is shuffled.
    assert "hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()


def test_clusters_hold_every_id_once(spark):
    rows = [*EVENTS, *EVENTS, event(9, "cus_4", "note", "cus_4", None), event(10, "cus_5", "note", "cus_5", "Ada", "soon"), event(11, "x", "note", " "), ("e12", "x", "note", None, None, None)]
    got = identity_clusters(spark.createDataFrame(rows, EVENT)).collect()
    assert sorted(map(tuple, got)) == [("cus_1", "cus_1", 2), ("cus_2", "cus_1", 2), ("cus_3", "cus_3", 1), ("cus_4", "cus_4", 1), ("cus_5", "cus_5", 1)]
    nobody = spark.createDataFrame([], EVENT)
    assert identity_clusters(nobody).collect() == []


def test_merged_ids_are_replaced_where_the_customer_is_another_or_missing(spark):
    rows = [event(1, " CUS_2", "note", None), event(2, "cus_2", "note", "cus_9"), event(3, "cus_9", "note", "Cus_2"), event(4, "cus_2", "note", "CUS_2"), event(5, "ord_1", "note", None)]
    accounts = spark.createDataFrame([("cus_1", "cus_1"), ("cus_2", "cus_1")], "customer_id string, cluster_id string")
    got = corrections.with_merged_accounts(flat_events(spark.createDataFrame(rows, EVENT)), accounts)
    assert sorted((r.id, r.aggregate_id, r.customer_id) for r in got.collect()) == [
        ("e1", "cus_1", None), ("e2", "cus_1", "cus_9"), ("e3", "cus_9", "cus_1"), ("e4", "cus_1", "cus_1"), ("e5", "ord_1", None)
    ]


def test_a_repair_compares_digests_that_tell_missing_values_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("a", None)], "x string, y string")
    assert rows.select(*corrections.row_digest(["x", "y"])).distinct().count() == 5


def test_tables_are_stored_compactly(spark, tmp_path):
    built(spark, str(tmp_path))
    corrections.erase_customers(spark, str(tmp_path), ["cus_1"], *CLOCK)
    for table in TABLE_FOLDERS:
        files = list(Path(table_path(str(tmp_path), table)).glob("*.parquet"))
        assert files and all(".zstd." in f.name for f in files)
