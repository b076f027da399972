"""Cases in which event jobs once lost, doubled or misread rows. All inputs are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventmart.__main__ import refresh_warehouse
from eventmart.operators.models import cancellation_features
from eventmart.operators.nested import explode_payload
from eventmart.plans.upserts import merge_into
from eventmart.plans.warehouse import refresh, table_path
from eventmart.sources.json_lines import strict_json_object
from eventmart.sources.sinks import check_not_reading, write_partitioned

EVENT = "id string, aggregate_id string, type string, timestamp string, data struct<birthdate:string,customer_id:string,name:string>, received_at timestamp"


def test_refresh_refuses_its_own_raw_zone(spark, tmp_path):
    raw = table_path(str(tmp_path), "raw_nested_df")
    spark.createDataFrame([("e1", "ord_1", "order_accepted", "2024-01-01T00:00:00Z", ("1990-01-01", "cus_1", "A"), None)], EVENT).write.parquet(raw)
    with pytest.raises(ValueError):
        refresh(spark, spark.read.parquet(raw), str(tmp_path))
    assert spark.read.parquet(raw).count() == 1
    with pytest.raises(ValueError):
        check_not_reading(spark.read.parquet(raw), f"file://{raw}")


def test_json_line_is_one_object(spark):
    lines = {'{"a":1}\t': True, ' {"a":1}\r': True, '{"a":1},{"b":2}': False, '{"a":1}}': False, '{"a":"},{"}': True, "[]": False, "": False}
    rows = spark.createDataFrame(list(lines.items()), "line string, ok boolean").select("line", "ok", strict_json_object(F.col("line")).alias("got"))
    assert [r.line for r in rows.collect() if bool(r.got) != r.ok] == []


def test_null_inner_array_gives_no_rows(spark):
    lines = ['{"data":[["1990-01-01","cus_1","A"],null]}', '{"data":[["1990-01-01","cus_1","A"],[]]}', '{"data":[]}']
    found = explode_payload(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    assert sorted((r.line_id, r.pos) for r in found.collect()) == [(1, 0), (1, 1)]


def test_merge_survives_an_empty_first_batch(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    largest = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
    merge_into(spark, table, rows.limit(0), "k", largest)
    merge_into(spark, table, rows, "k", largest)
    merge_into(spark, table, rows.limit(0), "k", largest)
    assert sorted((r.k, r.v) for r in spark.read.parquet(table).collect()) == [("a", 1), ("b", 2)]


def test_late_cancellation_is_not_known_early(spark):
    orders = [
        ("o1", "c", "2024-01-01 00:00:00", "2024-01-05 00:00:00", "cancelled"),
        ("o2", "c", "2024-01-03 00:00:00", None, "accepted"),
        ("o3", "c", "2024-01-06 00:00:00", None, "accepted"),
    ]
    life = spark.createDataFrame(orders, "aggregate_id string, customer_id string, a string, x string, status string")
    life = life.select("aggregate_id", "customer_id", F.col("a").cast("timestamp").alias("accepted_at"), F.col("x").cast("timestamp").alias("cancelled_at"), "status")
    profiles = spark.createDataFrame([("c", "1990-01-01")], "customer_id string, birthdate string")
    got = {r.aggregate_id: (r.prior_orders, r.prior_cancellations) for r in cancellation_features(life, profiles).collect()}
    assert got == {"o1": (0, 0), "o2": (1, 0), "o3": (2, 1)}


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select("id", F.when(F.col("id") % 10 > 0, "hot").otherwise("cold").alias("day"))
        write_partitioned(rows, str(tmp_path / "t"), ["day"])
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "t" / "day=hot").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


def test_warehouse_grows_with_each_refresh(spark, tmp_path):
    events = [("e1", "ord_1", "order_accepted", "2024-01-01T00:00:00Z", ("1990-01-01", "cus_1", "A"), None)]
    spark.createDataFrame(events, EVENT).write.parquet(str(tmp_path / "batch"))
    held = []
    for _ in range(2):
        refresh_warehouse(spark, str(tmp_path / "batch"), str(tmp_path / "wh"))
        held.append([spark.read.parquet(table_path(str(tmp_path / "wh"), t)).count() for t in ("raw_nested_df", "id_fl_fact", "order_specific_time_summary")])
    first, second = held
    assert first[0] == 1 and second == [2 * first[0], 2 * first[1], first[2]]
