"""Nested shapes, guarded sinks and the refresh table list, on rows built here."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Row

from eventmart.operators.nested import event_envelope, explode_payload, flatten_struct
from eventmart.plans.warehouse import refresh
from eventmart.sources.sinks import append_parquet, overwrite_parquet, read_slice_store, replace_slice


def test_flatten_plain_columns_unchanged(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert flatten_struct(df).columns == ["a", "b"]


def test_flatten_plain_columns_first(spark):
    df = spark.createDataFrame([((1, 2), 3, (4,))], "s struct<x:int,y:int>, a int, t struct<z:int>")
    out = flatten_struct(df)
    assert out.columns == ["a", "x", "y", "z"]
    assert tuple(out.first()) == (3, 1, 2, 4)


def test_flatten_one_level_only(spark):
    df = spark.createDataFrame([((1, (2,)),)], "s struct<x:int,n:struct<y:int>>")
    out = flatten_struct(df)
    assert out.columns == ["x", "n"]
    assert out.first().n == Row(y=2)


def test_flatten_null_struct_keeps_row(spark):
    df = spark.createDataFrame([(None, 1)], "s struct<x:int>, a int")
    assert flatten_struct(df).collect() == [Row(a=1, x=None)]


def test_flatten_leaves_arrays_of_structs(spark):
    df = spark.createDataFrame([(1, [(2,)])], "a int, items array<struct<x:int>>")
    assert flatten_struct(df).columns == ["a", "items"]


def test_flatten_name_clash(spark):
    df = spark.createDataFrame([(1, (2,))], "id int, data struct<id:int>")
    with pytest.raises(ValueError, match="id"):
        flatten_struct(df)
    assert flatten_struct(df, sep="_").columns == ["id", "data_id"]


def test_envelope(spark):
    df = spark.createDataFrame([("a1", ("b", "c", "n")), ("a2", None)], "aggregate_id string, data struct<birthdate:string,customer_id:string,name:string>")
    assert event_envelope(df).collect() == [Row(aggregate_id="a1", birthdate="b", customer_id="c", name="n"),
                                            Row(aggregate_id="a2", birthdate=None, customer_id=None, name=None)]


def test_explode_array_payload(spark):
    lines = [
        (1, '{"id": "e1", "data": [["1990-06-15", "c1", "Ada"], ["2000-02-29", "c2"]]}'),
        (2, '{"id": "e2", "data": []}'),
        (3, '{"id": "e3", "data": null}'),
        (4, '{"id": "e4", "data": {"customer_id": "c4"}}'),
        (5, '{"id": "e5", "data": [["1990-06-15", 7, null]]}'),
        (6, '{"id": "e6", "data": [["a", "b", "c"]]}}'),
        (7, "not json"),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    got = sorted(tuple(r) for r in explode_payload(df).collect())
    assert got == [
        (1, 0, "1990-06-15", "c1", "Ada"),
        (1, 1, "2000-02-29", "c2", None),
        (5, 0, "1990-06-15", None, None),
    ]


def test_sinks_refuse_own_input(spark):
    root = tempfile.mkdtemp(prefix="sink-")
    spark.range(5).write.parquet(f"{root}/t")
    df = spark.read.parquet(f"{root}/t")
    with pytest.raises(ValueError, match="refusing"):
        overwrite_parquet(df, f"{root}/t")
    with pytest.raises(ValueError, match="refusing"):
        append_parquet(df, f"{root}/t")
    append_parquet(df, f"{root}/u")
    append_parquet(df, f"{root}/u")
    assert spark.read.parquet(f"{root}/u").count() == 10


def test_replace_slice_keeps_other_slices_and_clears_empty(spark):
    root = f"{tempfile.mkdtemp(prefix='slices-')}/store"
    rows = spark.createDataFrame([("a", 1), ("a", 2)], "client string, v int")
    replace_slice(rows, root, {"client": "a"})
    replace_slice(spark.createDataFrame([("b", 3)], "client string, v int"), root, {"client": "b"})
    replace_slice(spark.createDataFrame([("a", 9)], "client string, v int"), root, {"client": "a"})
    assert sorted(tuple(r) for r in read_slice_store(spark, root, "v int, client string").select("client", "v").collect()) == [("a", 9), ("b", 3)]
    replace_slice(spark.createDataFrame([], "client string, v int"), root, {"client": "a"})
    assert sorted(tuple(r) for r in read_slice_store(spark, root, "v int, client string").select("client", "v").collect()) == [("b", 3)]


def test_refresh_rejects_unknown_table_before_writing(spark, tiny):
    root = tempfile.mkdtemp(prefix="wh-")
    events = spark.read.parquet(f"{tiny}/event_log.parquet")
    with pytest.raises(ValueError, match="unknown"):
        refresh(spark, events, root, ["customer_demographic", "no_such_table"], "2025-01-01", "2025-01-01 00:00:00")
    import os

    assert os.listdir(root) == []


def test_sql_over_views(spark):
    from eventmart.sources.views import sql_over_views

    events = spark.createDataFrame([("o1", "order_cancelled"), ("o2", "order_accepted"), ("o3", None)], "aggregate_id string, type string")
    out = sql_over_views(spark, {"flat_events": events}, "SELECT aggregate_id FROM flat_events WHERE type = 'order_cancelled'")
    assert [r.aggregate_id for r in out.collect()] == ["o1"]
    spark.range(3).createOrReplaceTempView("flat_events")
    sql_over_views(spark, {"flat_events": events, "more": events}, "SELECT * FROM more")
    assert spark.table("flat_events").count() == 3 and not spark.catalog.tableExists("more")


def test_json_scan_gives_one_row_for_each_row(spark):
    from eventmart.sources.json_lines import scan_json_lines

    # Made-up lines, some deliberately broken.
    lines = ['{"a b": 1, "d": {"x": [1]}}', '{"a b": "t",\n "d": {"x": [2.5], "y": {}}, "VOID": null}', "", " \n ", None, '{"d": {"x": null}}}', "[1]", '{"d": [7]}']
    got = scan_json_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [tuple(r) for r in got] == [(None, "1", '{"x":[1]}', None), (None, "t", '{"x":[2.5],"y":{}}', None), (None, None, None, ""), (None, None, None, " \n "), (None,) * 4, *[(None, None, None, x) for x in lines[5:7]], (None, None, "[7]", None)]
    assert scan_json_lines(spark.createDataFrame([("x",)], "line string")).collect() == [Row(_corrupt_record="x")]
    nested = scan_json_lines(spark.createDataFrame([('{"d": {"OBJECT": [{"y": 1}]}}',), ("{}",)], "line string"))
    assert nested.schema.simpleString() == "struct<d:struct<OBJECT:array<struct<y:bigint>>>,_corrupt_record:string>" and nested.count() == 2


def test_sinks_tell_stores_apart(spark, tmp_path):
    hadoop = spark._jsc.hadoopConfiguration()
    # Two file systems over one folder: equal paths in different stores.
    for store in ("landing", "lake"):
        hadoop.set(f"fs.viewfs.mounttable.{store}.link./events", f"file://{tmp_path}/{store}")
        (tmp_path / store).mkdir()
    append_parquet(spark.range(3), "viewfs://landing/events/day")
    landed = spark.read.parquet("viewfs://landing/events/day")
    append_parquet(landed, "viewfs://lake/events/day")
    assert spark.read.parquet("viewfs://lake/events/day").count() == 3
    for target in ("viewfs://landing/events/day", "viewfs://landing/events", "viewfs://landing/events/day/"):
        with pytest.raises(ValueError, match="refusing"):
            append_parquet(landed.cache(), target)
    append_parquet(landed, "viewfs://landing/events/day2")
