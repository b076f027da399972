"""Jobs whose results are checked against plain-Python statements of them."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from eventmart.jobs import campaigns, customers, ingest, orders
from eventmart.jobs.sqlparts import FLAT_CTE
from tests import reference_python as ref
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def source(request):
    return f"{data_dir()}/{request.param}"


def _lines(source):
    return duck(source).execute("SELECT line_id, source_file, line FROM event_lines").fetchall()


def test_json_batch_ingest(spark, source):
    lines = _lines(source)
    got = ingest.json_batch_ingest(spark, source).collect()
    assert_same_rows(got, ref.ingest_rows([(i, line) for i, _, line in lines]))


def test_schema_drift_report(spark, source):
    lines = _lines(source)
    got = ingest.schema_drift_report(spark, source).collect()
    assert_same_rows(got, ref.drift_rows([(s, line) for _, s, line in lines]))


def test_explode_payload_matches_json(spark, source):
    expected = []
    for line_id, _, line in _lines(source):
        obj = ref.strict_object(line)
        data = obj.get("data") if obj else None
        if not isinstance(data, list) or not all(isinstance(x, list) for x in data):
            continue
        for pos, inner in enumerate(data):
            vals = [inner[i] if i < len(inner) and isinstance(inner[i], str) else None for i in range(3)]
            expected.append((line_id, pos, *vals))
    assert_same_rows(ingest.explode_payload(spark, source).collect(), expected)


def test_json_scan_keeps_every_member(spark, source):
    keys = set()
    for _, _, line in _lines(source):
        obj = ref.strict_object(line)
        if obj:
            keys |= set(obj)
    cols = set(ingest.json_scan(spark, source).columns)
    assert keys <= cols


def test_event_store_merge(spark, source):
    con = duck(source)
    stored = {r[0] for r in con.execute("SELECT DISTINCT id FROM event_log").fetchall()}
    parsed = ref.ingest_rows([(i, line) for i, _, line in _lines(source)])
    new = {}
    for row in sorted(r for r in parsed if r[-1] == "ok" and r[1] is not None):
        if row[1] not in stored and row[1] not in new:
            new[row[1]] = row
    got = ingest.event_store_merge(spark, source)
    counts = {r.origin: r.n for r in got.groupBy("origin").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts.get("log", 0) == len(stored)
    assert counts.get("lines", 0) == len(new)
    assert got.select("id").distinct().count() == got.count()
    inserted = got.where(F.col("origin") == "lines").select(
        "id", "aggregate_id", "type", "event_timestamp", "birthdate", "customer_id", "name"
    ).collect()
    assert_same_rows(inserted, [r[1:8] for r in new.values()])


def test_identity_clusters(spark, source):
    payloads = duck(source).execute(
        "SELECT data.customer_id, data.name, data.birthdate FROM event_log WHERE data IS NOT NULL"
    ).fetchall()
    got = customers.customer_identity_clusters(spark, source).collect()
    assert_same_rows(got, ref.identity_clusters(payloads))


def test_approx_daily_customers(spark, source):
    exact = dict(
        ((d, (n, e)) for d, n, e in duck(source).execute(
            f"""WITH {FLAT_CTE}
            SELECT CAST(event_timestamp AS DATE), count(DISTINCT customer_id), count(*) FROM flat
            WHERE event_timestamp IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""
        ).fetchall())
    )
    got = customers.approx_daily_customers(spark, source).collect()
    assert {r.event_date for r in got} == set(exact)
    for r in got:
        n, events = exact[r.event_date]
        assert r.events == events
        if n < 100:
            assert r.approx_customers == n
        else:
            assert abs(r.approx_customers - n) <= 0.05 * n


def test_approx_campaign_reach(spark, source):
    exact = {(c, k): (n, m) for c, k, n, m in duck(source).execute(campaigns.APPROX_CAMPAIGN_REACH_EXACT_SQL).fetchall()}
    got = campaigns.approx_campaign_reach(spark, source).collect()
    assert {(r.campaign_id, r.kind) for r in got} == set(exact)
    for r in got:
        n, m = exact[(r.campaign_id, r.kind)]
        assert r.responses == m
        assert r.approx_recipients == n if n < 100 else abs(r.approx_recipients - n) <= 0.05 * n


def test_fulfilment_time_quantiles(spark, source):
    values = sorted(
        v for (v,) in duck(source).execute(
            f"SELECT fulfil_seconds FROM ({orders.ORDER_LIFECYCLE_SQL}) WHERE fulfil_seconds >= 0"
        ).fetchall()
    )
    n = len(values)
    got = {r.q: r for r in orders.fulfilment_time_quantiles(spark, source).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, r in got.items():
        assert r.orders == n
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.seconds]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
