"""Exports and mailing lists against plain Python over small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventmart.jobs import campaigns, events, ingest, orders
from eventmart.jobs.common import flat_log
from eventmart.operators.events import keyed_hash
from eventmart.operators.identity import identity_clusters
from eventmart.plans.corrections import repair_tables
from eventmart.plans.warehouse import refresh, table_path
from tests import reference_python as ref
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tests.test_corrections import CLOCK, EVENTS, held
from tests.test_repairs import EVENT


@pytest.mark.parametrize("secret", ["a", "s" * 100, "gehëim"])
def test_keyed_hash_is_hmac(spark, secret):
    texts = ["", "cus_1", "é" * 90]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", keyed_hash(F.col("t"), secret).alias("h")).collect()
    assert {r.t: r.h for r in rows} == {t: hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts}


def test_export_hides_people_but_not_links(spark, odd):
    rows = flat_log(spark, odd).collect()
    born = defaultdict(set)
    year = {}
    for r in rows:
        try:
            year[r.birthdate] = dt.date.fromisoformat(r.birthdate.strip()).year if len(r.birthdate.strip()) == 10 else None
        except (AttributeError, ValueError):
            year[r.birthdate] = None
        if year[r.birthdate] and r.customer_id is not None:
            born[year[r.birthdate]].add(r.customer_id.strip().lower())

    def code(text):
        return None if text is None else hmac.new(b"k", text.strip().lower().encode(), hashlib.sha256).hexdigest()

    want = Counter((code(r.id), code(r.aggregate_id), code(r.customer_id), r.type, r.event_timestamp, year[r.birthdate] if len(born[year[r.birthdate]]) >= 10 else None) for r in rows)
    assert Counter(map(tuple, events.pseudonymous_event_export(spark, odd, "k").collect())) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audience(spark, scale):
    source = f"{data_dir()}/{scale}"
    person = {r.customer_id: r.cluster_id for r in identity_clusters(spark.read.parquet(f"{source}/event_log.parquet")).collect()}

    def of(account):
        key = (account or "").strip().lower()
        return person.get(key, key) or None

    found = duck(source).execute("SELECT client, brand, recipient_id, customer_id, lower(trim(response_type)), response_ts FROM campaign_responses").fetchall()
    persons, times, gone = defaultdict(set), defaultdict(list), set()
    for client, brand, recipient, customer, kind, at in found:
        who = (client, brand, recipient)
        persons[who] |= {of(customer)} - {None}
        times[who, {"click": "open"}.get(kind, kind)].append(at)
        if kind in ("unsubscribe", "unsubscribed"):
            gone.add(who)
    left = {(*who[:2], p) for who in gone for p in persons[who]}
    last = defaultdict(list)
    for r in orders.order_lifecycle(spark, source).collect():
        last[of(r.customer_id)].append(r.accepted_at)

    def latest(values):
        return max((v for v in values if v is not None), default=None)

    want = [
        (*who, latest(times[who, "sent"]), latest(times.get((who, "open"), [])), latest([t for p in persons[who] for t in last.get(p, [])]))
        for who, kind in list(times)
        if kind == "sent" and who not in gone and not any((*who[:2], p) in left for p in persons[who])
    ]
    assert want
    assert_same_rows(campaigns.campaign_audience(spark, source).collect(), want)


def test_wider_lines_keep_older_rows(spark, odd):
    def member(found, *path):
        for name in path:
            found = found.get(name) if isinstance(found, dict) else None
        return found

    def number(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    want = [(*r, *[None] * 6) for r in flat_log(spark, odd).collect()]
    for line_id, line in duck(odd).execute("SELECT line_id, line FROM event_lines").fetchall():
        _, i, aggregate, kind, at, born, customer, name, status = ref.ingest_rows([(line_id, line)])[0]
        if status == "ok":
            o = json.loads(line)
            text = [x if isinstance(x, str) else None for x in (member(o, "note"), member(o, "data", "address", "city"), member(o, "meta", "app", "version"), member(o, "meta", "app", "channel"))]
            place = [number(member(o, "data", "address", "geo", c)) for c in ("lat", "lon")]
            want.append((i, aggregate, kind, at, None, born, customer, name, *text[:2], *place, *text[2:]))
    assert_same_rows(ingest.raw_zone_widening(spark, odd).collect(), want)


def test_repair_brings_tables_back_in_line(spark, tmp_path):
    root = str(tmp_path)
    refresh(spark, spark.createDataFrame(EVENTS, EVENT), root, None, *CLOCK)
    sound = held(spark, root)
    spark.createDataFrame(list(sound["id_fl_fact"].elements())[:2], spark.read.parquet(table_path(root, "id_fl_fact")).schema).write.mode("append").parquet(table_path(root, "id_fl_fact"))
    dimension = spark.createDataFrame(list(sound["customer_demographic"].elements())[3:], spark.read.parquet(table_path(root, "customer_demographic")).schema)
    dimension.write.mode("overwrite").parquet(table_path(root, "customer_demographic"))
    for faults in ({("customer_demographic", 3, 0, 9), ("aggregate_id_fl_fact", 0, 0, 9), ("id_fl_fact", 0, 2, 9)}, {(t, 0, 0, 9) for t in ("customer_demographic", "aggregate_id_fl_fact", "id_fl_fact")}):
        assert {tuple(r) for r in repair_tables(spark, root, *CLOCK).collect()} == faults
        assert held(spark, root) == sound
