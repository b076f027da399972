"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.functions.dates import age_breakdown, valid_date
from eventmart.functions.keys import customer_key_text, md5_key, murmur3_key
from eventmart.functions.text import parse_int32
from eventmart.functions.times import parse_event_time, week_start

def test_event_time_parsing(spark):
    cases = [
        ("2024-01-02T10:00:00.900Z", dt.datetime(2024, 1, 2, 10, 0, 0, 900000)),
        ("2024-01-02 10:00:00", dt.datetime(2024, 1, 2, 10, 0, 0)),
        ("2024-03-28T08:41:58+02:00", dt.datetime(2024, 3, 28, 6, 41, 58)),
        ("2024-01-02 10:00:00-05:30", dt.datetime(2024, 1, 2, 15, 30, 0)),
        ("2024-02-30T00:00:00Z", None),
        ("2024-01-02T24:00:00Z", None),
        ("2024-01-02T10:00:60Z", None),
        ("yesterday", None),
        ("", None),
        (None, None),
        (" 2024-01-02T10:00:00Z", None),
        ("2024-01-02T10:00:00 ", None),
        ("2024-1-02T10:00:00Z", None),
        ("2024-01-02", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r.ts for r in df.select(parse_event_time("t").alias("ts")).collect()]
    assert got == [e for _, e in cases]

def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-02 10:00:00",)], "t string")
        epoch = df.select(F.unix_seconds(parse_event_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2024, 1, 2, 10, tzinfo=dt.timezone.utc).timestamp())

AGE_CASES = [
    ("1990-06-15", "2024-06-15", (34, 0, 0)),
    ("1990-06-16", "2024-06-15", (33, 11, 30)),
    ("2000-02-29", "2024-06-15", (24, 3, 17)),
    ("2000-02-29", "2023-02-28", (23, 0, 0)),
    ("1990-01-31", "2024-02-29", (34, 1, 0)),
    ("1990-01-30", "2024-02-29", (34, 0, 30)),
    ("1990-02-28", "2024-03-31", (34, 1, 3)),
    ("1990-04-30", "2024-05-30", (34, 1, 0)),
    ("2024-08-01", "2024-06-15", (-1, -2, 380)),
    ("not-a-date", "2024-06-15", (None, None, None)),
    (None, "2024-06-15", (None, None, None)),
    (" 1990-06-15", "2024-06-15", (34, 0, 0)),
    ("1990-02-30", "2024-06-15", (None, None, None)),
    ("15/06/1990", "2024-06-15", (None, None, None)),
]

@pytest.mark.parametrize("birth,as_of,expected", AGE_CASES)
def test_calendar_age(spark, birth, as_of, expected):
    df = spark.createDataFrame([(birth,)], "b string")
    ages = age_breakdown(valid_date("b"), as_of)
    row = df.select(ages["age_in_year"], ages["age_in_month"], ages["age_in_day"]).first()
    assert tuple(row) == expected

def test_surrogate_keys(spark):
    rows = [(None, None, None), ("c1", "1990-06-15", "Ada"), ("c2", "2000-02-29", "Zoë")]
    df = spark.createDataFrame(rows, "customer_id string, birthdate string, name string")
    text = customer_key_text("customer_id", "birthdate", "name")
    got = df.select(text.alias("t"), md5_key(text).alias("md5"), murmur3_key(text).alias("mm")).collect()
    assert [r.t for r in got] == ["11900-12-31", "c11990-06-15Ada", "c22000-02-29Zoë"]
    assert [r.md5 for r in got] == [7792393834533452961, 4812736284176642992, -4934244690612876065]
    assert [r.mm for r in got] == [7394547372542282810, -7060008187699888605, -3764859181312255974]

def test_murmur3_block_boundaries(spark):

    texts = ["", "a", "abcdefg", "abcdefgh", "abcdefghi", "x" * 1000]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(murmur3_key("t")).collect()]
    assert len(set(got)) == len(texts)

def test_parse_int32(spark):
    cases = [(" 42 ", 42), ("-7", -7), ("+3", 3), ("1.5", None), ("n/a", None), ("", None), (None, None),
             ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r[0] for r in df.select(parse_int32("t")).collect()] == [e for _, e in cases]

def test_week_start_is_monday(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [d - dt.timedelta(days=d.weekday()) for d in days]
