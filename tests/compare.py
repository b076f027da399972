"""Result comparison helpers for tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

TABLES = ["event_log", "event_lines", "campaign_dim", "campaign_responses", "load_runs"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path) or glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, show: int = 5) -> None:
    a, b = norm_rows(spark_rows), norm_rows(duck_rows)
    if ordered:
        assert a == b, f"order or values differ; first spark rows {a[:show]} vs {b[:show]}"
        return
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:show]
        only_b = list((cb - ca).elements())[:show]
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in query: {only_a}; only in reference: {only_b}"
        )
