"""Ordered scans per key that stay balanced when one key dominates.

A window partitioned by customer puts every event of a customer in one task;
when one customer holds a large share of the log, that task holds it too. These
helpers split each key's rows into time buckets (``hour_bucket``: the UTC hour),
compute the window inside each (key, bucket) and then carry values across
buckets through a small per-bucket summary. The summary has one row per
non-empty (key, bucket), so even the hottest key contributes at most one row
per hour to it. All steps are built-in window and aggregate functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: Column | str) -> Column:
    """The default split of a key's rows: the UTC hour of their time."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def with_previous(
    df: DataFrame,
    key: str,
    bucket: Column,
    order_cols: list[str],
    carry: list[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``seq`` (1-based position per key) and ``prev_<c>`` for each carry column.

    ``order_cols`` must give a total order within a key, and the bucket must
    not decrease along it. With ``descending`` the walk runs from the last row
    backwards, so ``prev_<c>`` holds the next row's value.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    order = [F.col(c).desc() for c in order_cols] if descending else [F.col(c) for c in order_cols]
    w_local = Window.partitionBy(key, b).orderBy(*order)
    rows = rows.withColumn("_local_seq", F.row_number().over(w_local))
    for c in carry:
        rows = rows.withColumn(f"_lprev_{c}", F.lag(c).over(w_local))

    pick = F.min_by if descending else F.max_by
    last = pick(F.struct(*carry), F.struct(*order_cols))
    summary = rows.groupBy(key, b).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    w_key = Window.partitionBy(key).orderBy(F.col(b).desc() if descending else F.col(b))
    summary = summary.select(
        key,
        b,
        F.coalesce(F.sum("_n").over(w_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(w_key).alias("_carry"),
    )
    joined = rows.join(summary, [key, b], "inner")
    first_in_bucket = F.col("_local_seq") == 1
    out = joined.withColumn("seq", (F.col("_offset") + F.col("_local_seq")).cast("long"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}", F.when(first_in_bucket, F.col(f"_carry.{c}")).otherwise(F.col(f"_lprev_{c}"))
        )
    return out.drop(b, "_local_seq", "_offset", "_carry", *[f"_lprev_{c}" for c in carry])


def with_last_marked(
    df: DataFrame,
    key: str,
    bucket: Column,
    order_cols: list[str],
    mark: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the latest non-NULL ``mark`` at or before each row, per key.

    ``mark`` is typically a struct set only on marker rows (a click, a session
    start); the result carries it forward in key order across buckets.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket).withColumn("_mark", mark)
    w_local = Window.partitionBy(key, b).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local_last", F.last("_mark", ignorenulls=True).over(w_local))

    # One row per non-empty (key, bucket) with its last marker, if any; the
    # carry into a bucket is the last marker of the buckets before it.
    tagged = F.when(F.col("_mark").isNotNull(), F.struct(F.struct(*order_cols).alias("o"), F.col("_mark").alias("m")))
    buckets = rows.groupBy(key, b).agg(F.max(tagged).alias("_t"))
    w_key = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    nearest = buckets.select(key, b, F.last(F.col("_t.m"), ignorenulls=True).over(w_key).alias("_carry"))
    joined = rows.join(nearest, [key, b], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local_last"), F.col("_carry"))).drop(
        b, "_mark", "_local_last", "_carry"
    )


def with_running_totals(
    df: DataFrame,
    key: str,
    bucket: Column,
    order_cols: list[str],
    values: list[str],
) -> DataFrame:
    """Add ``prior_<v>``: the sum of ``v`` over the key's earlier rows (0 for the first).

    Sums inside a (key, bucket) come from a window; earlier buckets contribute
    through per-bucket totals, so a hot key is spread over its buckets.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    w_local = Window.partitionBy(key, b).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    for v in values:
        rows = rows.withColumn(f"_lsum_{v}", F.coalesce(F.sum(v).over(w_local), F.lit(0)))
    totals = rows.groupBy(key, b).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w_key = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, b, *[F.coalesce(F.sum(f"_t_{v}").over(w_key), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    joined = rows.join(offsets, [key, b], "inner")
    for v in values:
        joined = joined.withColumn(f"prior_{v}", (F.col(f"_o_{v}") + F.col(f"_lsum_{v}")).cast("long"))
    return joined.drop(b, *[f"_lsum_{v}" for v in values], *[f"_o_{v}" for v in values])
