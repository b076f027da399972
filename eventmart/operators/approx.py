"""Approximate distinct counts that are exact for small groups.

HyperLogLog sketches (``approx_count_distinct``) merge map-side and keep a
fixed-size state per group, which is what makes distinct counts cheap on hot
groups. Small groups are recounted exactly: their sketch estimate is below a
margin above the exactness threshold, and only their rows are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame,
    keys: list[str | Column],
    value: str,
    out: str,
    extra: list[Column] | None = None,
    rsd: float = 0.01,
    exact_below: int = 100,
) -> DataFrame:
    """Per group, an estimate of distinct ``value`` (within a few ``rsd``), exact
    when the true count is below ``exact_below``.

    ``extra`` aggregates are computed in the same pass.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = df.groupBy(*key_cols).agg(
        F.approx_count_distinct(value, rsd).alias("_approx"), *(extra or [])
    )
    names = [c for c in grouped.columns if c not in {"_approx"}]
    key_names = names[: len(keys)]
    margin = 2 * exact_below
    small = grouped.where(F.col("_approx") < margin).select(*key_names)
    exact = (
        df.select(*[c.alias(n) for c, n in zip(key_cols, key_names)], F.col(value).alias("_v"))
        .join(small, key_names, "left_semi")
        .groupBy(*key_names)
        .agg(F.countDistinct("_v").alias("_exact"))
    )
    joined = grouped.join(exact, key_names, "left")
    return joined.select(
        *key_names,
        F.coalesce(F.col("_exact"), F.col("_approx")).cast("double").alias(out),
        *[c for c in names if c not in key_names],
    )
