"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.session import materialize

LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` does not use yet, whatever extra columns it carries."""
    taken = {c.lower() for c in df.columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``materialize`` for large steps: their shuffle files go as soon as the table is written."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(key, before)


def drop_repeated_keys(df: DataFrame, *keys: str) -> DataFrame:
    """One row for each combination of ``keys``; only rows whose keys repeat are shuffled with their texts.

    Repeated keys are rare, so they are counted on the keys alone first.
    """
    again, marks = free_name(df, "again"), [free_name(df, f"again_{k}") for k in keys]
    counts = df.groupBy(*[F.col(k).alias(m) for k, m in zip(keys, marks)]).agg(F.count(F.lit(1)).alias(again)).where(F.col(again) > 1).drop(again)
    counts = materialize(counts, "repeated-keys")
    if not counts.take(1):
        return df
    same = [F.col(k).eqNullSafe(F.col(m)) for k, m in zip(keys, marks)]
    return df.join(counts, same, "left_anti").unionByName(df.join(counts, same, "left_semi").dropDuplicates([*keys]))
