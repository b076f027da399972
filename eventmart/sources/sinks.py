"""Parquet sinks: overwrite, append, partitioned writes and tenant slices.

Every sink refuses to write onto a folder its own input is read from:
overwriting such a folder deletes the files the plan is still reading, and
appending doubles rows on a retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.session import full_path, materialize, path_exists

# Tables are written once and read often: Zstandard makes them about a third smaller than Spark's default.
CODEC = "zstd"

# Characters Spark percent-escapes in partition folder names.
_PATH_ESCAPES = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x20)} | {"\x7f"}


def folders_read(df: DataFrame) -> set[str]:
    """The folders and files that the frame was told to read, with scheme and host.

    They come from the plan, so no files are listed, and a cached frame still
    tells what it was read from.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = set()
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        relation = leaf.relation() if leaf.getClass().getSimpleName() == "LogicalRelation" else None
        if relation is not None and relation.getClass().getSimpleName() == "HadoopFsRelation":
            roots = relation.location().rootPaths()
            found |= {full_path(df.sparkSession, roots.apply(i).toString()) for i in range(roots.size())}
    return found


def check_not_reading(df: DataFrame, target: str) -> None:
    """Raise if the frame may read from the target folder.

    It does if it reads that folder or part of it, or a folder around it; in the
    last case a target that does not exist yet is safe.
    """
    own = f"{full_path(df.sparkSession, target)}/"
    for folder in folders_read(df):
        inside, around = f"{folder}/".startswith(own), own.startswith(f"{folder}/")
        if inside or (around and path_exists(df.sparkSession, target)):
            raise ValueError(f"refusing to write to {target}: the input reads {folder}")


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``."""
    check_not_reading(df, path)
    w = df.write.mode("overwrite").option("compression", CODEC)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to the table at ``path``, creating it on first load."""
    check_not_reading(df, path)
    w = df.write.mode("append").option("compression", CODEC)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are.

    Rows are brought together by partition value, which gives each partition
    folder a few large files instead of one small file from every task. The
    shuffle is a rebalancing one: a value with more rows than one task should
    write is split over several tasks by its measured size. Output files become
    visible only when the write job commits, so a failed run leaves every
    partition as it was.
    """
    check_not_reading(df, path)
    # Small shuffle outputs stay apart: merged, one task would write every folder.
    conf, merging = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.enabled"
    columns = [F.col(c) for c in partition_by]
    # Without adaptive execution, as in streams that keep state, Spark ignores the hint.
    adaptive = conf.get("spark.sql.adaptive.enabled") == "true"
    rows = df.hint("rebalance", *columns) if adaptive else df.repartition(*columns)
    before = conf.get(merging)
    conf.set(merging, "false")
    try:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", CODEC)
            .partitionBy(*partition_by)
            .parquet(path)
        )
    finally:
        conf.set(merging, before)


def escape_path_value(value: str) -> str:
    """Partition folder value escaped the way Spark names partition folders."""
    return "".join(f"%{ord(ch):02X}" if ch in _PATH_ESCAPES else ch for ch in value)


def slice_path(root: str, keys: dict[str, str]) -> str:
    parts = "/".join(f"{k}={escape_path_value(str(v))}" for k, v in keys.items())
    return f"{root.rstrip('/')}/{parts}"


def replace_slice(df: DataFrame, root: str, keys: dict[str, str]) -> None:
    """Overwrite one partition slice of a partitioned table, even with no rows.

    The slice folder itself is the write target, so an empty frame leaves an
    empty slice instead of the stale rows that a dynamic partition overwrite
    would keep.
    """
    target = slice_path(root, keys)
    check_not_reading(df, target)
    df.drop(*keys.keys()).write.mode("overwrite").option("compression", CODEC).parquet(target)


def replace_slices(df: DataFrame, root: str, keys: list[str], slices: DataFrame) -> None:
    """Overwrite the partitions named in ``slices``; those without rows in ``df`` are left empty.

    Partitions that are not named stay as they are. Unless the store is new,
    ``df`` is written once first, so it should be small beside the data it was
    computed from.
    """
    spark = df.sparkSession
    if not path_exists(spark, root):
        write_partitioned(df, root, keys)
        return
    rows = materialize(df, "slices")
    write_partitioned(rows, root, keys)
    for key in slices.select(*keys).distinct().join(rows, keys, "left_anti").collect():
        # A slice that was never written needs no clearing.
        if path_exists(spark, slice_path(root, key.asDict())):
            replace_slice(rows.limit(0), root, key.asDict())


def read_slice_store(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read a partitioned store, empty or not; ``schema`` names the slice keys too and keeps them from being read as numbers."""
    return spark.read.schema(schema).parquet(root)
