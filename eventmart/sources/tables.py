"""Input tables: one Parquet dataset per table name under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table; naming the needed columns lets the scan prune the rest.

    Stored timestamps carry no zone and mean UTC; they are read as instants
    (``timestamp``), which is exact because jobs run with the session in UTC.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    if columns:
        df = df.select(*columns)
    return df.select(
        *[F.col(c).cast("timestamp").alias(c) if t == "timestamp_ntz" else F.col(c) for c, t in df.dtypes]
    )
