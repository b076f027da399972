"""Session settings and shared storage locations used by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "eventmart.warehouse.dir"


def use_utc(spark: SparkSession) -> None:
    """Event times, landing dates and weeks are defined in UTC.

    Dates derived from timestamps depend on the session time zone, so every job
    pins it before building a plan.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job outputs.

    Read from the session: ``eventmart.warehouse.dir`` when set, else the
    checkpoint folder the cluster names (``spark.checkpoint.dir`` or the one set
    on the SparkContext). Only a local-mode session with neither set gets a
    scratch folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder is the shared folder, recorded for the rest of the session.
        root = tempfile.mkdtemp(prefix="eventmart-")
        spark.conf.set(WAREHOUSE_CONF, root)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or "
            f"{WAREHOUSE_CONF} on the session"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reusing the configured folder."""
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    root = shared_dir(spark)
    sc.setCheckpointDir(root)
    return root


def _file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def full_path(spark: SparkSession, path: str) -> str:
    """The path with the scheme and host of its file system, which tell equal paths in two stores apart."""
    fs, p = _file_system(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def write_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, by which a later run can tell that a step was finished."""
    fs, p = _file_system(spark, path)
    fs.create(p).close()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/eventmart/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared storage and read it back.

    This cuts the lineage like a reliable checkpoint, computes the plan a
    single time, and survives the loss of any executor afterwards.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
