"""Streaming jobs over a folder of event files.

Sources are Parquet files with the event log's schema (or the raw JSON lines'
schema) arriving in a folder. A micro-batch takes what has arrived, up to
``BATCH_BYTES``, so that many small files do not each cost a batch of their own;
``max_files`` bounds it by a number of files instead. Queries
run with ``availableNow`` triggers: they process everything present and stop,
which is how a scheduled incremental job runs; running again later picks up
only new files from the checkpoint.

Where merging the same rows twice changes nothing (first copies, earliest and
latest times), the table itself is the running state: each micro-batch is merged
into it by key. Counts keep their state in Spark's state store, and a micro-batch
replaces the stored rows of its groups by their full current value. Either way a
replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.times import utc_date
from eventmart.operators.events import FLAT_COLUMNS, flat_events
from eventmart.operators.ingest import INGEST_COLUMNS, parse_event_lines
from eventmart.operators.orders import COMPLETION_TYPES, completion_columns, widest_spans
from eventmart.plans.upserts import merge_into
from eventmart.sources.sinks import replace_slice

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("aggregate_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("birthdate", T.StringType()),
                    T.StructField("customer_id", T.StringType()),
                    T.StructField("name", T.StringType()),
                ]
            ),
        ),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


BATCH_BYTES = 4 << 30


def read_event_stream(spark: SparkSession, source: str, max_files: int | None = None, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_raw_landing(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> None:
    """Flatten arriving events and append them to the raw zone, partitioned by landing date.

    The file sink records each committed micro-batch in its own log, so files
    of a batch that failed midway are never read, and a replayed batch is not
    written twice. Days are brought together first, so that a day gets a few
    files from each micro-batch and not one from every task.
    """
    flat = flat_events(read_event_stream(spark, source, max_files)).withColumn("landing_date", utc_date("received_at"))
    flat = flat.hint("rebalance", F.col("landing_date"))
    q = (
        flat.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy("landing_date")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def _latest_by_batch(keys: list[str]):
    def combine(rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r"))
        return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])

    return combine


def _upsert_sink(table: str, keys: list[str], buckets: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_into(spark, table, batch.withColumn("_batch", F.lit(batch_id)), keys, _latest_by_batch(keys), buckets)

    return write


def _merge_sink(table: str, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int):
    """Merges each micro-batch into the table; ``combine`` may see the same rows again.

    New rows are combined once, together with the stored ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, table, batch, key, combine, buckets)

    return write


def _first_copies(rows: DataFrame) -> DataFrame:
    rest = [c for c in FLAT_COLUMNS if c != "id"]
    first = rows.groupBy("id").agg(F.min_by(F.struct(*rest), F.col("received_at")).alias("_e"))
    return first.select("id", *[F.col(f"_e.{c}").alias(c) for c in rest])


def stream_event_dedup(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None, buckets: int = 64) -> None:
    """Keep each event id once: the first delivered copy, however late copies come.

    The table holds the earliest copy per id seen so far, whatever the delay at
    which others arrive.
    """
    flat = flat_events(read_event_stream(spark, source, max_files))
    q = (
        flat.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_sink(table, "id", _first_copies, buckets))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_dedup_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*FLAT_COLUMNS)


def stream_order_completion(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None, buckets: int = 64) -> None:
    """Keep each order's earliest and latest accepted-or-fulfilled time current."""
    flat = flat_events(read_event_stream(spark, source, max_files))
    times = flat.where(F.col("type").isin(*COMPLETION_TYPES)).select(
        "aggregate_id", F.col("event_timestamp").alias("order_accepted_time"), F.col("event_timestamp").alias("order_fulfilled_time")
    )
    q = (
        times.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_sink(table, "aggregate_id", widest_spans, buckets))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_order_completion(spark: SparkSession, table: str) -> DataFrame:
    return completion_columns(spark.read.parquet(table))


def stream_event_type_counts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None, buckets: int = 64) -> None:
    """Hourly event counts per type by event time, corrected as late events arrive.

    No watermark is set, so no event is dropped for lateness; every hour
    window stays open in the state store.
    """
    flat = flat_events(read_event_stream(spark, source, max_files)).where(F.col("event_timestamp").isNotNull())
    counts = flat.groupBy(F.window("event_timestamp", "1 hour").alias("w"), "type").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "type", "events")
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_sink(table, ["window_start", "type"], buckets))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_event_type_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("window_start", "window_end", "type", "events")


def stream_json_ingest(spark: SparkSession, source: str, raw: str, quarantine: str, checkpoint: str, max_files: int | None = None) -> None:
    """Parse arriving JSON lines; land valid events and quarantine the rest.

    Each micro-batch writes into its own ``batch_id`` folder of both tables,
    replacing whatever an earlier attempt of the same batch left there.
    """
    lines = read_event_stream(spark, source, max_files, LINE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_event_lines(batch).persist()
        try:
            ok = parsed.where(F.col("status") == "ok").select(*INGEST_COLUMNS)
            bad = parsed.where(F.col("status") != "ok").select("line_id", "source_file", "line")
            replace_slice(ok, raw, {"batch_id": str(batch_id)})
            replace_slice(bad, quarantine, {"batch_id": str(batch_id)})
        finally:
            parsed.unpersist()

    q = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    _run(q)


def read_json_ingest(spark: SparkSession, raw: str, quarantine: str) -> DataFrame:
    ok = spark.read.option("basePath", raw).parquet(raw).select(*INGEST_COLUMNS)
    bad = spark.read.option("basePath", quarantine).parquet(quarantine).select(
        "line_id",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("id", "string"), ("aggregate_id", "string"), ("type", "string"), ("event_timestamp", "timestamp"),
            ("birthdate", "string"), ("customer_id", "string"), ("name", "string")]],
        F.lit("quarantined").alias("status"),
    )
    return ok.unionByName(bad)
