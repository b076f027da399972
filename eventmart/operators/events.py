"""The flat event log and the checks and reports built directly on it."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.dates import valid_date
from eventmart.functions.text import normalized_kind, stripped
from eventmart.functions.times import parse_event_time, utc_date
from eventmart.operators.nested import flatten_struct

# Event kinds the warehouse understands, compared exactly (case and spaces matter).
KNOWN_TYPES = ("customer_registered", "customer_updated", "order_accepted", "order_fulfilled", "order_cancelled")
ORDER_TYPES = ("order_accepted", "order_fulfilled", "order_cancelled")
PROFILE_TYPES = ("customer_registered", "customer_updated")

FLAT_COLUMNS = ["id", "aggregate_id", "type", "event_timestamp", "received_at", "birthdate", "customer_id", "name"]

MICROS_PER_SECOND = 1_000_000


def flat_events(nested: DataFrame) -> DataFrame:
    """The flat event log: the envelope, the parsed event time and the payload.

    One row per input row; nothing is filtered, trimmed or recased. Event time
    text that is not a real ISO-8601 time becomes NULL.
    """
    flat = flatten_struct(nested)
    return flat.select(
        "id",
        "aggregate_id",
        "type",
        parse_event_time("timestamp").alias("event_timestamp"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        "birthdate",
        "customer_id",
        "name",
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def dedup_events(flat: DataFrame) -> DataFrame:
    """One row per event id: the first delivery (earliest received_at).

    Copies with equal id and received_at are identical, so the pick is unique:
    the minimum of (received_at, other columns) per id. The group-by combines
    map-side, so a heavily redelivered id never gathers all its copies into
    one task.
    """
    rest = ["received_at"] + [c for c in flat.columns if c not in ("id", "received_at")]
    first = flat.groupBy("id").agg(F.min(F.struct(*rest)).alias("_e"))
    return first.select("id", *[F.col(f"_e.{c}").alias(c) for c in rest]).select(*flat.columns)


def duplicate_event_report(nested: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with copy counts and delivery span.

    Ids are counted first: only rows of repeated ids, few as a rule, go through
    the distinct counts with their payloads.
    """
    again = nested.groupBy(F.col("id").alias("_again")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (
        nested.join(again, F.col("id").eqNullSafe(F.col("_again")), "left_semi")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("received_at").alias("deliveries"),
            F.min("received_at").cast("timestamp").alias("first_received_at"),
            F.max("received_at").cast("timestamp").alias("last_received_at"),
            F.countDistinct(F.struct("aggregate_id", "type", "timestamp", "data")).alias("variants"),
        )
    )


def unknown_event_types(events: DataFrame) -> DataFrame:
    """Type values outside the known set (NULL included), with a normalized form."""
    t = F.col("type")
    counts = events.where(t.isNull() | ~t.isin(*KNOWN_TYPES)).groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    normalized = F.lower(F.trim(t))
    return counts.select(
        "type",
        "rows",
        normalized.alias("normalized"),
        F.coalesce(normalized.isin(*KNOWN_TYPES), F.lit(False)).alias("matches_known"),
    )


def checked_events(nested: DataFrame) -> DataFrame:
    """Flat events with the first rule each breaks, or a NULL reason when clean.

    Rules, in order: the payload is missing, the type is not a known kind, the
    event time is not a real time, the customer id is missing or empty.
    """
    t = F.col("type")
    cid = F.col("customer_id")
    flat = nested.select(
        "id",
        "aggregate_id",
        "type",
        parse_event_time("timestamp").alias("event_timestamp"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.col("data.birthdate").alias("birthdate"),
        F.col("data.customer_id").alias("customer_id"),
        F.col("data.name").alias("name"),
        F.col("data").isNull().alias("_no_payload"),
    )
    reason = (
        F.when(F.col("_no_payload"), F.lit("null_payload"))
        .when(t.isNull() | ~t.isin(*KNOWN_TYPES), F.lit("bad_type"))
        .when(F.col("event_timestamp").isNull(), F.lit("bad_time"))
        .when(cid.isNull() | (cid == ""), F.lit("no_customer"))
    )
    return flat.select(*FLAT_COLUMNS, reason.alias("reason"))


def validate_events(nested: DataFrame) -> DataFrame:
    """Per event: id, received_at and the first broken rule (NULL when clean)."""
    return checked_events(nested).select("id", "received_at", "reason")


def late_events(flat: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Events that landed more than ``threshold_seconds`` after they happened."""
    delay = micros_between(F.col("event_timestamp"), F.col("received_at"))
    return flat.where(F.col("event_timestamp").isNotNull() & (delay > threshold_seconds * MICROS_PER_SECOND)).select(
        "id",
        "type",
        "event_timestamp",
        "received_at",
        F.floor(delay / MICROS_PER_SECOND).alias("delay_seconds"),
    )


def hourly_landing_volume(flat: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per landing hour: rows received, late arrivals, unparseable times, distinct ids."""
    delay = micros_between(F.col("event_timestamp"), F.col("received_at"))
    return flat.groupBy(F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(delay > late_seconds * MICROS_PER_SECOND).alias("late"),
        F.count_if(F.col("event_timestamp").isNull()).alias("bad_time"),
        F.countDistinct("id").alias("distinct_ids"),
    )


def entity_event_span(flat: DataFrame) -> DataFrame:
    """Per aggregate: rows, distinct event ids, first and last event time."""
    return flat.groupBy("aggregate_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("id").alias("distinct_events"),
        F.min("event_timestamp").alias("first_event_time"),
        F.max("event_timestamp").alias("last_event_time"),
    )


def data_quality_profile(flat: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct values and text length range.

    Columns are unpivoted into (column_name, value) so one aggregation covers
    them all; distinct counts then shuffle by (column, value) pairs, which
    spreads even a column with one dominant value.
    """
    text_cols = {c for c, t in flat.dtypes if t == "string"}
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    F.lit(c in text_cols).alias("is_text"),
                )
                for c in flat.columns
            ]
        )
    )
    melted = flat.select(cells.alias("_c")).select("_c.*")
    v = F.col("value")
    text_len = F.when(F.col("is_text"), F.length(v))
    profile = melted.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(v.isNull()).alias("nulls"),
        F.countDistinct(v).alias("distinct_values"),
        F.min(text_len).cast("int").alias("min_length"),
        F.max(text_len).cast("int").alias("max_length"),
        F.count_if(F.col("is_text") & (stripped(v) == "")).alias("empty"),
    )
    return profile


def daily_order_activity(flat: DataFrame) -> DataFrame:
    """Per UTC day and order event kind: events and distinct orders."""
    orders = flat.where(F.col("type").isin(*ORDER_TYPES) & F.col("event_timestamp").isNotNull())
    return orders.groupBy(utc_date("event_timestamp").alias("event_date"), "type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("aggregate_id").alias("orders"),
    )


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of the text in hexadecimal digits: nobody can compute it without the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymous_events(flat: DataFrame, secret: str, least_customers: int = 10) -> DataFrame:
    """The event log without names or real ids; equal ids have equal references in every column.

    The year of birth is kept only where at least ``least_customers`` customers
    of the log share it.
    """
    if not secret:
        raise ValueError("references need a secret")
    rows = flat.withColumn("_year", F.year(valid_date("birthdate")))
    customer = normalized_kind("customer_id")
    common = rows.where(F.col("_year").isNotNull()).groupBy("_year").agg(F.countDistinct(customer).alias("_n")).where(F.col("_n") >= least_customers)
    # One row for each calendar year.
    years = F.broadcast(common.select("_year", F.col("_year").alias("birth_year")))
    refs = {"event_ref": "id", "entity_ref": "aggregate_id", "customer_ref": "customer_id"}
    return rows.join(years, "_year", "left").select(
        *[keyed_hash(normalized_kind(c), secret).alias(name) for name, c in refs.items()], "type", "event_timestamp", "birth_year"
    )
