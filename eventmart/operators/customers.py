"""Customer dimension, facts, profiles and per-customer event analytics."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.audit import with_audit
from eventmart.functions.dates import age_breakdown, age_years, as_date, valid_date
from eventmart.functions.keys import customer_key_text, md5_key, murmur3_key
from eventmart.functions.text import normalized_kind
from eventmart.functions.times import epoch_seconds, utc_date
from eventmart.operators.events import ORDER_TYPES, PROFILE_TYPES
from eventmart.operators.ordered import hour_bucket, with_previous

SOURCE_LABEL = "Nested_Json"

# Total order of one customer's events: event time, then landing time, then id.
ORDER_KEY = ["event_timestamp", "received_at", "id"]


def customer_key(algo: str = "md5") -> Column:
    """Surrogate key column over customer_id, birthdate and name."""
    text = customer_key_text("customer_id", "birthdate", "name")
    if algo == "md5":
        return md5_key(text)
    if algo == "murmur3":
        return murmur3_key(text)
    raise ValueError(f"unknown key algorithm {algo!r}")


def customer_demographic(
    flat: DataFrame, as_of=None, run_ts=None, user: str = "etl", algo: str = "md5", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Customer dimension: one row per flat event with key, calendar age and audit.

    ``carry`` names input columns kept after the audit columns (such as a
    batch's landing date, used to partition the table).
    """
    ages = age_breakdown(valid_date("birthdate"), as_of)
    dim = flat.select(
        customer_key(algo).alias("customer_hash_key"),
        "name",
        "customer_id",
        "birthdate",
        ages["age_in_year"].alias("age_in_year"),
        ages["age_in_month"].alias("age_in_month"),
        ages["age_in_day"].alias("age_in_day"),
        *carry,
    )
    return _audited(dim, run_ts, user, carry)


def _audited(df: DataFrame, run_ts, user: str, carry: tuple[str, ...]) -> DataFrame:
    out = with_audit(df, run_ts, user, SOURCE_LABEL)
    return out.select(*[c for c in out.columns if c not in carry], *carry)


def aggregate_id_fact(flat: DataFrame, run_ts=None, user: str = "etl", carry: tuple[str, ...] = ()) -> DataFrame:
    """Factless fact linking each event's aggregate id to its customer payload."""
    return _audited(flat.select("aggregate_id", "name", "customer_id", "birthdate", *carry), run_ts, user, carry)


def id_fact(flat: DataFrame, run_ts=None, user: str = "etl", carry: tuple[str, ...] = ()) -> DataFrame:
    """Factless fact linking each event id to its customer payload."""
    return _audited(flat.select("id", "name", "customer_id", "birthdate", *carry), run_ts, user, carry)


def customer_surrogate_keys(nested: DataFrame, algo: str = "md5") -> DataFrame:
    """One row per distinct (customer_id, birthdate, name) seen in payloads, with its key.

    The triples are aggregated first and hashed once each, so the key (and the
    Murmur3 UDF when chosen) runs over distinct triples, not over events.
    """
    triples = (
        nested.where(F.col("data").isNotNull())
        .groupBy(
            F.col("data.customer_id").alias("customer_id"),
            F.col("data.birthdate").alias("birthdate"),
            F.col("data.name").alias("name"),
        )
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return triples.select("customer_id", "birthdate", "name", customer_key(algo).alias("customer_hash_key"), "events")


def _profile_events(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("type").isin(*PROFILE_TYPES) & F.col("customer_id").isNotNull())


def _latest_profile_struct() -> Column:
    ts = F.col("event_timestamp")
    return F.struct(
        ts.isNotNull().alias("has_time"),
        ts.alias("time"),
        F.col("received_at").alias("received_at"),
        F.col("id").alias("id"),
        F.col("name").alias("name"),
        F.col("birthdate").alias("birthdate"),
    )


def profile_state(flat: DataFrame) -> DataFrame:
    """Mergeable per-customer profile state: the latest profile event and its rank.

    The latest event is the greatest (has time, time, received_at, id); NULL
    times rank below every time. States merge by taking the greater again.
    """
    return _profile_events(flat).groupBy("customer_id").agg(F.max(_latest_profile_struct()).alias("latest"))


def latest_profile(flat: DataFrame) -> DataFrame:
    """Current profile per customer: name and birthdate of the latest profile event."""
    ts = F.col("event_timestamp")
    agg = _profile_events(flat).groupBy("customer_id").agg(
        F.max(_latest_profile_struct()).alias("_l"),
        F.min(F.when(F.col("type") == "customer_registered", ts)).alias("registered_at"),
        F.countDistinct("id").alias("profile_events"),
    )
    return agg.select(
        "customer_id",
        F.col("_l.name").alias("name"),
        F.col("_l.birthdate").alias("birthdate"),
        F.col("_l.time").alias("profile_time"),
        "registered_at",
        "profile_events",
    )


def profile_history(deduped: DataFrame) -> DataFrame:
    """Versions of each customer's (name, birthdate) with validity intervals.

    A version starts at the first profile event and at every event whose
    values differ from the previous event's; it ends where the next version
    starts. Both steps are ordered scans split by hour, so a customer with a
    very long profile history is spread over many tasks.
    """
    rows = _profile_events(deduped).where(F.col("event_timestamp").isNotNull()).select(
        "customer_id", "event_timestamp", "received_at", "id", "name", "birthdate"
    )
    hour = hour_bucket("event_timestamp")
    walked = with_previous(rows, "customer_id", hour, ORDER_KEY, ["name", "birthdate"])
    changed = (
        (F.col("seq") == 1)
        | ~F.col("name").eqNullSafe(F.col("prev_name"))
        | ~F.col("birthdate").eqNullSafe(F.col("prev_birthdate"))
    )
    starts = walked.where(changed).select("customer_id", "event_timestamp", "received_at", "id", "name", "birthdate")
    ends = with_previous(starts, "customer_id", hour, ORDER_KEY, ["event_timestamp"], descending=True)
    return ends.select(
        "customer_id",
        F.col("event_timestamp").alias("valid_from"),
        F.col("prev_event_timestamp").alias("valid_to"),
        F.col("prev_event_timestamp").isNull().alias("is_current"),
        "name",
        "birthdate",
    )


def customer_age_distribution(profiles: DataFrame, as_of=None) -> DataFrame:
    """Customers per age in whole years from their current profile (NULL when unknown)."""
    age = age_years(valid_date("birthdate"), as_of)
    return profiles.groupBy(age.alias("age_in_year")).agg(F.count(F.lit(1)).alias("customers"))


def birthdate_quality(nested_or_flat: DataFrame, as_of=None) -> DataFrame:
    """Each payload birthdate classed as valid, missing, malformed or future, with counts."""
    bd = F.col("birthdate")
    d = valid_date(bd)
    quality = (
        F.when(bd.isNull() | (F.trim(bd) == ""), F.lit("missing"))
        .when(d.isNull(), F.lit("malformed"))
        .when(d > as_date(as_of), F.lit("future"))
        .otherwise(F.lit("valid"))
    )
    return nested_or_flat.groupBy(quality.alias("quality")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("customers")
    )


def _timed_customer_events(deduped: DataFrame) -> DataFrame:
    return deduped.where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())


def customer_event_sequence(deduped: DataFrame) -> DataFrame:
    """Each customer's events numbered in time order, with whole seconds since the previous."""
    rows = _timed_customer_events(deduped)
    seq = with_previous(rows, "customer_id", hour_bucket("event_timestamp"), ORDER_KEY, ["event_timestamp"])
    gap = epoch_seconds("event_timestamp") - epoch_seconds("prev_event_timestamp")
    return seq.select("customer_id", "id", "type", "event_timestamp", "seq", gap.cast("long").alias("gap_seconds"))


def customer_sessions(deduped: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per customer: runs of events with no gap over ``gap_seconds``.

    Gaps compare exact times, so a gap of exactly ``gap_seconds`` stays in the
    session. Each event is tagged with the start of its session (the last
    session-opening event at or before it), then sessions are aggregated.

    The scan is split by (customer, hour). Inside an hour every event but the
    first knows whether it opens a session; the hour's first event depends on
    the previous active hour's last event. One small per-hour summary (first and
    last time, last locally known opening) walked per customer supplies both
    that answer and the session start carried in from earlier hours, so the
    events are shuffled once for the window and joined once with the summary.
    """
    limit = gap_seconds * 1_000_000
    rows = _timed_customer_events(deduped).withColumn("_day", hour_bucket("event_timestamp"))
    ts = F.col("event_timestamp")
    w_day = Window.partitionBy("customer_id", "_day").orderBy(*ORDER_KEY)
    prev = F.lag(ts).over(w_day)
    local = rows.select(
        "*",
        (F.row_number().over(w_day) == 1).alias("_first"),
        (F.unix_micros(ts) - F.unix_micros(prev) > limit).alias("_local_open"),
    )
    days = local.groupBy("customer_id", "_day").agg(
        F.min(ts).alias("_first_ts"),
        F.max(ts).alias("_last_ts"),
        F.max(F.when(F.col("_local_open"), ts)).alias("_last_local_open"),
    )
    w_walk = Window.partitionBy("customer_id").orderBy("_day")
    prev_last = F.lag("_last_ts").over(w_walk)
    first_opens = prev_last.isNull() | (F.unix_micros(F.col("_first_ts")) - F.unix_micros(prev_last) > limit)
    walked = days.select("customer_id", "_day", "_first_ts", "_last_local_open", first_opens.alias("_first_opens"))
    day_last_open = F.coalesce(F.col("_last_local_open"), F.when(F.col("_first_opens"), F.col("_first_ts")))
    carried = walked.select(
        "customer_id",
        "_day",
        "_first_opens",
        F.last(day_last_open, ignorenulls=True).over(w_walk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = local.join(carried, ["customer_id", "_day"])
    opens = F.when(F.col("_first"), F.col("_first_opens")).otherwise(F.coalesce(F.col("_local_open"), F.lit(False)))
    upto = w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = joined.withColumn("_opens", opens).withColumn(
        "session_start",
        F.coalesce(F.last(F.when(F.col("_opens"), ts), ignorenulls=True).over(upto), F.col("_carry")),
    )
    ord_id = F.when(F.col("aggregate_id").startswith("ord_"), F.col("aggregate_id"))
    return tagged.groupBy("customer_id", "session_start").agg(
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(ord_id).alias("orders"),
    )


def customer_activity_by_month(flat: DataFrame) -> DataFrame:
    """Per UTC month: active customers, newly registered customers and events."""
    rows = flat.where(F.col("event_timestamp").isNotNull() & F.col("customer_id").isNotNull())
    month = F.trunc(utc_date("event_timestamp"), "month")
    active = rows.groupBy(month.alias("month")).agg(
        F.countDistinct("customer_id").alias("active_customers"), F.count(F.lit(1)).alias("events")
    )
    first_reg = (
        rows.where(F.col("type") == "customer_registered")
        .groupBy("customer_id")
        .agg(F.min("event_timestamp").alias("_first"))
        .groupBy(F.trunc(utc_date("_first"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    joined = active.join(first_reg, "month", "left")
    return joined.select(
        "month", "active_customers", F.coalesce("new_customers", F.lit(0)).alias("new_customers"), "events"
    )


def cohort_retention(profiles: DataFrame, lifecycle: DataFrame, last_month: str) -> DataFrame:
    """Per registration month and months since then: the share of the cohort that placed an order.

    Every offset up to ``last_month`` has a row, with zero where nobody ordered.
    Orders are reduced to one row per customer and month before they meet the profiles.
    """
    last = F.to_date(F.lit(last_month))

    def month(ts: str) -> Column:
        return F.trunc(utc_date(ts), "month")

    def offset(end: Column) -> Column:
        return F.months_between(end, F.col("cohort_month")).cast("int")

    members = profiles.where(F.col("registered_at").isNotNull()).select("customer_id", month("registered_at").alias("cohort_month"))
    cohorts = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers")).where(F.col("cohort_month") <= last)
    grid = cohorts.withColumn("month_offset", F.explode(F.sequence(F.lit(0), offset(last))))
    ordered = lifecycle.where(F.col("accepted_at").isNotNull() & F.col("customer_id").isNotNull()).select("customer_id", month("accepted_at").alias("_month")).distinct()
    active = members.join(ordered, "customer_id").groupBy("cohort_month", offset(F.col("_month")).alias("month_offset")).agg(F.count(F.lit(1)).alias("_active"))
    rows = grid.join(active, ["cohort_month", "month_offset"], "left").withColumn("active_customers", F.coalesce("_active", F.lit(0)))
    return rows.select("cohort_month", "month_offset", "customers", "active_customers", (F.col("active_customers") / F.col("customers")).alias("retention"))


def merge_candidates(clusters: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per cluster of at least two ids: all ids, and the names on their profiles."""
    several = clusters.where(F.col("cluster_size") > 1)
    named = profiles.select(normalized_kind("customer_id").alias("customer_id"), "name", F.lit(1).alias("_profile"))
    return (
        several.join(named, "customer_id", "left")
        .groupBy("cluster_id", "cluster_size")
        .agg(
            F.sort_array(F.collect_set("customer_id")).alias("customer_ids"),
            F.count("_profile").alias("profiles"),
            F.sort_array(F.collect_set("name")).alias("names"),
        )
    )


def orphan_order_customers(flat: DataFrame) -> DataFrame:
    """Customers referenced by order events but never registered, with order counts.

    Order events are aggregated per customer before the anti-join, so both
    sides of the join have one row per customer.
    """
    per_customer = (
        flat.where(F.col("type").isin(*ORDER_TYPES) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("aggregate_id").alias("orders"), F.min("event_timestamp").alias("first_event_time"))
    )
    registered = flat.where(F.col("type") == "customer_registered").select("customer_id").distinct()
    return per_customer.join(registered, "customer_id", "left_anti")


def heavy_customers(flat: DataFrame, top: int = 10) -> DataFrame:
    """Customers ranked in the top ``top`` by events, ties at the last place included.

    Only the ``top`` largest distinct event counts can reach the top ranks, so
    ranks are computed on at most ``top`` values (a distributed top-k) and
    joined back; no task ever holds all customers.
    """
    counts = flat.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"))
    total = flat.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    values = counts.groupBy("events").agg(F.count(F.lit(1)).alias("_customers")).orderBy(F.desc("events")).limit(top)
    w = Window.orderBy(F.desc("events")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select("events", (F.coalesce(F.sum("_customers").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    ranks = ranks.where(F.col("rank") <= top)
    top_rows = counts.join(F.broadcast(ranks), "events").withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return top_rows.select("customer_id", "events", "rank", (F.col("events") / F.col("_total")).alias("share"))
