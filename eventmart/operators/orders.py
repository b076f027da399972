"""Order summaries: completion time, lifecycle, status, anomalies and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.audit import as_timestamp
from eventmart.functions.dates import age_years, as_date, valid_date
from eventmart.functions.times import elapsed_time, epoch_seconds, utc_date
from eventmart.functions.keys import customer_key_text, md5_key
from eventmart.operators.events import MICROS_PER_SECOND, ORDER_TYPES, micros_between
from eventmart.operators.ordered import hour_bucket, with_last_marked, with_previous

COMPLETION_TYPES = ("order_accepted", "order_fulfilled")


def order_completion(flat: DataFrame) -> DataFrame:
    """Per order, the span between its first and last accepted-or-fulfilled event.

    The earliest time is reported as the accepted time and the latest as the
    fulfilled time, whichever kinds they are, so an unfulfilled order spans 0
    seconds. Seconds are the difference of whole epoch seconds; minutes and
    hours are whole totals, not remainders. Rows are sorted by order id.
    """
    return completion_columns(completion_spans(flat)).orderBy("aggregate_id")


def completion_table(spans: DataFrame) -> DataFrame:
    """The rows of ``order_completion`` for a stored table, from one span for each order.

    They are sorted by order id within each file only, which spares a shuffle of all orders.
    """
    return completion_columns(spans).sortWithinPartitions("aggregate_id")


def widest_spans(spans: DataFrame) -> DataFrame:
    """One span for each order, from the spans of separate parts of its events."""
    return spans.groupBy("aggregate_id").agg(
        F.min("order_accepted_time").alias("order_accepted_time"), F.max("order_fulfilled_time").alias("order_fulfilled_time")
    )


def completion_spans(flat: DataFrame, *parts: str) -> DataFrame:
    """Earliest and latest accepted-or-fulfilled event of each order, within each value of the columns ``parts``."""
    return (
        flat.where(F.col("type").isin(*COMPLETION_TYPES))
        .groupBy(*parts, "aggregate_id")
        .agg(
            F.min("event_timestamp").alias("order_accepted_time"),
            F.max("event_timestamp").alias("order_fulfilled_time"),
        )
    )


def completion_columns(spans: DataFrame) -> DataFrame:
    """The summary columns of per-order (earliest, latest) time spans."""
    took = elapsed_time("order_accepted_time", "order_fulfilled_time")
    return spans.select(
        "order_accepted_time",
        "order_fulfilled_time",
        took["minutes"].alias("order_completion_in_min"),
        took["seconds"].alias("order_completion_in_sec"),
        took["hours"].alias("order_completion_in_hr"),
        "aggregate_id",
    )


def cancellations_by_age(flat: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Cancellation events per age in whole years at ``as_of``.

    The birthdate is the cancellation event's own payload; events without a
    valid one form the NULL group.
    """
    cancelled = flat.where(F.col("type") == "order_cancelled")
    age = age_years(valid_date("birthdate"), as_of)
    return cancelled.groupBy(age.alias("age_in_year")).agg(F.count(F.lit(1)).alias("cancelled_count"))


def cancellations_by_birthdate(flat: DataFrame, *parts: str) -> DataFrame:
    """Cancellation events per birthdate (NULL if not valid), within each value of the columns ``parts``."""
    cancelled = flat.where(F.col("type") == "order_cancelled")
    return cancelled.groupBy(*parts, valid_date("birthdate").alias("born_on")).agg(F.count(F.lit(1)).alias("cancelled_count"))


def cancellations_by_age_from_counts(counts: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """``cancellations_by_age`` from counts per birthdate, which hold for any ``as_of``."""
    age = age_years(F.col("born_on"), as_of)
    return counts.groupBy(age.alias("age_in_year")).agg(F.sum("cancelled_count").alias("cancelled_count"))


def cancellations_by_age_at_event(flat: DataFrame) -> DataFrame:
    """Cancellation events per age in whole years on the day of the cancellation."""
    cancelled = flat.where(F.col("type") == "order_cancelled")
    age = age_years(valid_date("birthdate"), F.to_date("event_timestamp"))
    return cancelled.groupBy(age.alias("age_in_year")).agg(F.count(F.lit(1)).alias("cancelled_count"))


def _earliest_of(kind: str) -> Column:
    return F.min(F.when(F.col("type") == kind, F.col("event_timestamp")))


def order_state(flat: DataFrame, part: Column | None = None) -> DataFrame:
    """Mergeable per-order state: earliest time per kind and the customer pick.

    Every field is a minimum, so states of disjoint batches combine by taking
    minimums again; that is what lets the lifecycle table be updated batch by
    batch. With ``part`` an order has one state for each of its values.
    """
    ts = F.col("event_timestamp")
    customer_pick = F.when(
        F.col("customer_id").isNotNull(),
        F.struct(ts.isNull().alias("no_time"), ts.alias("time"), F.col("id").alias("id"), F.col("customer_id").alias("customer_id")),
    )
    return (
        flat.where(F.col("type").isin(*ORDER_TYPES))
        .groupBy("aggregate_id", *([] if part is None else [part]))
        .agg(
            _earliest_of("order_accepted").alias("accepted_at"),
            _earliest_of("order_fulfilled").alias("fulfilled_at"),
            _earliest_of("order_cancelled").alias("cancelled_at"),
            F.min(customer_pick).alias("customer_pick"),
        )
    )


def merge_order_states(states: DataFrame) -> DataFrame:
    """Combine several state rows of the same order into one."""
    return states.groupBy("aggregate_id").agg(
        F.min("accepted_at").alias("accepted_at"),
        F.min("fulfilled_at").alias("fulfilled_at"),
        F.min("cancelled_at").alias("cancelled_at"),
        F.min("customer_pick").alias("customer_pick"),
    )


def lifecycle_from_state(state: DataFrame, *carry: str) -> DataFrame:
    """The published lifecycle row of an order state, after the columns in ``carry``."""
    fulfil = epoch_seconds("fulfilled_at") - epoch_seconds("accepted_at")
    status = (
        F.when(F.col("cancelled_at").isNotNull(), F.lit("cancelled"))
        .when(F.col("fulfilled_at").isNotNull(), F.lit("fulfilled"))
        .otherwise(F.lit("open"))
    )
    return state.select(
        *carry,
        "aggregate_id",
        F.col("customer_pick.customer_id").alias("customer_id"),
        "accepted_at",
        "fulfilled_at",
        "cancelled_at",
        fulfil.cast("long").alias("fulfil_seconds"),
        status.alias("status"),
    )


def order_lifecycle(flat: DataFrame) -> DataFrame:
    """Per order: accepted, fulfilled and cancelled times, customer, duration, status."""
    return lifecycle_from_state(order_state(flat))


def order_current_status(flat: DataFrame) -> DataFrame:
    """Latest order event per order by event time (then received_at, then id)."""
    ts = F.col("event_timestamp")
    rows = flat.where(F.col("type").isin(*ORDER_TYPES) & ts.isNotNull())
    latest = F.max(F.struct(ts.alias("t"), F.col("received_at").alias("r"), F.col("id").alias("i"), F.col("type").alias("k")))
    return rows.groupBy("aggregate_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("event_count")).select(
        "aggregate_id",
        F.col("_l.k").alias("current_type"),
        F.col("_l.t").alias("status_time"),
        "event_count",
    )


def open_orders_aging(lifecycle: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """Orders accepted but neither fulfilled nor cancelled, with whole days open."""
    ref = as_timestamp(as_of)
    open_ = lifecycle.where(
        F.col("accepted_at").isNotNull() & F.col("fulfilled_at").isNull() & F.col("cancelled_at").isNull()
    )
    micros = F.unix_micros(ref) - F.unix_micros(F.col("accepted_at"))
    return open_.select(
        "aggregate_id",
        "customer_id",
        "accepted_at",
        F.floor(micros / (86400 * MICROS_PER_SECOND)).alias("days_open"),
    )


def order_sequence_anomalies(flat: DataFrame) -> DataFrame:
    """One row per order and broken rule of its event history."""
    t = F.col("type")
    per_order = (
        flat.where(t.isin(*ORDER_TYPES))
        .groupBy("aggregate_id")
        .agg(
            F.countDistinct(F.when(t == "order_accepted", F.col("id"))).alias("accepts"),
            F.count_if(t == "order_fulfilled").alias("fulfils"),
            F.count_if(t == "order_cancelled").alias("cancels"),
            _earliest_of("order_accepted").alias("first_accept"),
            _earliest_of("order_fulfilled").alias("first_fulfil"),
        )
    )
    anomalies = F.array(
        F.when(F.col("accepts") == 0, F.lit("no_accept")),
        F.when(F.col("accepts") > 1, F.lit("multi_accept")),
        F.when(F.col("first_fulfil") < F.col("first_accept"), F.lit("fulfil_before_accept")),
        F.when((F.col("fulfils") > 0) & (F.col("cancels") > 0), F.lit("fulfilled_and_cancelled")),
    )
    return per_order.select("aggregate_id", F.explode(F.array_compact(anomalies)).alias("anomaly"))


def order_event_gaps(deduped: DataFrame) -> DataFrame:
    """Per order event, the previous event's kind and the whole seconds since it.

    The walk per order is split by hour, so even an order with an unusually
    long history is spread over several tasks.
    """
    ts = F.col("event_timestamp")
    rows = deduped.where(F.col("aggregate_id").startswith("ord_") & ts.isNotNull())
    walked = with_previous(
        rows, "aggregate_id", hour_bucket(ts), ["event_timestamp", "received_at", "id"], ["type", "event_timestamp"]
    )
    return walked.select(
        "aggregate_id",
        "id",
        "type",
        "event_timestamp",
        F.col("prev_type"),
        (epoch_seconds(ts) - epoch_seconds(F.col("prev_event_timestamp"))).cast("long").alias("gap_seconds"),
    )


def customer_order_summary(lifecycle: DataFrame) -> DataFrame:
    """Per customer: orders by status and first and last acceptance time."""
    s = F.col("status")
    return (
        lifecycle.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(s == "fulfilled").alias("fulfilled"),
            F.count_if(s == "cancelled").alias("cancelled"),
            F.count_if(s == "open").alias("open_orders"),
            F.min("accepted_at").alias("first_accepted_at"),
            F.max("accepted_at").alias("last_accepted_at"),
        )
    )


def cancellation_rate_by_age(
    lifecycle: DataFrame, profiles: DataFrame, as_of: dt.date | str | Column | None = None
) -> DataFrame:
    """Share of orders cancelled per customer age, age from the latest profile.

    Orders are first counted per customer, so the join with profiles is one row
    per customer on each side and a customer with many orders adds no skew.
    """
    per_customer = lifecycle.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status") == "cancelled").alias("cancelled")
    )
    birth = profiles.select("customer_id", valid_date("birthdate").alias("_birth"))
    joined = per_customer.join(birth, "customer_id", "left")
    by_age = joined.groupBy(age_years("_birth", as_of).alias("age_in_year")).agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("cancelled").cast("long").alias("cancelled")
    )
    return by_age.withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))


def fulfilment_time_quantiles(lifecycle: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of accept-to-fulfil seconds over fulfilled orders.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the rank
    error is at most n / accuracy without sorting all durations.
    """
    fulfilled = lifecycle.where(F.col("fulfil_seconds").isNotNull() & (F.col("fulfil_seconds") >= 0))
    qs = list(quantiles)
    agg = fulfilled.agg(
        F.percentile_approx("fulfil_seconds", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("orders")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("seconds"))
    return agg.select(F.explode(pairs).alias("_p"), "orders").select(
        F.col("_p.q").cast("double").alias("q"), F.col("_p.seconds").cast("long").alias("seconds"), "orders"
    )


def monthly_order_outcomes(lifecycle: DataFrame) -> DataFrame:
    """Per UTC month of acceptance: orders by final status, cancellation rate and
    the average accept-to-fulfil seconds of fulfilled orders (reversed pairs left out)."""
    s = F.col("status")
    ok_fulfil = F.when((s == "fulfilled") & (F.col("fulfil_seconds") >= 0), F.col("fulfil_seconds"))
    return (
        lifecycle.where(F.col("accepted_at").isNotNull())
        .groupBy(F.trunc(F.to_date("accepted_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(s == "fulfilled").alias("fulfilled"),
            F.count_if(s == "cancelled").alias("cancelled"),
            F.count_if(s == "open").alias("open_orders"),
            F.avg(ok_fulfil).alias("avg_fulfil_seconds"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))
    )


def order_fact(lifecycle: DataFrame, history: DataFrame) -> DataFrame:
    """One row per order with the key and age of its customer's profile when it was accepted.

    Orders and profile versions are merged into one stream per customer, in
    which each order takes the version begun last before it. No order is paired
    with every version, and a customer with very many orders is split by hour.
    Orders without a customer, an acceptance time or a fitting version keep NULLs.
    """
    # A version that ended as it began was never in force.
    versions = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).select(
        F.concat(F.lit("customer "), "customer_id").alias("_who"),
        F.col("valid_from").alias("_at"),
        F.lit(0).alias("_is_order"),
        F.struct("valid_from", "customer_id", "birthdate", "name").alias("_version"),
    )
    # Orders of unknown customers stay apart, so that they do not meet in one group.
    who = F.coalesce(F.concat(F.lit("customer "), "customer_id"), F.concat(F.lit("order "), "aggregate_id"))
    orders = lifecycle.select("*", who.alias("_who"), F.col("accepted_at").alias("_at"), F.lit(1).alias("_is_order"))
    stream = orders.unionByName(versions, allowMissingColumns=True)
    tagged = with_last_marked(stream, "_who", hour_bucket("_at"), ["_at", "_is_order", "aggregate_id"], F.col("_version"), "_profile")
    p = F.col("_profile")
    key = md5_key(customer_key_text(p["customer_id"], p["birthdate"], p["name"]))
    return tagged.where(F.col("_is_order") == 1).select(
        "aggregate_id",
        "customer_id",
        F.when(p.isNotNull(), key).alias("customer_hash_key"),
        p["valid_from"].alias("profile_valid_from"),
        age_years(valid_date(p["birthdate"]), utc_date("accepted_at")).alias("age_in_year"),
        "accepted_at",
        "fulfil_seconds",
        "status",
    )


def changed_orders(flat: DataFrame, before: Column) -> DataFrame:
    """Lifecycle rows that differ from those over the events ``before`` alone, marked insert or update.

    Both states come from one pass: each order is summed up once over its older
    and once over its newer events, and the two are merged.
    """
    fields = ["accepted_at", "fulfilled_at", "cancelled_at", "customer_pick"]
    parts = order_state(flat, before.alias("_old"))
    both = parts.groupBy("aggregate_id").agg(
        *[F.min(c).alias(c) for c in fields],
        F.max(F.when(F.col("_old"), F.struct(*fields))).alias("_before"),
    )
    # Status and duration follow from these.
    pairs = [(F.col(c), F.col(f"_before.{c}")) for c in fields[:3]] + [(F.col("customer_pick.customer_id"), F.col("_before.customer_pick.customer_id"))]
    same = F.lit(True)
    for now, then in pairs:
        same = same & now.eqNullSafe(then)
    change = F.when(F.col("_before").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    changed = both.withColumn("change", change).where(F.col("change").isNotNull())
    return lifecycle_from_state(changed, "change")


def daily_order_backlog(lifecycle: DataFrame, last_day: dt.date | str) -> DataFrame:
    """Per UTC date up to ``last_day``: orders accepted, orders closed and orders open at its end.

    An order closes when it is fulfilled or cancelled, though never before it is
    accepted. Each order adds at most two counts to its days; the running balance
    is over calendar days, not over orders.
    """
    end = F.least("fulfilled_at", "cancelled_at")
    closed_at = F.when(end.isNotNull(), F.greatest("accepted_at", end))
    moves = F.array(F.struct(utc_date("accepted_at").alias("day"), F.lit(1).alias("in")), F.struct(utc_date(closed_at).alias("day"), F.lit(0).alias("in")))
    last = as_date(last_day)
    counts = (
        lifecycle.where(F.col("accepted_at").isNotNull())
        .select(F.explode(moves).alias("_m"))
        .select("_m.*")
        .where(F.col("day") <= last)
        .groupBy("day")
        .agg(F.sum("in").alias("accepted"), F.sum(1 - F.col("in")).alias("closed"))
    )
    days = counts.agg(F.min("day").alias("_first")).select(F.explode(F.sequence("_first", last)).alias("day"))
    filled = days.join(counts, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accepted", "closed")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("open_orders", F.sum(F.col("accepted") - F.col("closed")).over(so_far))


def late_event_impact(flat: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per landing day with late events: how many there were and which order summaries they changed.

    A day's late events of an order are compared with all its events that landed
    earlier or on time. Orders are first summed up by landing day, so the
    comparison walks over days, not events.
    """
    ts = F.col("event_timestamp")
    late = F.coalesce(micros_between(ts, F.col("received_at")) > threshold_seconds * MICROS_PER_SECOND, F.lit(False))
    on_time = F.when(~late, ts)
    days = (
        flat.where(F.col("type").isin(*COMPLETION_TYPES))
        .groupBy("aggregate_id", utc_date("received_at").alias("landing_date"))
        .agg(
            F.count_if(late).alias("late_rows"),
            F.bool_or(~late).alias("has_other"),
            F.min(on_time).alias("low"),
            F.max(on_time).alias("high"),
            F.min(F.when(late, ts)).alias("late_low"),
            F.max(F.when(late, ts)).alias("late_high"),
        )
    )
    earlier = Window.partitionBy("aggregate_id").orderBy("landing_date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        "landing_date",
        "late_rows",
        "late_low",
        "late_high",
        (F.col("has_other") | (F.count(F.lit(1)).over(earlier) > 0)).alias("known"),
        F.least("low", F.min(F.least("low", "late_low")).over(earlier)).alias("low"),
        F.greatest("high", F.max(F.greatest("high", "late_high")).over(earlier)).alias("high"),
    ).where(F.col("late_rows") > 0)
    # Without any earlier time the summary had only NULLs, and a late time fills it.
    moved = F.col("low").isNull() | (F.col("late_low") < F.col("low")) | (F.col("late_high") > F.col("high"))
    changed, added = F.col("known") & moved, ~F.col("known")
    return known.groupBy("landing_date").agg(
        F.sum("late_rows").alias("late_rows"),
        F.count_if(changed).alias("changed_orders"),
        F.count_if(added).alias("added_orders"),
        F.min(F.when(changed | added, F.col("late_low"))).alias("oldest_event_time"),
    )


def fulfilment_probability(lifecycle: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Chance that an order is open, fulfilled or cancelled after each hour since it was accepted.

    Orders still open at ``as_of`` count as at risk for as long as they were
    observed, so recent orders do not make fulfilment look slow. Orders are first
    counted by hour; the running products are over hours.
    """
    ref = as_timestamp(as_of)
    end = F.least("fulfilled_at", "cancelled_at")
    ended = end.isNotNull() & (end < ref)
    outcome = F.when(ended, F.when(end == F.col("cancelled_at"), F.lit("cancelled")).otherwise(F.lit("fulfilled")))
    hours = F.floor(micros_between(F.col("accepted_at"), F.when(ended, end).otherwise(ref)) / (3600 * MICROS_PER_SECOND))
    counts = (
        lifecycle.where((F.col("accepted_at") < ref) & (end.isNull() | (end >= F.col("accepted_at"))))
        .select(hours.alias("hour"), outcome.alias("outcome"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col("outcome") == k).alias(k) for k in ("fulfilled", "cancelled")])
    )
    later = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = counts.withColumn("at_risk", F.sum("orders").over(later)).where(F.col("fulfilled") + F.col("cancelled") > 0)
    by_hour = Window.orderBy("hour")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("p_open", F.product(1 - (F.col("fulfilled") + F.col("cancelled")) / F.col("at_risk")).over(so_far))
    before = F.coalesce(F.lag("p_open").over(by_hour), F.lit(1.0))
    rows = rows.withColumns({f"_{k}": F.col(k) / F.col("at_risk") * before for k in ("fulfilled", "cancelled")})
    return rows.select(
        "hour", "at_risk", "fulfilled", "cancelled", "p_open", F.sum("_fulfilled").over(so_far).alias("p_fulfilled"), F.sum("_cancelled").over(so_far).alias("p_cancelled")
    )
