"""Email-campaign measures and the per-campaign report.

Responses are deduplicated by ``response_id`` through distinct counts; copies of
a response are identical rows, so minimums and maximums are unaffected by them.
Distinct counts shuffle by (group, value) pairs after a map-side pass, so the
two campaigns that hold a large share of all responses do not pile into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.audit import with_audit
from eventmart.functions.text import normalized_kind, parse_int32
from eventmart.functions.times import utc_date, week_start
from eventmart.operators.events import MICROS_PER_SECOND

SOURCE_LABEL = "Email Campaign"


def with_kind(responses: DataFrame) -> DataFrame:
    return responses.withColumn("kind", normalized_kind("response_type"))


def _day(c: str = "response_ts") -> Column:
    return utc_date(c)


def campaign_sends(responses: DataFrame) -> DataFrame:
    """Per campaign: distinct sends and first and last send date."""
    sent = with_kind(responses).where(F.col("kind") == "sent")
    return sent.groupBy("campaign_id").agg(
        F.countDistinct("response_id").alias("number_of_campaigns_transferred"),
        F.min(_day()).alias("date_first_campaign_sent_with_campaign_name"),
        F.max(_day()).alias("date_last_campaign_sent_with_campaign_name"),
    )


def campaign_response_summary(responses: DataFrame) -> DataFrame:
    """Per campaign: first and last open, click and unsubscribe date, and unsubscribes."""
    rows = with_kind(responses).where(F.col("kind").isin("open", "click", "unsubscribe"))
    aggs = []
    for kind in ("open", "click", "unsubscribe"):
        d = F.when(F.col("kind") == kind, _day())
        aggs += [F.min(d).alias(f"first_date_of_{kind}"), F.max(d).alias(f"last_date_of_{kind}")]
    aggs.append(F.countDistinct(F.when(F.col("kind") == "unsubscribe", F.col("response_id"))).alias("total_number_of_unsubscribe"))
    return rows.groupBy("campaign_id").agg(*aggs)


def campaign_weekly_avg(responses: DataFrame) -> DataFrame:
    """Per campaign and kind (open, click): responses per active week.

    Weeks start on Monday; only weeks with at least one response of the kind
    count.
    """
    rows = with_kind(responses).where(F.col("kind").isin("open", "click") & F.col("response_ts").isNotNull())
    return rows.groupBy("campaign_id", "kind").agg(
        (F.countDistinct("response_id") / F.countDistinct(week_start(_day()))).alias("avg_per_week")
    )


def latest_runs(runs: DataFrame, keys: tuple[str, ...] = ("client", "brand")) -> DataFrame:
    """The load run with the largest batch id for each combination of ``keys``, with stage times as ints."""
    last = runs.groupBy(*keys).agg(F.max_by(F.struct(*runs.columns), F.col("batch_id")).alias("_r")).select("_r.*")
    return last.withColumns({c: parse_int32(c) for c in ("raw_copy_time", "spark_processing_time", "sql_copy_time")})


RUN_COLUMNS = ["brand_id", "load_type", "raw_copy_time", "spark_processing_time", "sql_copy_time", "adls_lg_path", "sql_table_name"]


def campaign_measures(responses: DataFrame) -> DataFrame:
    """Per campaign with a send: all measures of the report, from one pass over the responses.

    Opens and clicks without a time belong to no week and do not count.
    """
    kind, timed = F.col("kind"), F.col("response_ts").isNotNull()
    by_kind = (
        with_kind(responses)
        .where(kind.isin("sent", "open", "click", "unsubscribe"))
        .groupBy("campaign_id", "kind")
        .agg(
            F.countDistinct(F.when(timed | kind.isin("sent", "unsubscribe"), F.col("response_id"))).alias("n"),
            F.countDistinct(week_start(_day())).alias("weeks"),
            F.min(_day()).alias("first"),
            F.max(_day()).alias("last"),
        )
    )

    def of(k: str, c: str) -> Column:
        return F.max(F.when(kind == k, F.col(c)))

    aggs = [
        of("sent", "n").alias("number_of_campaigns_transferred"),
        of("sent", "first").alias("date_first_campaign_sent_with_campaign_name"),
        of("sent", "last").alias("date_last_campaign_sent_with_campaign_name"),
        F.coalesce(of("unsubscribe", "n"), F.lit(0)).alias("total_number_of_unsubscribe"),
    ]
    for k in ("open", "click"):
        aggs.append(F.coalesce(F.try_divide(of(k, "n"), of(k, "weeks")), F.lit(0.0)).alias(f"total_number_of_{k}_per_week"))
    for k in ("open", "click", "unsubscribe"):
        aggs += [of(k, "first").alias(f"first_date_of_{k}"), of(k, "last").alias(f"last_date_of_{k}")]
    return by_kind.groupBy("campaign_id").agg(*aggs).where(F.col("number_of_campaigns_transferred").isNotNull())


#: Columns of the report and their types.
REPORT_SCHEMA = {
    "brand_id": "long",
    "load_type": "string",
    "raw_copy_time": "int",
    "spark_processing_time": "int",
    "sql_copy_time": "int",
    "adls_lg_path": "string",
    "sql_table_name": "string",
    "number_of_campaigns_transferred": "long",
    "date_first_campaign_sent_with_campaign_name": "date",
    "date_last_campaign_sent_with_campaign_name": "date",
    "campaign_name": "string",
    "campaign_id": "long",
    "total_number_of_open_per_week": "double",
    "first_date_of_open": "date",
    "last_date_of_open": "date",
    "total_number_of_click_per_week": "double",
    "first_date_of_click": "date",
    "last_date_of_click": "date",
    "total_number_of_unsubscribe": "long",
    "first_date_of_unsubscribe": "date",
    "last_date_of_unsubscribe": "date",
    "etl_created_date": "timestamp",
    "etl_updated_date": "timestamp",
    "etl_created_by": "string",
    "etl_updated_by": "string",
    "etl_batch_id": "long",
    "etl_source": "string",
}
REPORT_COLUMNS = list(REPORT_SCHEMA)


def tenant_campaign_stats(responses: DataFrame, dim: DataFrame, runs: DataFrame, run_ts=None, user: str = "etl") -> DataFrame:
    """The per-campaign report after the client and brand that each row belongs to.

    Sends are inner-joined to the dimension (a campaign missing from either is
    dropped; a repeated dimension id repeats the row); missing measures are 0.
    Run columns come from the latest load run of the campaign's client and
    brand. Responses are aggregated to one row per campaign before any join.
    """
    run = latest_runs(runs).withColumnsRenamed({"lg_path": "adls_lg_path", "batch_id": "etl_batch_id"})
    report = (
        campaign_measures(responses)
        .join(dim.select("campaign_id", "campaign_name", "client", "brand"), "campaign_id")
        .join(run.select("client", "brand", *RUN_COLUMNS, "etl_batch_id"), ["client", "brand"], "left")
    )
    return with_audit(report, run_ts, user, SOURCE_LABEL).select("client", "brand", *REPORT_COLUMNS)


def campaign_stats(responses: DataFrame, dim: DataFrame, runs: DataFrame, run_ts=None, user: str = "etl") -> DataFrame:
    """The per-campaign report: sends, weekly opens and clicks, unsubscribes, run and audit columns."""
    return tenant_campaign_stats(responses, dim, runs, run_ts, user).select(*REPORT_COLUMNS)


def run_metadata(runs: DataFrame) -> DataFrame:
    """Load runs with stage times parsed to ints and the load type lower-cased."""
    times = {c: parse_int32(c) for c in ("raw_copy_time", "spark_processing_time", "sql_copy_time")}
    total = times["raw_copy_time"].cast("long") + times["spark_processing_time"].cast("long") + times["sql_copy_time"].cast("long")
    return runs.select(
        "batch_id",
        "client",
        "brand",
        "brand_id",
        "delta_folder",
        F.lower("load_type").alias("load_type"),
        *[v.alias(k) for k, v in times.items()],
        total.alias("total_time"),
        "started_at",
    )


def campaign_funnel(responses: DataFrame) -> DataFrame:
    """Per campaign: sent recipients and how many of them opened, clicked, unsubscribed."""
    k = F.col("kind")
    per_recipient = (
        with_kind(responses)
        .groupBy("campaign_id", "recipient_id")
        .agg(
            F.bool_or(k == "sent").alias("_sent"),
            F.bool_or(k == "open").alias("_open"),
            F.bool_or(k == "click").alias("_click"),
            F.bool_or(k == "unsubscribe").alias("_unsub"),
        )
        .where(F.col("_sent"))
    )
    funnel = per_recipient.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("recipients_sent"),
        F.count_if(F.col("_open")).alias("opened"),
        F.count_if(F.col("_click")).alias("clicked"),
        F.count_if(F.col("_unsub")).alias("unsubscribed"),
    )
    return funnel.select(
        "*",
        (F.col("opened") / F.col("recipients_sent")).alias("open_rate"),
        (F.col("clicked") / F.col("recipients_sent")).alias("click_rate"),
    )


def recipient_suppression_list(responses: DataFrame) -> DataFrame:
    """Recipients who unsubscribed, per client and brand, with their first unsubscribe."""
    rows = with_kind(responses).where(F.col("kind").isin("unsubscribe", "unsubscribed"))
    return rows.groupBy("client", "brand", "recipient_id").agg(
        F.min("response_ts").alias("first_unsubscribed_at"),
        F.countDistinct("campaign_id").alias("campaigns"),
        F.max("customer_id").alias("customer_id"),
    )


ENGAGEMENT_KINDS = {"sent": "sent", "open": "opens", "click": "clicks", "unsubscribe": "unsubscribes"}


def campaign_weekly_engagement(responses: DataFrame) -> DataFrame:
    """Per campaign and week: sends, opens, clicks and unsubscribes side by side."""
    rows = (
        with_kind(responses)
        .where(F.col("kind").isin(*ENGAGEMENT_KINDS) & F.col("response_ts").isNotNull())
        .select("campaign_id", week_start(_day()).alias("week_start"), "kind", "response_id")
        .distinct()
    )
    return rows.groupBy("campaign_id", "week_start").agg(
        *[F.count_if(F.col("kind") == k).alias(name) for k, name in ENGAGEMENT_KINDS.items()]
    )


def campaign_response_rollup(responses: DataFrame) -> DataFrame:
    """Responses and recipients by (client, brand, kind), client, kind and in total."""
    rows = with_kind(responses)
    grouped = rows.groupingSets(
        [["client", "brand", "kind"], ["client"], ["kind"], []], "client", "brand", "kind"
    ).agg(
        F.countDistinct("response_id").alias("responses"),
        F.countDistinct("recipient_id").alias("recipients"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("client_brand_kind"))
        .when(F.col("_gid") == 3, F.lit("client"))
        .when(F.col("_gid") == 6, F.lit("kind"))
        .otherwise(F.lit("total"))
    )
    return grouped.select(level.alias("level"), "client", "brand", "kind", "responses", "recipients")


def campaign_dim_conflicts(dim: DataFrame, responses: DataFrame) -> DataFrame:
    """Campaign ids repeated in the dimension or referenced by responses but missing from it."""
    dim_counts = dim.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("dim_rows"))
    resp_counts = responses.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("responses"))
    joined = dim_counts.join(resp_counts, "campaign_id", "full_outer")
    issue = F.when(F.col("dim_rows") > 1, F.lit("duplicate")).when(
        F.col("dim_rows").isNull() & F.col("responses").isNotNull(), F.lit("missing")
    )
    return joined.select(
        "campaign_id",
        issue.alias("issue"),
        F.coalesce("dim_rows", F.lit(0)).alias("dim_rows"),
        F.coalesce("responses", F.lit(0)).alias("responses"),
    ).where(F.col("issue").isNotNull())


def tenant_batch_reconciliation(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Load runs against landed response batches per tenant and delta folder."""
    keys = ["client", "brand", "delta_folder"]
    run_counts = runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("runs"))
    resp_counts = responses.groupBy(*keys).agg(F.count(F.lit(1)).alias("responses"))
    joined = run_counts.join(resp_counts, keys, "full_outer").select(
        *keys, F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce("responses", F.lit(0)).alias("responses")
    )
    status = (
        F.when(F.col("runs") == 0, F.lit("no_run"))
        .when(F.col("responses") == 0, F.lit("no_data"))
        .when(F.col("runs") > 1, F.lit("rerun"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("status", status)


def campaign_open_latency(responses: DataFrame) -> DataFrame:
    """Per campaign: exact median and maximum seconds from first send to first open.

    The median is found on (latency, count) pairs per campaign: latencies are
    whole seconds, so even the largest campaign has few distinct values next to
    its number of recipients, and a window over those pairs picks the value at
    position ceil(n / 2).
    """
    rows = with_kind(responses).where(F.col("response_ts").isNotNull())
    firsts = rows.groupBy("campaign_id", "recipient_id").agg(
        F.min(F.when(F.col("kind") == "sent", F.col("response_ts"))).alias("_sent"),
        F.min(F.when(F.col("kind") == "open", F.col("response_ts"))).alias("_open"),
    )
    micros = F.unix_micros(F.col("_open")) - F.unix_micros(F.col("_sent"))
    pairs = firsts.where(F.col("_sent").isNotNull() & F.col("_open").isNotNull()).select(
        "campaign_id", F.floor(micros / MICROS_PER_SECOND).alias("latency")
    ).where(F.col("latency") >= 0)
    values = pairs.groupBy("campaign_id", "latency").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy("campaign_id")
    w_cum = Window.partitionBy("campaign_id").orderBy("latency").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.select(
        "campaign_id",
        "latency",
        F.sum("_n").over(w_cum).alias("_cum"),
        F.sum("_n").over(w_all).alias("recipients"),
        F.max("latency").over(w_all).alias("max_seconds"),
    )
    target = F.ceil(F.col("recipients") / 2)
    return (
        ranked.where(F.col("_cum") >= target)
        .groupBy("campaign_id")
        .agg(
            F.first("recipients").cast("long").alias("recipients"),
            F.min("latency").alias("median_seconds"),
            F.first("max_seconds").alias("max_seconds"),
        )
    )


def campaign_order_attribution(lifecycle: DataFrame, responses: DataFrame, window_seconds: int = 7 * 86400) -> DataFrame:
    """Accepted orders attributed to the customer's last click within the window before.

    Orders and clicks are merged into one time-ordered stream per customer;
    each order takes the latest click at or before it (clicks sort before
    orders at equal times, and among clicks at one time the larger campaign
    and response id win). The scan is split by hour so a heavy customer is
    spread over many tasks; no order is paired with every click.
    """
    from eventmart.operators.ordered import hour_bucket, with_last_marked

    orders = lifecycle.where(F.col("accepted_at").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("accepted_at").alias("_t"),
        F.lit(1).alias("_is_order"),
        F.lit(None).cast("long").alias("campaign_id"),
        F.lit(None).cast("long").alias("response_id"),
        "aggregate_id",
    )
    clicks = (
        with_kind(responses)
        .where((F.col("kind") == "click") & F.col("customer_id").isNotNull() & F.col("response_ts").isNotNull())
        .select(
            "customer_id",
            F.col("response_ts").alias("_t"),
            F.lit(0).alias("_is_order"),
            "campaign_id",
            "response_id",
            F.lit(None).cast("string").alias("aggregate_id"),
        )
    )
    stream = orders.unionByName(clicks)
    click_mark = F.when(
        F.col("_is_order") == 0, F.struct(F.col("_t").alias("ts"), F.col("campaign_id").alias("campaign_id"))
    )
    tagged = with_last_marked(
        stream,
        "customer_id",
        hour_bucket("_t"),
        ["_t", "_is_order", "campaign_id", "response_id", "aggregate_id"],
        click_mark,
        "_click",
    )
    within = F.unix_micros(F.col("_t")) - F.unix_micros(F.col("_click.ts")) <= window_seconds * MICROS_PER_SECOND
    return tagged.where((F.col("_is_order") == 1) & F.col("_click").isNotNull() & within).select(
        "aggregate_id",
        "customer_id",
        F.col("_click.campaign_id").alias("campaign_id"),
        F.col("_click.ts").alias("click_ts"),
        F.col("_t").alias("accepted_at"),
    )


def customer_campaign_engagement(responses: DataFrame, lifecycle: DataFrame, attribution: DataFrame) -> DataFrame:
    """Per known customer: opens, clicks, campaigns, orders and click-attributed orders."""
    rows = with_kind(responses).where(F.col("customer_id").isNotNull())
    email = rows.groupBy("customer_id").agg(
        F.countDistinct(F.when(F.col("kind") == "open", F.col("response_id"))).alias("opens"),
        F.countDistinct(F.when(F.col("kind") == "click", F.col("response_id"))).alias("clicks"),
        F.countDistinct("campaign_id").alias("campaigns"),
    )
    orders = lifecycle.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    attributed = attribution.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_attributed"))
    joined = email.join(orders, "customer_id", "left").join(attributed, "customer_id", "left")
    return joined.select(
        "customer_id",
        "opens",
        "clicks",
        "campaigns",
        F.coalesce("_orders", F.lit(0)).alias("orders"),
        F.coalesce("_attributed", F.lit(0)).alias("attributed_orders"),
    )


def campaign_audience(responses: DataFrame, clusters: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per client and brand: recipients who may still be written to, with their latest contact, response and order.

    Someone who unsubscribed is left out under every address that shares a
    customer account with theirs. ``clusters`` says which accounts are one
    person; comparing persons instead of accounts keeps the joins at one row for
    each recipient and person.
    """
    brand, who = ["client", "brand"], ["client", "brand", "recipient_id"]
    kind = F.col("kind")
    rows = with_kind(responses)

    def latest(*kinds: str) -> Column:
        return F.max(F.when(kind.isin(*kinds), F.col("response_ts")))

    recipients = rows.groupBy(*who).agg(
        F.bool_or(kind == "sent").alias("_sent"),
        F.coalesce(F.bool_or(kind.isin("unsubscribe", "unsubscribed")), F.lit(False)).alias("_left"),
        latest("sent").alias("last_sent_at"),
        latest("open", "click").alias("last_response_at"),
    )
    persons = clusters.select(F.col("customer_id").alias("account"), "cluster_id")

    def with_person(df: DataFrame) -> DataFrame:
        """Accounts that the event log does not know are persons of their own."""
        return df.join(persons, "account", "left").withColumn("person", F.coalesce("cluster_id", "account")).drop("account", "cluster_id")

    accounts = rows.select(*who, normalized_kind("customer_id").alias("account")).where(F.col("account") != "").distinct()
    held = with_person(accounts).distinct()
    unwilling = held.join(recipients.where(F.col("_left")), who, "left_semi").select(*brand, "person").distinct()
    blocked = held.join(unwilling, [*brand, "person"], "left_semi").select(*who).distinct()
    orders = lifecycle.groupBy(normalized_kind("customer_id").alias("account")).agg(F.max("accepted_at").alias("_at")).where(F.col("account") != "")
    orders = with_person(orders).groupBy("person").agg(F.max("_at").alias("_at"))
    ordered = held.join(orders, "person").groupBy(*who).agg(F.max("_at").alias("last_order_at"))
    wanted = recipients.where(F.col("_sent") & ~F.col("_left")).join(blocked, who, "left_anti").join(ordered, who, "left")
    return wanted.select(*who, "last_sent_at", "last_response_at", "last_order_at")
