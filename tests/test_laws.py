"""Properties that must hold whatever the data: splits, merges, slices, skew helpers, models."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmart.jobs import customers
from eventmart.jobs.common import event_log
from eventmart.operators.events import flat_events
from eventmart.operators.models import cancellation_propensity
from eventmart.operators.orders import cancellations_by_age, order_completion
from eventmart.operators.ordered import with_last_marked, with_previous, with_running_totals
from eventmart.plans import batches
from eventmart.plans.upserts import read_customer_dimension, upsert_customer_dimension
from eventmart.plans.warehouse import table_path
from eventmart.session import run_dir
from tests.compare import assert_same_rows


def _skewed_rows(spark):
    """Events of one hot key and a few small keys, over several days, with ties."""
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 5}"
        t = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 6))
        rows.append((key, t, f"e{i:04d}", rng.random() < 0.2, rng.randrange(0, 2)))
    return spark.createDataFrame(rows, "k string, t timestamp, id string, flag boolean, v int")


def test_with_previous_equals_plain_window(spark):
    df = _skewed_rows(spark)
    got = with_previous(df, "k", F.to_date("t"), ["t", "id"], ["t", "id"]).select("id", "seq", "prev_t", "prev_id")
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.select("id", F.row_number().over(w).cast("long"), F.lag("t").over(w), F.lag("id").over(w))
    assert_same_rows(got.collect(), plain.collect())


def test_with_last_marked_equals_plain_window(spark):
    df = _skewed_rows(spark)
    mark = F.when(F.col("flag"), F.col("id"))
    got = with_last_marked(df, "k", F.to_date("t"), ["t", "id"], mark, "last").select("id", "last")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select("id", F.last(mark, ignorenulls=True).over(w))
    assert_same_rows(got.collect(), plain.collect())


def test_with_running_totals_equals_plain_window(spark):
    df = _skewed_rows(spark)
    got = with_running_totals(df, "k", F.to_date("t"), ["t", "id"], ["v"]).select("id", "prior_v")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).cast("long"))
    assert_same_rows(got.collect(), plain.collect())


def test_customer_dimension_does_not_depend_on_split(spark, sf001):
    log = event_log(spark, sf001)
    results = []
    for split in ("2023-06-01 00:00:00", "2024-03-15 12:00:00"):
        table = f"{run_dir(spark, 'dim-law')}/dim"
        cut = F.lit(split).cast("timestamp")
        upsert_customer_dimension(spark, flat_events(log.where(F.col("received_at") < cut)), table)
        upsert_customer_dimension(spark, flat_events(log.where(F.col("received_at") >= cut)), table)
        results.append(read_customer_dimension(spark, table).collect())
    assert_same_rows(results[0], results[1])
    assert_same_rows(results[0], customers.customer_dim_upsert(spark, sf001).collect())


def test_cancellation_model_learns_a_signal(spark):
    """Orders built here cancel when the customer cancelled often before."""
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for c in range(200):
        risky = c % 2 == 0
        for j in range(8):
            accepted = start + dt.timedelta(days=j * 3, hours=rng.randrange(24))
            cancelled = rng.random() < (0.9 if risky else 0.05)
            rows.append((f"o{c}-{j}", f"cus{c}", accepted, accepted if cancelled else None, "cancelled" if cancelled else "open"))
    lifecycle = spark.createDataFrame(
        rows, "aggregate_id string, customer_id string, accepted_at timestamp, cancelled_at timestamp, status string"
    )
    profiles = spark.createDataFrame([(f"cus{c}", "1980-01-01") for c in range(200)], "customer_id string, birthdate string")
    scored, auc = cancellation_propensity(lifecycle, profiles)
    assert scored.count() == len(rows)
    assert auc > 0.8


def test_with_previous_descending_equals_lead(spark):
    df = _skewed_rows(spark)
    got = with_previous(df, "k", F.to_date("t"), ["t", "id"], ["id"], descending=True).select("id", "prev_id")
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.select("id", F.lead("id").over(w))
    assert_same_rows(got.collect(), plain.collect())


def test_components_of_a_long_chain(spark):
    """A chain of ids linked one to the next collapses to its smallest id."""
    from eventmart.operators.identity import connected_components

    n = 300
    ids = [f"c{i:04d}" for i in range(n)]
    order = ids[:]
    random.Random(5).shuffle(order)
    nodes = spark.createDataFrame([(c,) for c in ids] + [("lonely",)], "cid string")
    edges = spark.createDataFrame([(order[i], order[i + 1]) for i in range(n - 1)], "src string, dst string")
    got = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert got["lonely"] == "lonely"
    assert {got[c] for c in ids} == {"c0000"}


CLOCK = {"as_of": "2025-01-01", "run_ts": "2025-01-01 00:00:00"}


def few_days(log):
    return log.where("received_at >= '2024-03-04' and received_at < '2024-03-08'")


def assert_summaries(spark, root, flat):
    orders, ages = (spark.read.parquet(table_path(root, t)) for t in ("order_specific_time_summary", "probability_summary"))
    assert_same_rows(orders.collect(), order_completion(flat).collect(), ordered=True)
    assert_same_rows(ages.collect(), cancellations_by_age(flat, CLOCK["as_of"]).collect())


def test_days_land_once_each_whatever_stops_or_arrives_late(spark, tiny):
    root = run_dir(spark, "landing-law")
    log = few_days(event_log(spark, tiny))
    noon = log.where("received_at < '2024-03-05 12:00:00'")
    assert len(batches.land_pending_batches(spark, noon, root, **CLOCK)) == 2
    assert batches.read_landed(spark, root).count() == noon.count()

    # A run that stops before its commit leaves rows that nobody sees.
    flat = batches.with_landing_date(flat_events(log))
    day = flat.where("landing_date = '2024-03-06'")
    batches.write_batches(day, batches.batch_sizes(day), root, (batches.RAW_ZONE,), "2025-01-01", "2025-01-01 00:00:00", "etl")
    assert batches.read_landed(spark, root).count() == noon.count()

    # The half-landed day is completed; each day has a run of its own.
    runs = batches.land_pending_batches(spark, log, root, **CLOCK)
    assert [[str(d) for d in days] for days in runs] == [["2024-03-05"], ["2024-03-06"], ["2024-03-07"]]
    assert batches.land_pending_batches(spark, log, root, **CLOCK) == []
    for table in batches.BATCH_TABLES:
        assert batches.read_landed(spark, root, table).count() == log.count()
    assert_same_rows(batches.read_landed(spark, root).select(*flat.columns).collect(), flat.collect())
    assert_summaries(spark, root, flat)

    batches.resend_batches(spark, log.where("received_at >= '2024-03-07'"), root, ("id_fl_fact",), **CLOCK)
    assert batches.read_landed(spark, root, "id_fl_fact").count() == log.count()

    # A day that is sent again with fewer events takes its old share of the summaries away.
    less = log.where("received_at < '2024-03-06' or received_at >= '2024-03-06 18:00:00'")
    batches.resend_batches(spark, less.where("received_at >= '2024-03-06' and received_at < '2024-03-07'"), root, batches.BATCH_TABLES, **CLOCK)
    batches.rebuild_summaries(spark, root, CLOCK["as_of"])
    assert_summaries(spark, root, flat_events(less))


def test_compaction_keeps_rows_and_later_landings_stay_visible(spark, tiny):
    root = run_dir(spark, "compaction-law")
    log = few_days(event_log(spark, tiny))
    early = log.where("received_at < '2024-03-07'")
    # A raw zone of many small files for each day, as repeated small appends leave it.
    flat = batches.with_landing_date(flat_events(early))
    flat.repartition(6).write.partitionBy("landing_date").parquet(f"{table_path(root, batches.RAW_ZONE)}/version=v-small")
    batches.commit(spark, root, (batches.RAW_ZONE,), "v-small", batches.batch_sizes(flat))
    batches.compact_raw_zone(spark, root)
    after = batches.read_landed(spark, root)
    (version,) = {r.version for r in batches.live_batches(spark, root).collect()}
    assert len(spark.read.parquet(f"{table_path(root, batches.RAW_ZONE)}/version={version}").inputFiles()) == 3
    assert_same_rows(after.collect(), flat.select(*after.columns).collect())

    batches.land_pending_batches(spark, log, root, **CLOCK)
    assert batches.read_landed(spark, root).count() == log.count() > early.count()
    assert_summaries(spark, root, flat_events(log))
