"""Changes to rows that the warehouse already holds.

Dimension and facts keep no link back to single events, so a change is made in
the raw zone and the other tables are rebuilt from it. Their audit columns and
ages are then those of the correcting run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.text import normalized_kind as normalized
from eventmart.plans.warehouse import DEFAULT_TABLES, event_tables, fixed_clock, table_path, write_summaries
from eventmart.session import materialize, path_exists, write_mark
from eventmart.sources.sinks import overwrite_parquet


def rewrite_table(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the table at ``path`` by what ``change`` makes of it; the old files go.

    The new rows are first written beside the table. If the run stops while it
    replaces the table, they are still there, and the next rewrite puts them in
    place before it does its own work. Afterwards the copy is left empty.
    """
    copy = f"{path.rstrip('/')}.rewrite"
    finished = f"{copy}/_finished"

    def put_in_place() -> None:
        rows = spark.read.parquet(copy)
        overwrite_parquet(rows, path)
        overwrite_parquet(spark.createDataFrame([], rows.schema), copy)

    if path_exists(spark, finished):
        put_in_place()
    overwrite_parquet(change(spark.read.parquet(path)), copy)
    write_mark(spark, finished)
    put_in_place()


def correct_events(spark: SparkSession, root: str, change: Callable[[DataFrame], DataFrame], as_of=None, run_ts=None, user: str = "etl") -> None:
    """Apply ``change`` to the raw zone under ``root`` and rebuild every other table from the result.

    A run that was stopped can be repeated if ``change`` leaves alone what it has changed before.
    """
    as_of, run_ts = fixed_clock(as_of, run_ts)
    rewrite_table(spark, table_path(root, "raw_nested_df"), change)
    raw = spark.read.parquet(table_path(root, "raw_nested_df"))
    for table, rows in event_tables(raw, as_of, run_ts, user).items():
        overwrite_parquet(rows, table_path(root, table))
    write_summaries(spark, root, DEFAULT_TABLES, as_of)


def without_customers(flat: DataFrame, customer_ids: Iterable[str]) -> DataFrame:
    """Flat events without the personal data of some customers, whatever the case of their ids.

    Events about a customer go. Their orders stay, without customer id, name and
    birthdate; so do order events that name nobody, if another event of the same
    order names the customer.
    """
    wanted = [i.strip().lower() for i in customer_ids]

    def listed(column: str):
        return F.coalesce(normalized(column).isin(wanted), F.lit(False))

    rows = flat.where(~listed("aggregate_id"))
    orders = flat.where(listed("customer_id")).select("aggregate_id", F.lit(True).alias("_listed")).distinct()
    # Only the few events that name nobody have to be looked up.
    named = rows.where(F.col("customer_id").isNotNull()).withColumn("_listed", listed("customer_id"))
    unnamed = rows.where(F.col("customer_id").isNull()).join(orders, "aggregate_id", "left")
    personal = ("birthdate", "customer_id", "name")
    kept = [F.when(F.col("_listed").isNull() | ~F.col("_listed"), F.col(c)).alias(c) if c in personal else F.col(c) for c in flat.columns]
    return named.unionByName(unnamed).select(*kept)


def erase_customers(spark: SparkSession, root: str, customer_ids: Iterable[str], as_of=None, run_ts=None, user: str = "etl") -> None:
    """Remove the personal data of the given customers from every table under ``root`` and from the disk."""
    ids = list(customer_ids)
    correct_events(spark, root, lambda flat: without_customers(flat, ids), as_of, run_ts, user)


def with_merged_accounts(flat: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flat events in which merged customer ids are replaced, both as customer and as the event's subject.

    ``accounts`` gives each merged id, trimmed and lower-cased (``customer_id``),
    the id that replaces it (``cluster_id``). Other ids keep their exact text.

    The accounts are stored once, so that Spark knows how few they are before it
    plans the lookups: a short list is sent to the events, and no event is shuffled.

    A customer's own events need one lookup for both ids. The other subjects,
    orders as a rule, are looked up by their ids alone, and the few merged ones
    among them are written, so that whole events need not be shuffled for them.
    """
    customer, subject = normalized("customer_id"), normalized("aggregate_id")
    new = materialize(accounts.select(F.col("customer_id").alias("_merged"), F.col("cluster_id").alias("_into")), "merged-accounts")
    others = flat.where(~customer.eqNullSafe(subject)).select(subject.alias("_merged")).distinct()
    others = others.join(new, "_merged", "left_semi")
    subjects = materialize(new.join(others, "_merged", "left_semi"), "merged-subjects")
    subjects = subjects.select(F.col("_merged").alias("_subject"), F.col("_into").alias("_subject_into"))
    rows = flat.join(new, customer == F.col("_merged"), "left").join(subjects, subject == F.col("_subject"), "left")
    own = F.when(customer == subject, F.col("_into"))
    changed = {"customer_id": F.coalesce("_into", "customer_id"), "aggregate_id": F.coalesce(own, "_subject_into", "aggregate_id")}
    return rows.select(*[changed.get(c, F.col(c)).alias(c) for c in flat.columns])


def merge_accounts(spark: SparkSession, root: str, accounts: DataFrame, as_of=None, run_ts=None, user: str = "etl") -> None:
    """Give every person in ``accounts`` one id throughout the warehouse under ``root``."""
    correct_events(spark, root, lambda flat: with_merged_accounts(flat, accounts), as_of, run_ts, user)


def row_digest(columns: list[str]) -> list[Column]:
    """96 bits that tell rows apart, by two hash functions.

    Hashes skip NULL, so each value goes in with a mark that says whether it is there.
    """
    values = [v for c in columns for v in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*values).alias("_h"), F.hash(*values).alias("_g")]


def repair_tables(spark: SparkSession, root: str, as_of=None, run_ts=None, user: str = "etl") -> DataFrame:
    """Compare dimension and facts with the raw zone, and rebuild those that doubled or lost rows.

    Returns table_name, missing_rows, surplus_rows (both before the repair) and
    row_count (after it). Rows are compared on all but their audit columns, by a
    digest, since whole rows would be shuffled for every table.
    Sound tables are left alone; the summaries are rebuilt in any case.
    """
    as_of, run_ts = fixed_clock(as_of, run_ts)
    report = []
    for table, wanted in event_tables(spark.read.parquet(table_path(root, "raw_nested_df")), as_of, run_ts, user).items():
        path = table_path(root, table)
        columns = [c for c in wanted.columns if not c.startswith("etl_")]
        digest = row_digest(columns)
        balance = wanted.select(*digest, F.lit(-1).alias("_n"))
        if path_exists(spark, path):
            balance = balance.unionByName(spark.read.parquet(path).select(*digest, F.lit(1).alias("_n")))
        # Equal rows are summed up before they are shuffled, so common ones cost no more than others.
        off = balance.groupBy("_h", "_g").agg(F.sum("_n").alias("_n"))
        missing, surplus = off.agg(*[F.coalesce(F.sum(F.greatest(s * F.col("_n"), F.lit(0))), F.lit(0)) for s in (-1, 1)]).first()
        if missing or surplus:
            overwrite_parquet(wanted, path)
        report.append((table, missing, surplus, spark.read.parquet(path).count()))
    write_summaries(spark, root, DEFAULT_TABLES, as_of)
    return spark.createDataFrame(report, "table_name string, missing_rows long, surplus_rows long, row_count long")
