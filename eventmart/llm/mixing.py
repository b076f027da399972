"""Mix sources of documents to target weights.

A training mix names a weight for each source rather than taking the corpus as
it comes. The mix is laid out in shards made of equal blocks of words. Blocks
go to sources by Sainte-Laguë apportionment: the next block belongs to the
source with the highest quotient ``target / (2 * blocks + 1)``, so after any
number of blocks every source is as close to its share as whole blocks allow,
and each shard gets integer quotas. A source fills its quotas from its own
documents in a seeded random order, starting over when it runs out.

Only one row for each source reaches the driver. Documents get their place in
the seeded order from prefix sums over hash buckets, so a source that holds
most of the corpus is still spread over many tasks.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from eventmart.llm.common import documents, free_name
from eventmart.session import materialize

#: Runs of anything but ASCII white space.
WORD = r"\S+"
MAX_SOURCES = 100_000
BUCKET_ROWS = 2_000


def share_out(sizes: list[int], weights: list[float], total: float, max_repeats: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``max_repeats`` times its size.

    What a full source cannot take is shared again among the others by weight.
    """
    shares = [0.0] * len(sizes)
    open_, left = {i for i, n in enumerate(sizes) if n > 0 and weights[i] > 0}, float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= max_repeats * sizes[i]}
        for i in full or open_:
            shares[i] = max_repeats * sizes[i] if i in full else unit * weights[i]
            left -= shares[i] if i in full else 0
        if not full:
            break
        open_ -= full
    return shares


def apportion(targets: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: ``seats`` whole blocks over ``targets``.

    Rounding every ``target / divisor`` is itself such an apportionment of the
    blocks it hands out, so all but a few come from one division and only the
    rest are awarded one at a time, however large the mix is.
    """
    total = sum(targets)
    if total <= 0 or seats <= 0:
        return [0] * len(targets)
    held = sum(t > 0 for t in targets)
    divisor = total / max(seats - held / 2, 0.25)
    blocks = [int(t / divisor + 0.5) for t in targets]
    while sum(blocks) > seats:
        divisor *= 1 + 1 / (2 * seats)
        blocks = [int(t / divisor + 0.5) for t in targets]
    queue = [(-t / (2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, blocks)) if t > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(blocks)):
        _, i = queue[0]
        blocks[i] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * blocks[i] + 1), i))
    return blocks


def shard_quotas(targets: list[float], blocks: int, shards: int) -> list[list[int]]:
    """Blocks each source has given by the end of each shard; differences are the shards' quotas."""
    ends = [apportion(targets, blocks * (k + 1) // shards) for k in range(shards)]
    return [[end[i] for end in ends] for i in range(len(targets))]


def _mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 64,
    shards: int = 64,
    seed: int = 17,
) -> DataFrame:
    """``mix_sources`` with a hash of each text, which tells documents without an id of their own apart."""
    spark = docs.sparkSession
    sized = materialize(
        docs.select("doc_id", "source", F.xxhash64("text").alias("mark"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total_share * sum(sizes), max_repeats)
    quotas = shard_quotas(targets, round(sum(targets) / block_words), shards)
    plan = spark.createDataFrame(
        [
            (r.source, r.n, float(t), min(q[-1] * block_words, max_repeats * r.n), [n * block_words for n in q])
            for r, t, q in zip(totals, targets, quotas)
        ],
        "of string, source_size long, target double, take long, ends array<long>",
    )
    buckets = max(1, sum(r.rows for r in totals) // BUCKET_ROWS)
    placed = sized.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "mark")).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    before = placed.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    upto = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    before = before.select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"), F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("skipped"))
    inside = W.partitionBy("source", "bucket").orderBy("place", "doc_id", "mark").rowsBetween(W.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(before, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
    start = F.col("start") + F.col("skipped")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("take") / F.col("source_size"))).otherwise(0)
    rest = F.col("take") - rounds * F.col("source_size")
    taken = (rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))).cast("long")
    return placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        F.when(taken > 0, F.size(F.filter("ends", lambda end: end <= start))).alias("shard"),
        "mark",
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code-point order (null last) take ``weights`` in turn, repeating
    them. The mix holds ``total_share`` times the words of the corpus and uses
    no document more than ``max_repeats`` times. ``options`` are those of ``_mix``.

    Columns: doc_id, source, size (words; 0 for a null or blank text),
    source_size, target (of the source), taken (words taken, repeats counted)
    and shard (the first shard that uses the document, null if none does). One
    row for each input row, repeated rows and null ids included; an empty
    corpus gives no rows.
    """
    return _mix(docs, **options).drop("mark")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document appears once for each time the mix starts on it, so up to
    ``max_repeats`` times; the one at which a source's quota ends is kept whole.
    Documents without words are left out. Ids may be missing or repeated:
    documents are told apart by id, source and text, and rows that agree in all
    three share what the mix takes of them.
    """
    times, of_id, of_source, of_text = (free_name(docs, c) for c in ("times", "mixed_id", "mixed_source", "mixed_text"))
    uses = (
        _mix(docs, **options)
        .groupBy(F.col("doc_id").alias(of_id), F.col("source").alias(of_source), F.col("mark").alias(of_text))
        .agg(F.ceil(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias(times))
        .where(F.col(times) > 0)
    )
    same = F.col("doc_id").eqNullSafe(F.col(of_id)) & F.col("source").eqNullSafe(F.col(of_source)) & (F.xxhash64("text") == F.col(of_text))
    return docs.join(uses, same).withColumn(times, F.explode(F.array_repeat(F.lit(1), F.col(times)))).select(*docs.columns)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of all sources takes from each document."""
    return mix_sources(documents(spark, source_dir))
