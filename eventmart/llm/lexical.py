"""Ranked word search with bit-sliced Bloom signatures.

Each document is reduced to a signature: a Bloom filter of its terms, and of the
steps that their numbers of occurrences reach. Signatures of documents of like
size are stored together and sliced by bit, so a slice tells for one bit which
documents have it. Joining the few slices of a term shows at once in which
documents it may occur, and about how often: never too few, sometimes too many.
The slices, weighted and summed, therefore bound a document's score from above.

The documents with the highest bounds are scored exactly first. Their scores set
a limit for each query, and every document whose bound reaches it is scored from
its whole text. No other document can be among the best, so the ranking is exact.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from eventmart.llm.common import documents
from eventmart.session import materialize

BEST = 20
#: Steps of a term's count that signatures record.
STEPS = (1, 2, 3, 5, 9, 17)
HASHES, BITS_PER_KEY = 3, 8
LEAST_BITS, BLOCK_BITS, BLOCK_ROWS = 512, 1 << 22, 2_048
#: Queries searched at once, and terms times documents bounded at once.
QUERIES, BOUNDED = 256, 1 << 23
RESULT = "item_id long, rank int, doc_id long, score long"

# Letters and digits are lower-cased, other ASCII characters separate terms, all others belong to them.
_KEPT = (string.ascii_letters + string.digits).encode()
_TABLE = bytes(ord(chr(b).lower()) if b in _KEPT else b if b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def bit_places(codes: np.ndarray, step: np.ndarray | int, bits: int) -> np.ndarray:
    """Places of a key's bits in a signature of ``bits`` bits, a power of two."""
    mixed = (codes.astype(np.uint64) * np.uint64(8) + np.asarray(step, np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    first, stride = mixed >> np.uint64(32), mixed | np.uint64(1)
    return np.stack([(first + np.uint64(i) * stride) & np.uint64(bits - 1) for i in range(HASHES)], -1).astype(np.int64)


def term_share(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight: it grows with its count, less and less, and shrinks with the document's length."""
    return 1_000_000_000 * count // (1_000 * count + 12 * damping)


def _slices(held: list[tuple], bits: int) -> dict:
    rows = np.zeros((bits, len(held)), np.uint8)
    for i, (_, _, places) in enumerate(held):
        rows[places, i] = 1
    return {"bits": bits, "ids": [h[0] for h in held], "lengths": [h[1] for h in held], "slices": np.packbits(rows, axis=1).tobytes()}


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of sliced signatures, each of documents whose signatures have the same width."""
    open_blocks: dict[int, list[tuple]] = {}
    for x in batches:
        for doc_id, text in zip(x["doc_id"], x["text"]):
            words = terms(text)
            if not words:
                continue
            codes, counts = np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)), return_counts=True)
            keys = [(codes[counts >= least], step) for step, least in enumerate(STEPS)]
            bits = max(LEAST_BITS, 1 << (BITS_PER_KEY * sum(len(k) for k, _ in keys) - 1).bit_length())
            places = np.concatenate([bit_places(k, step, bits).ravel() for k, step in keys])
            held = open_blocks.setdefault(bits, [])
            held.append((doc_id, len(words), places))
            if len(held) >= min(BLOCK_ROWS, max(1, BLOCK_BITS // bits)):
                yield pd.DataFrame([_slices(open_blocks.pop(bits), bits)])
    for bits, held in open_blocks.items():
        yield pd.DataFrame([_slices(held, bits)])


def signatures(docs: DataFrame) -> DataFrame:
    """Sliced signatures of all documents that have an id and a term."""
    rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    return rows.mapInPandas(_signed, "bits long, ids array<long>, lengths array<long>, slices binary")


class Queries:
    """A bounded number of queries with the weights of their terms."""

    def __init__(self, texts: list[str | None]):
        counts = [Counter(terms(t)) for t in texts]
        self.place = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.place[t] for t in c], np.int64) for c in counts]
        self.repeats = [np.array(list(c.values()), np.int64) for c in counts]
        self.codes = np.array([crc32(t) for t in self.place], np.uint32)

    def weigh(self, held: dict[bytes, int], total: int, words: int) -> None:
        """``held`` says how many of ``total`` documents, of ``words`` terms together, have each term."""
        self.total, self.words = total, words
        each = np.array([math.floor(1_000 * math.log((2 * total + 2) / (2 * held.get(t, 0) + 1))) for t in self.place], np.int64)
        self.weights = [each[t] * n for t, n in zip(self.terms, self.repeats)]
        users = [(t, q, w) for q, (ts, ws) in enumerate(zip(self.terms, self.weights)) for t, w in zip(ts, ws)]
        users.sort()
        self.user, self.user_weight = (np.array([u[i] for u in users], np.int64) for i in (1, 2))
        self.user_from = np.searchsorted([u[0] for u in users], np.arange(len(self.place) + 1))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * self.total // self.words

    def bounds(self, bits: int, lengths: np.ndarray, slices: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """A block's documents, some at a time: the place of the first, and for each query a score that none of them exceeds."""
        rows = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        width = max(1, BOUNDED // max(1, 8 * len(self.place)))
        places = [bit_places(self.codes, step, bits) for step in range(len(STEPS))]
        for at in range(0, rows.shape[1], width):
            some, length = rows[:, at : at + width], lengths[8 * at : 8 * (at + width)]
            damping = self.damping(length)
            share, before = np.zeros((len(self.place), len(length)), np.float32), 0
            for step, place in enumerate(places):
                has = np.bitwise_and.reduce([some[place[:, i]] for i in range(HASHES)])
                # A count that reaches this step but not the next is below the next.
                most = term_share(np.minimum(STEPS[step + 1] - 1, length) if step + 1 < len(STEPS) else length, damping)
                share += np.unpackbits(has, axis=1, count=len(length)) * (most - before).astype(np.float32)
                before = most
            yield 8 * at, np.stack([w.astype(float) @ share[t].astype(float) for t, w in zip(self.terms, self.weights)])

    def scores(self, text: str) -> np.ndarray:
        """The exact score of one text for each query."""
        words = terms(text)
        found = Counter(filter(self.place.__contains__, words))
        out = np.zeros(len(self.terms), np.int64)
        share = term_share(np.array(list(found.values()), np.int64), self.damping(np.int64(len(words)))) if found else []
        for term, each in zip(found, share):
            use = slice(*self.user_from[self.place[term] : self.place[term] + 2])
            out[self.user[use]] += self.user_weight[use] * each
        return out


def _leading(parts: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """The ``k`` rows with the highest score for each query, ties to smaller ids."""
    rows = pd.concat(parts)
    return rows.sort_values(["query", "score", "doc_id"], ascending=[True, False, True]).groupby("query").head(k)


def _holding(docs: DataFrame, place: dict[bytes, int]) -> tuple[dict[bytes, int], int, int]:
    """In how many documents each of these terms occurs, how many documents have a term, and all their terms."""

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held, total, words = Counter(), 0, 0
        for x in batches:
            for text in x["text"]:
                found = terms(text)
                held.update(place.keys() & found)
                total, words = total + bool(found), words + len(found)
        yield pd.DataFrame({"term": [*held, None], "held": [*held.values(), total], "words": [*[0] * len(held), words]})

    rows = docs.select("text").mapInPandas(counted, "term binary, held long, words long")
    held = {None if r.term is None else bytes(r.term): r for r in rows.groupBy("term").agg(F.sum("held").alias("held"), F.sum("words").alias("words")).collect()}
    all_of = held.pop(None, None)
    return {t: r.held for t, r in held.items()}, all_of.held if all_of else 0, all_of.words if all_of else 0


def _bounded(index: DataFrame, queries: Queries, k: int, limit: np.ndarray | None) -> DataFrame:
    """doc_id of the ``k`` highest bounds for each query in each task or, with a limit, of every bound that reaches it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[pd.DataFrame] = []
        for x in batches:
            for bits, ids, lengths, slices in x.itertuples(index=False):
                for at, bound in queries.bounds(bits, np.asarray(lengths), slices):
                    own = np.asarray(ids)[at : at + bound.shape[1]]
                    if limit is not None:
                        yield pd.DataFrame({"query": 0, "doc_id": own[(bound >= limit[:, None]).any(axis=0)], "score": 0.0})
                        continue
                    some = min(k, len(own))
                    near = np.argpartition(-bound, some - 1, axis=1)[:, :some]
                    query = np.repeat(np.arange(len(bound)), some)
                    best.append(pd.DataFrame({"query": query, "doc_id": own[near.ravel()], "score": bound[query, near.ravel()]}))
            if len(best) > 64:
                best = [_leading(best, k)]
        if best:
            yield _leading(best, k)

    return index.mapInPandas(run, "query int, doc_id long, score double")


def _rescored(docs: DataFrame, chosen: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Exact scores of the chosen documents: the ``k`` best for each query."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[pd.DataFrame] = []
        for x in batches:
            if len(x):
                score = np.stack([queries.scores(t) for t in x["text"]])
                row, query = np.nonzero(score)
                best = [_leading([*best, pd.DataFrame({"query": query, "doc_id": x["doc_id"].to_numpy()[row], "score": score[row, query]})], k)]
        if best:
            yield best[0]

    # Spark broadcasts the ids if they are few, and shuffles otherwise.
    found = docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi").mapInPandas(run, "query int, doc_id long, score long")
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that score highest for each item, with a score above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Columns: item_id, rank (from 1), doc_id, score. Equal scores are
    ordered by doc_id. Documents without an id count in the statistics but are
    not ranked; those that share an id are ranked each on its own. Items that
    repeat exactly count once. Texts that are null or have no terms match
    nothing, and empty tables give no rows.

    Items are searched in blocks, so their number is not bounded.
    """
    spark = docs.sparkSession
    index = materialize(signatures(docs), "signatures")
    items = items.select("item_id", "text").distinct()
    blocks = -(-items.count() // QUERIES)
    ranked = spark.createDataFrame([], RESULT)
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = Queries([r.text for r in asked])
        held, total, words = _holding(docs, queries.place)
        if not total or not queries.place:
            continue
        queries.weigh(held, total, words)
        first = _bounded(index, queries, k, None)
        order = W.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        first = first.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= 2 * k)
        first = materialize(first.select("doc_id").distinct(), "lexical-first")
        limit = np.ones(len(asked))
        for r in _rescored(docs, first, queries, k).where(F.col("rank") == k).collect():
            limit[r["query"]] = r.score
        chosen = materialize(_bounded(index, queries, k, limit).select("doc_id").distinct(), "lexical-chosen")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], "query int, item_id long")
        found = _rescored(docs, chosen, queries, k).join(F.broadcast(names), "query")  # at most a block of queries
        ranked = ranked.unionByName(materialize(found.select("item_id", "rank", "doc_id", "score"), "lexical-ranked"))
    return ranked


def ranked_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return rank_documents(documents(spark, source_dir), spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))
