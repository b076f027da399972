"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift. Near vectors tend to be near on
at least one curve. Every curve is cut into blocks of neighbouring keys, and a
query searches the blocks around its own on each curve; what the curves find is
merged and ranked by the original vectors. The sample that scales the curves also
gives each query a score that its neighbours are sure to reach, so a block returns
only the few rows above it.

How many blocks a window needs depends on the data, so it is measured: a bounded
sample of vectors is searched exactly, and the narrowest window that would have
found the wanted share of their neighbours is used for all. On data without
clusters in many dimensions such windows are wide, since no ordering can tell
near from far there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from eventmart.llm.vectors import SLICE_QUERIES, best_in_block, distinct_vectors, embeddings, least_of_best, matrix, search_above, usable
from eventmart.session import materialize

CURVES, DIMENSIONS, BITS = 2, 8, 7
BLOCK_ROWS, MAX_BLOCKS = 8_192, 4_096
SAMPLE_QUERIES, SAMPLE_ROWS, RECALL = 256, 10_000, 0.97


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whole numbers below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            # Where this bit is set the lower bits of the first axis are mirrored, elsewhere they change places.
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[n - 1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level) & 1
    return key


class Curves:
    """Projections and shifts of all curves, scaled by a bounded sample of vectors."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.turns = rng.normal(size=(CURVES, sample.shape[1] + 1, DIMENSIONS))
        self.shifts = rng.uniform(-0.5, 0.5, (CURVES, DIMENSIONS))
        spread = [self._lifted(sample) @ turn for turn in self.turns]
        self.middle, self.scale = [s.mean(axis=0) for s in spread], [s.std(axis=0) + 1e-12 for s in spread]

    def _lifted(self, v: np.ndarray) -> np.ndarray:
        # One more component gives all vectors the same length, and the largest product is then the nearest vector.
        return np.column_stack([v, np.sqrt(np.maximum(0, self.longest**2 - (v**2).sum(axis=1)))]) / self.longest

    def keys(self, v: np.ndarray, query: bool = False) -> np.ndarray:
        """Keys on every curve, one column for each. A query counts by its direction alone."""
        lifted = np.column_stack([v / np.sqrt((v**2).sum(axis=1, keepdims=True)), np.zeros(len(v))]) if query else self._lifted(v)
        top = (1 << BITS) - 1
        out = []
        for turn, shift, middle, scale in zip(self.turns, self.shifts, self.middle, self.scale):
            place = ((lifted @ turn - middle) / scale + shift + 3) / 6
            out.append(hilbert_key(np.clip(place * top, 0, top).astype(np.int64), BITS))
        return np.column_stack(out)


def nearest(vectors: DataFrame, is_query: Column, k: int, recall: float = RECALL) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other rows.

    ``vectors`` has vec_id and vector (doubles of one length, not all zero).
    Columns: query_id, rank, vec_id, score (exact, for the rows found). Ties go
    to the smaller vec_id; with fewer candidates all are returned.
    """
    spark = vectors.sparkSession
    data = materialize(distinct_vectors(vectors, k + 1), "hilbert-vectors")
    total, longest = data.select(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r.vector for r in data.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).collect()])
    curves = Curves(sample, longest)
    blocks = min(MAX_BLOCKS, total // BLOCK_ROWS + 1)

    def keyed(query: bool, head: list[str]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for x in batches:
                if len(x):
                    v = matrix(x["vector"])
                    keyed = x[head].assign(keys=list(curves.keys(v, query)))
                    yield keyed.assign(least=least_of_best(v, sample, k)) if query else keyed

        return run

    data = materialize(data.mapInPandas(keyed(False, ["vector", "ids"]), "vector array<double>, ids array<long>, keys array<long>"), "hilbert-keys")
    cuts = []
    for c in range(CURVES):
        share = [i / blocks for i in range(1, blocks)]
        cuts.append(data.select(F.col("keys")[c].alias("key")).approxQuantile("key", share, 0.1 / blocks) if share else [])
    cuts = [np.array(c) for c in cuts]

    def block_of(keys: pd.Series) -> np.ndarray:
        keys = matrix(keys)
        return np.column_stack([np.searchsorted(cut, keys[:, c], side="right") for c, cut in enumerate(cuts)])

    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    queries = materialize(queries.mapInPandas(keyed(True, ["query_id", "vector"]), "query_id long, vector array<double>, keys array<long>, least double"), "hilbert-queries")
    reach = window_for(data, queries, block_of, blocks, k, recall)
    slices = slices_for(queries, block_of, blocks, reach)

    def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            if len(x):
                own = block_of(x.pop("keys"))
                for c in range(CURVES):
                    copies = slices[c, own[:, c]]
                    for n in range(copies.max()):
                        yield x[copies > n].assign(curve=c, block=own[copies > n, c], slice=n)

    def to_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            if len(x):
                own = block_of(x.pop("keys"))
                # Ids of queries may share factors, so they are mixed first.
                mixed = x["query_id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                mixed = mixed.astype(np.int64)
                for c in range(CURVES):
                    for step in range(-reach, reach + 1):
                        at = own[:, c] + step
                        real = (at >= 0) & (at < blocks)
                        yield x[real].assign(to_curve=c, to_block=at[real], to_slice=mixed[real] % slices[c, at[real]])

    sent = queries.mapInPandas(to_windows, "query_id long, vector array<double>, least double, to_curve int, to_block int, to_slice int")
    dealt = data.mapInPandas(to_blocks, "vector array<double>, ids array<long>, curve int, block int, slice int")
    found = sent.groupBy("to_curve", "to_block", "to_slice").cogroup(dealt.groupBy("curve", "block", "slice")).applyInPandas(
        lambda a, b: search_above(a, b, k), "query_id long, low double, vec_id long"
    )
    # Several curves may find the same row.
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("low", "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", (-F.col("low")).alias("score")).where(F.col("rank") <= k)


def slices_for(queries: DataFrame, block_of, blocks: int, reach: int) -> np.ndarray:
    """Slices into which the queries that search each block are dealt, by curve and block; 0 where none comes."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            if len(x):
                own = block_of(x["keys"])
                for c in range(CURVES):
                    block, n = np.unique(own[:, c], return_counts=True)
                    yield pd.DataFrame({"curve": c, "block": block, "n": n})

    held = np.zeros((CURVES, blocks + 2 * reach + 1), np.int64)
    for r in queries.select("keys").mapInPandas(placed, "curve int, block int, n long").groupBy("curve", "block").agg(F.sum("n").alias("n")).collect():
        held[r.curve, r.block + reach + 1] = r.n
    sums = held.cumsum(axis=1)
    return -(-(sums[:, 2 * reach + 1 :] - sums[:, :blocks]) // SLICE_QUERIES)


def window_for(data: DataFrame, queries: DataFrame, block_of, blocks: int, k: int, recall: float) -> int:
    """Blocks on either side that would have found ``recall`` of a query sample's exact neighbours."""
    some = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLE_QUERIES).toPandas()
    if blocks == 1 or not len(some):
        return 0
    ids, asked, own = some["query_id"].to_numpy(), matrix(some["vector"]), block_of(some["keys"])

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            if len(x):
                at = block_of(x["keys"])
                where = {int(i): row for row, held in enumerate(x["ids"]) for i in held}
                for n, (query, best) in enumerate(best_in_block(ids, asked, x["ids"].to_list(), matrix(x["vector"]), k)):
                    hit = [where[b["vec_id"]] for b in best]
                    yield pd.DataFrame({"query_id": query, "low": [b["low"] for b in best], "steps": np.abs(at[hit] - own[n]).min(axis=1)})

    near = data.mapInPandas(searched, "query_id long, low double, steps int")
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("low", "steps"))), 1, k).alias("best"))
    steps = np.sort([b.steps for r in best.collect() for b in r.best])
    return int(steps[min(len(steps) - 1, int(np.ceil(recall * len(steps))))]) if len(steps) else 0


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth vector, by inner product."""
    rows = usable(embeddings(spark, source_dir)).where(F.exists("vector", lambda x: x != 0))
    return nearest(rows, F.col("vec_id") % 20 == 0, 20)
