"""Hard negatives for training embeddings, from exact integer products.

For an anchor, the nearest rows of its label are positives. A hard negative is a
row of another label that scores within a window below a positive: close enough
to be instructive, far enough not to be a mislabelled positive.

Scores are whole numbers, and comparing them with a window needs them exact.
Fast matrix products are in 32-bit floats, which hold whole numbers exactly only
up to 2**24. So components are multiplied as residues of several small primes,
where no sum gets that far, and the signed score is put together from its
residues (Chinese remainder theorem). How many primes are needed follows from
the longest vector.

Anchors and rows meet in blocks of bounded size, dealt by a hash, so neither a
frequent label nor a frequent vector weighs on one task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from eventmart.llm.vectors import matrix
from eventmart.session import materialize

POSITIVES, NEGATIVES = 5, 3
#: Hundredths of the positive's score between which a negative's score lies.
LEAST, MOST = 50, 95
BLOCK_ROWS, BLOCK_ANCHORS, AT_ONCE = 16_384, 4_096, 128
#: With so many components and residues of at most 255, a sum stays below 2**24.
SUMMED = 256
LARGEST_SCORE = 1 << 62
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def moduli(largest: int) -> list[int]:
    """Primes below 512 whose product tells apart all whole numbers from ``-largest`` to ``largest``."""
    chosen, product = [], 1
    for p in range(511, 22, -1):
        if product > 2 * largest:
            break
        if all(p % q for q in range(2, 23)):
            chosen.append(p)
            product *= p
    return chosen


def residues(x: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """``x``, whole numbers, modulo each prime; the residues lie evenly around zero."""
    out = []
    for p in primes:
        r = np.fmod(x, p)
        out.append((r - p * (r > p // 2) + p * (r < -(p // 2))).astype(np.float32))
    return out


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of two sets of vectors, given by their residues, as exact 64-bit integers."""
    digits: list[np.ndarray] = []
    total, radix = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, p in zip(left, right, primes):
        digit = np.zeros(total.shape, np.int32)
        for at in range(0, a.shape[1], SUMMED):
            digit = (digit + (a[:, at : at + SUMMED] @ b[:, at : at + SUMMED].T).astype(np.int32)) % p
        # The score's digit in mixed radix: what the earlier primes tell is taken off and divided out.
        for q, known in zip(primes, digits):
            digit = (digit - known) * pow(q, -1, p) % p
        digit -= p * (digit > p // 2)
        digits.append(digit)
        total += digit.astype(np.int64) * radix
        radix *= p
    return total


def _first(score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    if len(score) > n:
        limit = np.partition(score, len(score) - n)[len(score) - n]
        near = np.flatnonzero(score >= limit)
    else:
        near = np.arange(len(score))
    return near[np.lexsort((ids[near], -score[near]))[:n]]


def _scores(anchors: pd.DataFrame, rows: pd.DataFrame, primes: list[int]):
    """For a few anchors at a time: the place of the first one, and their scores with all rows."""
    right = residues(matrix(rows["vector"]), primes)
    for at in range(0, len(anchors), AT_ONCE):
        yield at, exact_products(residues(matrix(anchors["vector"].iloc[at : at + AT_ONCE]), primes), right, primes)


def _positives(key, anchors: pd.DataFrame, rows: pd.DataFrame, primes: list[int], n: int) -> pd.DataFrame:
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
    found = []
    if len(anchors) and len(rows):
        for at, scores in _scores(anchors, rows, primes):
            for i, score in enumerate(scores, at):
                same = np.flatnonzero((labels == own_labels[i]) & (ids != own_ids[i]))
                best = same[_first(score[same], ids[same], n)]
                found += zip([own_ids[i]] * len(best), ids[best], score[best])
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")


def _negatives(key, anchors: pd.DataFrame, rows: pd.DataFrame, primes: list[int], n: int, least: int, most: int) -> pd.DataFrame:
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
    found = []
    if len(anchors) and len(rows):
        for at, scores in _scores(anchors, rows, primes):
            for i, score in enumerate(scores, at):
                other = labels != own_labels[i]
                for positive in anchors["positives"].iloc[i]:
                    s = int(positive["positive_score"])
                    # Python's integers have no bound, so neither product can overflow.
                    low, high = -(-s * least // 100), s * most // 100
                    held = np.flatnonzero(other & (score >= low) & (score <= high)) if low <= high else []
                    best = held[_first(score[held], ids[held], n)] if len(held) else []
                    found += [(own_ids[i], positive["positive_id"], ids[j], s, score[j]) for j in best]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], dtype="int64")


def _meet(anchors: DataFrame, rows: DataFrame, parts: int, chunks: int, search, schema: str) -> DataFrame:
    """Every chunk of anchors with every part of the rows, each pair in a task of its own."""

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = anchors.withColumn("chunk", F.pmod(F.xxhash64("anchor_id"), F.lit(chunks)).cast("int")).withColumn("part", numbers(parts))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("chunk", numbers(chunks))
    return asked.groupBy("part", "chunk").cogroup(dealt.groupBy("part", "chunk")).applyInPandas(search, schema)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST
) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and vector (whole numbers as doubles). An
    anchor's positives are the ``positives`` highest-scoring other rows of its
    label. Negatives have another label and a score from ``least`` to ``most``
    hundredths of the positive's, highest first; ties go to the smaller vec_id.
    Pairs without one give no rows, nor does an empty table.

    Rows without a vec_id, label or vector take no part, nor do vectors with
    components that are null, infinite or not a number. Of rows that share a
    vec_id, the one with the smallest label and vector counts. Shorter vectors
    are filled up with zeros. Vectors whose squared length is 2**62 or more are
    left out, since scores with them need not fit a long.
    """
    named = F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Null for a vector with a null component, and never below the bound with one that is not finite.
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    rows = vectors.where(named & (squared < float(LARGEST_SCORE))).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = materialize(rows.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector"), "negatives-rows")
    total, asked, width, longest = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor), F.max(F.size("vector")), F.max(squared)).first()
    if not asked:
        return vectors.sparkSession.createDataFrame([], RESULT)
    # Sums of squares are rounded; a small margin makes up for it.
    primes = moduli(min(LARGEST_SCORE, int(longest * (1 + 1e-9)) + 1))
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), "vector")
    parts, chunks = -(-total // BLOCK_ROWS), -(-asked // BLOCK_ANCHORS)

    search = partial(_positives, primes=primes, n=positives)
    found = _meet(anchors, rows, parts, chunks, search, "anchor_id long, positive_id long, positive_score long")
    order = W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialize(anchors.join(best, "anchor_id"), "negatives-anchors")

    search = partial(_negatives, primes=primes, n=negatives, least=least, most=most)
    found = _meet(anchors, rows, parts, chunks, search, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth row of ``embeddings`` (vec_id, label, embedding); components count as ``floor(256 * x)``."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return mine_negatives(embeddings.select("vec_id", "label", vector.alias("vector")), F.col("vec_id") % 50 == 0)
