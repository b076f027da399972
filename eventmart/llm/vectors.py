"""Parts that vector searches share: clean vectors, search within a block, merging of what blocks found."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

FOUND = "query_id long, found array<struct<low:double,vec_id:long>>"
ROWS = 256
#: Queries that meet a block of vectors in one task; more are dealt into slices, each with its copy of the block.
SLICE_QUERIES = 16_384


def embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet")


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can be compared: no nulls, no infinities, no NaN."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Each different vector once, with its ``keep`` smallest ids.

    A search for ``keep - 1`` neighbours never needs more copies of one vector,
    so a vector that a third of all rows share weighs no more than others.
    """
    order = W.partitionBy("vector").orderBy("vec_id")
    few = rows.distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= keep)
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()) if len(column) else np.empty((0, 0))


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: list[np.ndarray], data: np.ndarray, k: int) -> Iterator[tuple[int, list]]:
    """For each query its ``k`` best inner products in a block, ties to smaller ids, without itself."""
    most = min(k + 1, len(data))
    for at in range(0, len(queries), ROWS):
        some = queries[at : at + ROWS]
        scores = some @ data.T
        limit = np.partition(scores, len(data) - most, axis=1)[:, len(data) - most]
        for i, query in enumerate(some):
            # A hair below the limit, since the product above rounds in its own order.
            near = np.flatnonzero(scores[i] >= limit[i] - 1e-9 * (1 + abs(limit[i])))
            exact = (data[near] * query).sum(axis=1)
            size = [len(ids[j]) for j in near]
            who, score = np.concatenate([ids[j] for j in near]), np.repeat(exact, size)
            other = who != query_ids[at + i]
            who, score = who[other], score[other]
            order = np.lexsort((who, -score))[:k]
            yield query_ids[at + i], [{"low": -float(score[j]), "vec_id": int(who[j])} for j in order]


def search_block(key, queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(data):
        found = list(best_in_block(queries["query_id"].to_numpy(), matrix(queries["vector"]), data["ids"].to_list(), matrix(data["vector"]), k))
    return pd.DataFrame(found, columns=["query_id", "found"])


def least_of_best(queries: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's ``k`` best are sure to reach, from different vectors of the searched table."""
    if len(sample) <= k:
        return np.full(len(queries), -np.inf)
    # One more than k, since the query may be among them.
    parts = [np.partition(queries[at : at + ROWS] @ sample.T, -k - 1, axis=1)[:, -k - 1] for at in range(0, len(queries), ROWS)]
    return np.concatenate(parts)


def search_above(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """Up to ``k`` best hits of each query in a block, of those that reach the query's ``least`` score.

    Most blocks hold few such rows, so the cost of a block is that of one matrix product.
    """
    out = [pd.DataFrame({"query_id": np.array([], np.int64), "low": np.array([], float), "vec_id": np.array([], np.int64)})]
    if len(queries) and len(data):
        asked, rows, own = matrix(queries["vector"]), matrix(data["vector"]), queries["query_id"].to_numpy()
        least = queries["least"].to_numpy()
        # A hair below, since a product rounds in its own order.
        least = least - 1e-9 * (1 + np.where(np.isfinite(least), np.abs(least), 0))
        size, ids = data["ids"].map(len).to_numpy(), np.concatenate(data["ids"].to_list())
        first = size.cumsum() - size
        for at in range(0, len(asked), ROWS):
            some = asked[at : at + ROWS]
            query, row = np.nonzero(some @ rows.T >= least[at : at + ROWS, None])
            score, copies = (rows[row] * some[query]).sum(axis=1), size[row]
            nth = np.arange(copies.sum()) - np.repeat(copies.cumsum() - copies, copies)
            who, query, score = ids[np.repeat(first[row], copies) + nth], np.repeat(query, copies) + at, np.repeat(score, copies)
            order = np.lexsort((who, -score, query))
            order = order[who[order] != own[query[order]]]
            rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            order = order[rank < k]
            out.append(pd.DataFrame({"query_id": own[query[order]], "low": -score[order], "vec_id": who[order]}))
    return pd.concat(out, ignore_index=True)


def merge_found(found: DataFrame, k: int, score: Column) -> DataFrame:
    """The ``k`` best of all blocks: query_id, rank from 1, vec_id and score."""
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k).alias("found"))
    return best.select("query_id", F.posexplode("found").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), score.alias("score")
    )
