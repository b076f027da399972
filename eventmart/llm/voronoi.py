"""Exact top-k inner products by a Voronoi join.

Vectors and queries are grouped by their nearest pivot. From a few numbers for
each group (its pivot, its radius and how many vectors it holds) follow bounds
on every inner product between two groups, and so a score that a query's k-th
best is sure to reach. A group of queries visits only the groups of vectors
whose bound reaches that score; these are searched completely, so the result is
exact. How much is left out depends on how clustered the vectors are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.vectors import FOUND, SLICE_QUERIES, distinct_vectors, embeddings, matrix, merge_found, search_block, usable
from eventmart.session import materialize

GROUP_ROWS, MAX_PIVOTS = 4_096, 512


def _by_pivot(batches: Iterator[pd.DataFrame], pivots: np.ndarray) -> Iterator[pd.DataFrame]:
    """Adds the nearest pivot's number and the distance to it."""
    norms = (pivots**2).sum(axis=1)
    for x in batches:
        if len(x):
            v = matrix(x["vector"])
            cell = (norms - 2 * v @ pivots.T).argmin(axis=1)
            yield x.assign(cell=cell, far=np.sqrt(((v - pivots[cell]) ** 2).sum(axis=1)))


def visits(pivots: np.ndarray, data: dict[int, tuple[float, int]], queries: dict[int, float], k: int) -> dict[int, list[int]]:
    """Groups of vectors that each group of queries has to search.

    ``data`` maps a group to its radius and size, ``queries`` a group to its radius.
    """
    groups = np.array(sorted(data))
    radius, size = np.array([data[g][0] for g in groups]), np.array([data[g][1] for g in groups])
    norm = np.sqrt((pivots**2).sum(axis=1))
    out = {}
    for q, far in queries.items():
        middle = pivots[groups] @ pivots[q]
        # With q = p + a and x = r + b: the product differs from p.r by at most |p||b| + |a||r| + |a||b|.
        slack = norm[q] * radius + far * norm[groups] + far * radius
        slack += 1e-9 * (1 + np.abs(middle) + slack)
        low = np.argsort(-(middle - slack))
        enough = np.searchsorted(np.cumsum(size[low]), k + 1)
        sure = (middle - slack)[low[enough]] if enough < len(low) else -np.inf
        out[q] = groups[middle + slack >= sure].tolist()
    return out


def exact_top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows.

    ``vectors`` has vec_id and vector (doubles of one length). Ties go to the
    smaller vec_id; with fewer candidates all are returned. Columns: query_id,
    rank, vec_id, score.
    """
    data = materialize(distinct_vectors(vectors, k + 1), "voronoi-vectors")
    total = data.count()
    wanted = min(MAX_PIVOTS, total // GROUP_ROWS + 1)
    chosen = data.select("vector").orderBy(F.xxhash64("vector")).limit(wanted).collect()
    if not chosen:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = np.array([r.vector for r in chosen])
    cells = partial(_by_pivot, pivots=pivots)
    data = materialize(data.mapInPandas(cells, "vector array<double>, ids array<long>, cell int, far double"), "voronoi-cells")
    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    queries = materialize(queries.mapInPandas(cells, "query_id long, vector array<double>, cell int, far double"), "voronoi-queries")

    # At most MAX_PIVOTS rows each.
    held = {r.cell: (r.far, r.n, r.rows) for r in data.groupBy("cell").agg(F.max("far").alias("far"), F.sum(F.size("ids")).alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    asked = {r.cell: (r.far, r.n) for r in queries.groupBy("cell").agg(F.max("far").alias("far"), F.count(F.lit(1)).alias("n")).collect()}
    plan = visits(pivots, {g: x[:2] for g, x in held.items()}, {q: far for q, (far, _) in asked.items()}, k)
    # Large groups are searched in parts, and many visitors in slices.
    visitors = Counter()
    for q, groups in plan.items():
        visitors.update(dict.fromkeys(groups, asked[q][1]))
    sizes = {g: (-(-rows // (2 * GROUP_ROWS)), -(-visitors[g] // SLICE_QUERIES)) for g, (_, _, rows) in held.items() if visitors[g]}
    spark = vectors.sparkSession
    # At most a row for each pair of pivots, whatever the number of parts.
    routes = [(q, g, *sizes[g]) for q, groups in plan.items() for g in groups]
    routes = spark.createDataFrame(pd.DataFrame(routes, columns=["from_cell", "to_cell", "parts", "slices"]), "from_cell int, to_cell int, parts int, slices int")
    sizes = spark.createDataFrame(pd.DataFrame([(g, *n) for g, n in sizes.items()], columns=["in_cell", "parts", "slices"]), "in_cell int, parts int, slices int")
    each_part, each_slice = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("parts", "slices"))
    own_slice, own_part = (F.pmod(F.xxhash64(c), n).cast("int") for c, n in (("query_id", "slices"), ("vector", "parts")))
    sent = queries.join(F.broadcast(routes), F.col("cell") == F.col("from_cell")).select("to_cell", each_part.alias("part"), own_slice.alias("slice"), "query_id", "vector")
    dealt = data.join(F.broadcast(sizes), F.col("cell") == F.col("in_cell")).select("cell", own_part.alias("of_part"), each_slice.alias("of_slice"), "ids", "vector")
    found = sent.groupBy("to_cell", "part", "slice").cogroup(dealt.groupBy("cell", "of_part", "of_slice")).applyInPandas(lambda key, a, b: search_block(key, a, b, k), FOUND)
    return merge_found(found, k, -F.col("hit.low"))


def top_integer_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth vector, the 5 rows with the largest inner product.

    Components count as ``floor(256 * x)``, so scores are whole numbers.
    """
    rows = usable(embeddings(spark, source_dir)).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    found = exact_top_k(rows, F.col("vec_id") % 50 == 0, 5)
    return found.withColumn("score", F.col("score").cast("long"))
