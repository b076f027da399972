"""Vector searches against all inner products. The vectors are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventmart.llm import hilbert, voronoi
from eventmart.llm.vectors import least_of_best, search_above, usable


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    data = rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, (900, 1))
    data[100:400] = data[5]  # one vector that a third of all rows share
    return data.astype(np.float32)


def _frame(spark, data):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(10_000, None), (10_001, [None] * 8), (10_002, [float("nan")] * 8), (10_003, [float("inf")] * 8), (None, [1.0] * 8)]
    return usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))


def _best(data, i, k):
    score = (data.astype(float) * data[i].astype(float)).sum(axis=1)
    score[i] = -np.inf
    return np.lexsort((np.arange(len(data)), -score))[:k].tolist()


@pytest.mark.parametrize("slice_queries", [16_384, 7])
@pytest.mark.parametrize("search", ["voronoi", "hilbert"])
def test_search(spark, table, search, slice_queries, monkeypatch):
    for module in (voronoi, hilbert):
        monkeypatch.setattr(module, "SLICE_QUERIES", slice_queries)
    monkeypatch.setattr(voronoi, "GROUP_ROWS", 60)
    monkeypatch.setattr(hilbert, "BLOCK_ROWS", 60)
    run = voronoi.exact_top_k if search == "voronoi" else hilbert.nearest
    found = run(_frame(spark, table), F.col("vec_id") % 20 == 0, 5).toPandas().sort_values(["query_id", "rank"])
    got = found.groupby("query_id")["vec_id"].agg(list)
    want = {i: _best(table, i, 5) for i in range(0, 900, 20)}
    assert set(got.index) == set(want)
    if search == "voronoi":
        assert got.to_dict() == want
    else:
        assert sum(len(set(got[i]) & set(want[i])) for i in want) >= 0.9 * 5 * len(want)


def test_few_and_no_vectors(spark, table):
    for run in (voronoi.exact_top_k, hilbert.nearest):
        assert run(_frame(spark, table[:3]), F.col("vec_id") == 0, 5).count() == 2
        assert run(_frame(spark, table[:0]), F.col("vec_id") == 0, 5).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert.hilbert_key(cells, 3))]
    assert set(np.abs(np.diff(path, axis=0)).sum(axis=1)) == {1}


def test_a_block_returns_only_rows_that_can_be_among_the_best(table):
    data = table[400:].astype(float)
    least = least_of_best(data[:3], data[:300], 5)
    queries = pd.DataFrame({"query_id": [0, 1, 2], "vector": list(data[:3]), "least": least})
    rest = pd.DataFrame({"ids": [np.array([i]) for i in range(300, 500)], "vector": list(data[300:])})
    found = search_above(queries, rest, 5)
    want = {(q, i) for q in range(3) for i in _best(data, q, 5) if i >= 300}
    assert want <= set(zip(found["query_id"], found["vec_id"])) and len(found) < 3 * 5
