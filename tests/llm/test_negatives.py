"""Hard negatives against plain Python over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import negatives

SCHEMA = "vec_id long, label int, vector array<double>, score double"


def expected(rows, anchors, positives=5, least=50, most=95):
    """rows: vec_id -> (label, vector of whole numbers)."""
    out = set()
    for a in anchors:
        label, own = rows[a]
        score = {i: sum(int(x) * int(y) for x, y in zip(own, v)) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == label][:positives]:
            fits = [i for i in order if rows[i][0] != label and least * score[p] <= 100 * score[i] <= most * score[p]]
            out |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("scale,length", [(40, 6), (3_000_000, 6), (250, 600)])
def test_products_are_exact(scale, length):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-scale, scale + 1, (n, length)).astype(float) for n in (7, 9))
    primes = negatives.moduli(length * scale * scale)
    got = negatives.exact_products(negatives.residues(a, primes), negatives.residues(b, primes), primes)
    assert got.tolist() == (a.astype(np.int64) @ b.astype(np.int64).T).tolist()


def test_negatives_match_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(2)
    rows = {i: (int(rng.integers(3)) * int(i % 3 > 0), rng.integers(-30, 31, 8).tolist()) for i in range(400)}
    for i in range(100, 220):  # one vector that many rows share
        rows[i] = (rows[i][0], rows[3][1])
    rows[7] = (1, rows[7][1][:5])  # a short vector
    odd = [(None, 1, [1.0] * 8), (900, None, [1.0] * 8), (901, 1, None), (902, 1, [None] + [1.0] * 7), (903, 1, [float("nan")] * 8), (904, 1, [float("inf")] * 8), (905, 1, [1e12] * 8)]
    table = [(i, label, [float(x) for x in v]) for i, (label, v) in rows.items()]
    frame = spark.createDataFrame([(*r, 0.5) for r in [*table, *table[:30], *odd]], SCHEMA)
    found = negatives.mine_negatives(frame, F.col("vec_id") % 20 == 0)
    got = [(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, range(0, 400, 20))


def test_large_scores_and_no_rows(spark):
    big = {0: (0, [2**30, 3]), 1: (0, [2**30, 2]), 2: (1, [2**29 + 1, 7]), 3: (1, [1, 1])}
    frame = spark.createDataFrame([(i, label, [float(x) for x in v], None) for i, (label, v) in big.items()], SCHEMA)
    got = {tuple(r[c] for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")) for r in negatives.mine_negatives(frame, F.col("vec_id") == 0).collect()}
    assert got == expected(big, [0]) and got
    assert negatives.mine_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
    assert negatives.mine_negatives(frame.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0
