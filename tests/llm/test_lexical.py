"""Ranked word search against scoring every text. All texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from eventmart.llm import lexical

SCHEMA = "doc_id long, text string, score double, rank int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, items, k):
    found = [(i, plain_terms(t)) for i, t in docs]
    total, words = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    held = Counter(t for _, ts in found for t in set(ts))
    out = Counter()
    for item, text in set(items):
        asked = plain_terms(text)
        scores = []
        for i, ts in found:
            if not ts or i is None:
                continue
            count, m = Counter(ts), 75 + 25 * len(ts) * total // words
            s = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m)) for t in asked if t in count)
            scores += [(-s, i)] * (s > 0)
        out.update((item, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1))
    return out


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(4)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "né", "x9", "Éa", "ß") for b in ("", "ri", "TO", "ʃu", "7")]
    weight = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(rng.choice(vocabulary, int(rng.integers(1, 120)), p=weight / weight.sum())) for _ in range(300)]
    texts += [texts[5]] * 100 + [None, "", " .,-\x7f", "kari " * 40_000, " ".join(f"w{i}" for i in range(30_000)), "İstanbul KARI lo"]
    docs = [*enumerate(texts), (3, texts[9]), (3, texts[3]), (None, texts[4])]
    items = [(i, texts[i * 7] + ", lori!") for i in range(12)] + [(3, texts[21] + ", lori!"), (20, None), (21, "absent"), (22, "w17 w17 w18"), (5, "kari"), (None, "néto")]
    return docs, items


def ranked(spark, docs, items, k):
    frame = spark.createDataFrame([(*r, 0.5, 1) for r in docs], SCHEMA).repartition(5)
    found = lexical.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k)
    return Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect())


@pytest.mark.parametrize("block", [2_048, 16])
def test_ranking_matches_a_full_search(spark, tables, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_ROWS", block)
    monkeypatch.setattr(lexical, "QUERIES", 6 if block == 16 else 256)
    docs, items = tables
    assert ranked(spark, docs, items, 20) == expected(docs, items, 20)


def test_no_documents_or_items(spark, tables):
    docs, items = tables
    assert not ranked(spark, docs[:0], items, 5) and not ranked(spark, [(1, None)], items, 5) and not ranked(spark, docs, items[:0], 5)


def test_bounds_leave_out_most_documents(tables):
    docs, _ = tables
    queries = lexical.Queries(["x9to x9ri x97"])
    block = lexical._slices([(i, len(lexical.terms(t)), lexical.bit_places(np.array([lexical.crc32(w) for w in lexical.terms(t)], np.uint32), 0, 512).ravel()) for i, t in docs[:300]], 512)
    queries.weigh({}, 300, 15_000)
    (_, bound), = queries.bounds(512, np.array(block["lengths"]), block["slices"])
    held = np.array([bool({b"x9to", b"x9ri", b"x97"} & set(lexical.terms(t))) for _, t in docs[:300]])
    assert (bound[0][held] > 0).all() and (bound[0][~held] == 0).mean() > 0.8
