"""The corpus pipeline as a whole, and its stages on awkward tables. All texts are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from eventmart.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, times int, mixed_id long"
WORDS = "stone river light under market seven paper window yellow garden north winter".split()


def sentence(seed: int, words: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words)) + f" no{seed}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    good = [(i, sentence(i) + f"\nline of its own {i}\nthe same short line", "en", "ab"[i % 2]) for i in range(500)]
    poor = [(1000 + i, "zq#x " * 80 + str(i), "en", "a") for i in range(400)]
    long = sentence(5003, 4_000)
    odd = [(None, sentence(5000), None, None), (None, sentence(5001), "en", "b"), (5, sentence(5002), "en", "a"), (2000, long, "en", "b"), (2003, f"new {long} words", "en", "b"), (2001, None, "en", "a"), (2002, "", "en", "a"), good[3]]
    path = str(tmp_path_factory.mktemp("corpus"))
    table = [(*r, len(r[1] or ""), 1, 2) for r in [*good, *poor, *odd]]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in [*good, *poor]], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept[name] = Counter(r.doc_id for r in docs.collect())
    poor = range(1000, 1400)
    assert sum(kept["drop_poor_texts"][i] for i in poor) < 40
    assert {*range(500)} <= set(kept["drop_poor_texts"]) and kept["drop_poor_texts"][None] == 2
    # One of the near copies and one of the repeated rows are gone; unrelated texts without an id stay.
    near = kept["drop_near_copies"]
    assert near[2000] == 1 and near[2003] == 0 and near[1] == near[3] == 1 and near[None] == 2 and near[5] == 2
    assert sum(kept["mix"].values()) > sum(near.values())


def test_run_packs_what_is_left(spark, folder, tmp_path):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and all(0 < r.length <= 1024 for r in pieces)
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("ids", ["own", "none", "one"])
def test_mix_holds_without_ids(spark, ids):
    rows = [({"own": i, "none": None, "one": 7}[ids], sentence(i, 9), "en", "ab"[i % 2], 1, 1, 1) for i in range(400)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, SCHEMA), weights=(9, 1), total_share=0.5, max_repeats=1, block_words=10)
    counts = Counter(r.source for r in mixed.collect())
    assert 175 <= counts["a"] <= 185 and 17 <= counts["b"] <= 23
