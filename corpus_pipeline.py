"""Turn raw documents into training sequences.

The stages score and drop poor texts, take out repeated lines, keep one of each
group of near duplicates, mix the sources to their target weights and pack the
result into sequences. Each stage reads what the one before it wrote.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.common import documents, free_name
from eventmart.llm.lines import without_repeated_lines
from eventmart.llm.mixing import mixed_documents
from eventmart.llm.packing import VOCABULARY, pack_documents
from eventmart.llm.quality import keep_good_documents, read_labels
from eventmart.llm.simhash import keep_one_of_each_group
from eventmart.session import materialize


def drop_poor_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labels in ``source_dir``, accepts."""
    return keep_good_documents(docs, read_labels(spark, source_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that earlier ones hold; those with nothing left go.

    ``n_chars``, where the table has it, counts the characters that are left.
    """
    gone = free_name(docs, "lines_gone")
    out = without_repeated_lines(docs, removed=gone)
    out = out.where((F.size(gone) == 0) | F.col("text").rlike(r"\S")).drop(gone)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the mix uses, each as often as it uses it."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("drop_poor_texts", drop_poor_texts),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``; the result is the packed pieces."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
