"""Remove lines that repeat an earlier line, exactly or but for one word.

Lines are compared as words. Two lines are near when one edit (a word replaced,
added or taken out) turns one into the other. They are found through their
deletion neighbourhoods: every line stands under its own hash and under those of
all its variants with one word left out, and near lines meet under one of them.
Variants that agree with the same place left out are one replaced word apart; a
variant that agrees with a whole line is one added word apart. Other meetings
may be two edits apart and do not count.

A line has as many variants as words, so lines without any chance are set aside
first: one edit leaves the first or the second half of a line as it was, and a
line that shares neither half with another needs no variants. Nor do short lines,
in which one word is too much of the line: they only go where they repeat exactly.

Only minima are taken over equal variants, never pairs, so a phrase that
millions of lines share costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.common import documents, free_name
from eventmart.session import materialize

MIN_WORDS = 8
LAST_ID = (1 << 63) - 1
LETTER_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
BLOCK_BYTES = 1 << 18
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base & (1 << 64) - 1, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _Runs:
    """Hashes of any run of items: prefix sums of item times base ** place, shifted back to place 0."""

    def __init__(self, items: np.ndarray, base: int):
        size = 1 << int(len(items) + 1).bit_length()
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * _powers(base, size)[: len(items)], out=self.sums[1:])
        self.back = _powers(pow(base, -1, 1 << 64), size)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def hashes_without(self, start: np.ndarray, end: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Hashes of the runs as they read without the item at ``out``."""
        after = (self.sums[end] - self.sums[out + 1]) * self.back[1]
        return (self.sums[out] - self.sums[start] + after) * self.back[start]


class _Lines:
    """The lines of some texts as runs of words: line i has the words first[i] to last[i] - 1."""

    def __init__(self, texts: list[bytes]):
        flat = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[flat], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        words = _Runs(flat.astype(np.uint64) + np.uint64(1), LETTER_BASE).hashes(starts, ends)
        words = (words ^ (words >> np.uint64(32))) * np.uint64(LETTER_BASE)
        self.words = _Runs(words ^ (words >> np.uint64(29)), WORD_BASE)
        self.last = np.searchsorted(starts, np.flatnonzero(flat == 10))
        self.first = np.concatenate([[0], self.last[:-1]])
        self.per_text = np.array([t.count(b"\n") + 1 for t in texts])
        self.offset = np.cumsum(self.per_text) - self.per_text


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, _Lines]]:
    """Rows in blocks of about BLOCK_BYTES of text, which bounds the arrays over their bytes."""
    for x in batches:
        start, size, texts = 0, 0, []
        for i, text in enumerate(x["text"]):
            texts.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= BLOCK_BYTES or i == len(x) - 1:
                yield x.iloc[start : i + 1], _Lines(texts)
                start, size, texts = i + 1, 0, []


def _keyed_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of each line that is not blank and of the halves that a line one edit away may share.

    The partner can be a word longer or shorter, so halves are taken as if the
    line had its own length and one word less.
    """
    for x, lines in _blocks(batches):
        text = np.repeat(np.arange(len(x)), lines.per_text)
        n = lines.last - lines.first
        kept = np.flatnonzero(n)
        text, n, a, b = text[kept], n[kept], lines.first[kept], lines.last[kept]
        half, run = n // 2, lines.words.hashes
        other = np.where(n % 2 == 0, run(a, np.maximum(a, a + half - 1)), ~run(np.maximum(a, b - half - 1), b))
        yield pd.DataFrame(
            {
                "place": x["place"].to_numpy()[text],
                "mark": x["mark"].to_numpy()[text],
                "line": kept - lines.offset[text],
                "words": n,
                "code": run(a, b).view(np.int64),
                "head": run(a, a + half).view(np.int64),
                "tail": (~run(b - half, b)).view(np.int64),
                "other": other.view(np.int64),
            }
        )


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash of each line (left_out -1), then of the line without its first, second, ... word."""
    for x, lines in _blocks(batches):
        found = x["numbers"].map(len).to_numpy()
        number = np.concatenate(x["numbers"].to_list())
        at = number + np.repeat(lines.offset, found)
        size = lines.last[at] - lines.first[at] + 1
        a, b = np.repeat(lines.first[at], size), np.repeat(lines.last[at], size)
        left_out = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) - 1
        cut = lines.words.hashes_without(a, b, a + np.maximum(left_out, 0))
        yield pd.DataFrame(
            {
                "variant": np.where(left_out < 0, lines.words.hashes(a, b), cut).view(np.int64),
                "left_out": left_out.astype(np.int32),
                "place": np.repeat(np.repeat(x["place"].to_numpy(), found), size),
                "line": np.repeat(number, size),
                "code": np.repeat(np.concatenate(x["codes"].to_list()), size),
            }
        )


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to remove: all that repeat, or come within one word of, an earlier line.

    Earlier means a smaller doc_id (a null one is the last), then a smaller line
    number. Lines of fewer than ``min_words`` words have to repeat exactly; blank
    lines stay.

    Columns: place (the doc_id), mark (a hash of the text, which tells rows with
    one id apart) and gone (line numbers from 0).
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("place"), F.xxhash64("text").alias("mark"), "text")
    lines = materialize(
        rows.mapInPandas(_keyed_lines, "place long, mark long, line long, words long, code long, head long, tail long, other long"),
        "lines",
    )
    first = F.min(F.struct("place", "line", "mark")).alias("first")
    least = [F.min(c).alias(c) for c in ("words", "head", "tail", "other")]
    distinct = materialize(lines.groupBy("code").agg(first, F.count(F.lit(1)).alias("times"), *least), "lines-distinct")

    halves = distinct.where(F.col("words") >= max(2, min_words)).select("code", F.explode(F.array("head", "tail", "other")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low < high").select("half")
    candidates = halves.join(shared, "half", "left_semi").select("code").distinct()
    by_text = (
        distinct.select("code", "first")
        .join(candidates, "code", "left_semi")
        .groupBy(F.col("first.place").alias("to_place"), F.col("first.mark").alias("to_mark"))
        .agg(F.collect_list("first.line").alias("numbers"), F.collect_list("code").alias("codes"))
    )
    texts = rows.join(by_text, (F.col("place") == F.col("to_place")) & (F.col("mark") == F.col("to_mark")))
    variants = materialize(
        texts.select("place", "text", "numbers", "codes").mapInPandas(_variants, "variant long, left_out int, place long, line long, code long"),
        "line-variants",
    )

    # Most variants stand alone; only those that several lines share go on.
    shared = variants.groupBy("variant").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low < high").select("variant")
    met = materialize(variants.join(shared, "variant", "left_semi"), "line-variants-met")

    # The earliest line under each variant, by the place left out; -1 is the whole line.
    at = F.struct("place", "line")
    under = met.groupBy("variant", "left_out").agg(F.min(at).alias("first")).groupBy(F.col("variant").alias("of")).agg(
        F.min(F.when(F.col("left_out") < 0, F.col("first"))).alias("whole"),
        F.min(F.when(F.col("left_out") >= 0, F.col("first"))).alias("cut"),
        F.map_from_entries(F.collect_list(F.struct("left_out", "first"))).alias("same"),
    )
    other = F.least(F.element_at("same", F.col("left_out")), F.when(F.col("left_out") < 0, F.col("cut")).otherwise(F.col("whole")))
    near = met.join(under, F.col("variant") == F.col("of")).where(other < at).select(F.col("code").alias("near_code")).distinct()

    # Written first, so that the join with the lines can split up the most common ones.
    judged = distinct.join(near, F.col("code") == F.col("near_code"), "left").where((F.col("times") > 1) | F.col("near_code").isNotNull())
    judged = materialize(judged.select(F.col("code").alias("of_code"), "first", F.col("near_code").isNotNull().alias("near")), "lines-judged")
    again = F.struct("place", "line", "mark") != F.col("first")
    gone = lines.select("place", "mark", "line", "code").join(judged, F.col("code") == F.col("of_code")).where(again | F.col("near"))
    return gone.groupBy("place", "mark").agg(F.sort_array(F.collect_set("line")).alias("gone"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` with repeated lines taken out of the texts; other columns stay.

    Every row stays, if need be with an empty text; a null text stays null.
    Repeated rows of one id and text are one document and keep the same lines.
    ``removed`` names a column to add with the numbers of the lines taken out.
    """
    gone = repeated_lines(docs, min_words)
    place, mark, lost = (free_name(docs, c) for c in ("of_place", "of_mark", "lines_gone"))
    gone = materialize(gone.select(F.col("place").alias(place), F.col("mark").alias(mark), F.col("gone").alias(lost)), "lines-gone")
    same = (F.coalesce(docs["doc_id"], F.lit(LAST_ID)) == F.col(place)) & (F.xxhash64(docs["text"]) == F.col(mark))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(F.col(lost), i.cast("long"))), "\n")
    out = docs.join(gone, same, "left").withColumn("text", F.when(F.col(lost).isNull(), F.col("text")).otherwise(left))
    if removed:
        out = out.withColumn(removed, F.coalesce(lost, F.array().cast("array<long>")))
    return out.select(*docs.columns, *[removed] * bool(removed))


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document: how many lines it has, which repeat earlier ones, and its text without them."""
    docs = documents(spark, source_dir).select("doc_id", "text").withColumn("n_lines", F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)))
    return without_repeated_lines(docs, removed="removed_lines").select("doc_id", "n_lines", F.size("removed_lines").alias("n_removed"), "removed_lines", "text")
