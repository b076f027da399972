"""Remove passages that an earlier document already holds.

A byte goes if a string of ``length`` bytes around it also starts in a document
with a smaller id. A suffix array would settle this by sorting every place of
the corpus by growing prefixes. The same is done here with far fewer rows:
strings are ranked by a short prefix of their content first, those whose rank is
unique drop out, and only the others are compared at full length.

The short rank of a string is the smallest hash among the pieces of ``PIECE``
bytes within it. Equal strings have equal ranks wherever they stand, and
neighbouring strings mostly share one, so a run of strings needs a single row.
Copies of whole texts are settled by a hash of the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.common import documents, written

LENGTH, PIECE = 50, 16
LAST_ID = (1 << 63) - 1
BASE = 0x9E3779B97F4A7C15
RUN_BITS = 12
LONGEST_RUN = (1 << RUN_BITS) - 1
BLOCK = 1 << 20
#: Rows gathered before they are handed to Spark.
ROWS = 500_000


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class Hasher:
    """Rolling hashes of all strings of one length, as polynomials modulo 2**64 over random byte codes."""

    def __init__(self) -> None:
        self.codes = np.random.default_rng(5).integers(1, 1 << 64, 256, dtype=np.uint64)
        self.up, self.down = (_powers(BLOCK + 1, b) for b in (BASE, pow(BASE, -1, 1 << 64)))

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        code = (sums[length:] - sums[:-length]) * self.down[: len(data) - length + 1]
        code ^= code >> np.uint64(32)
        code *= np.uint64(0xD6E8FEB86659FD93)
        return code ^ code >> np.uint64(32)


def short_ranks(data: np.ndarray, hasher: Hasher, length: int) -> np.ndarray:
    """For each string of ``length`` bytes the smallest hash of its pieces."""
    low, width, wanted = hasher(data, PIECE), 1, length - PIECE + 1
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[: len(low) - (wanted - width)], low[wanted - width :])


def runs_of(text: bytes, hasher: Hasher, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rank, start and number of strings of every run of neighbouring strings with one rank."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, BLOCK - length + 1):
        ranks = short_ranks(data[at : at + BLOCK], hasher, length)
        first = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]]))
        size = np.diff(np.append(first, len(ranks)))
        if size.max() > LONGEST_RUN:
            pieces = -(-size // LONGEST_RUN)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first, size = np.repeat(first, pieces) + nth * LONGEST_RUN, np.repeat(size, pieces) - nth * LONGEST_RUN
            size = np.minimum(size, LONGEST_RUN)
        yield ranks[first].view(np.int64), first + at, size


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes to remove from each document: doc and spans, which may overlap.

    ``docs`` has place (the order of documents), mark (a hash of the text), doc (a
    hash of both) and text.
    """

    def frame(x: pd.DataFrame, found: list[tuple]) -> pd.DataFrame:
        of, rank, start, size = zip(*found)
        row = np.repeat(of, [len(r) for r in rank])
        rank, start, size = map(np.concatenate, (rank, start, size))
        return pd.DataFrame({"rank": rank, "mark": x["mark"].to_numpy()[row], "doc": x["doc"].to_numpy()[row], "run": start << RUN_BITS | size})

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for x in batches:
            found, rows = [], 0
            for i, text in enumerate(x["text"]):
                for run in runs_of(_bytes(text), hasher, length):
                    found.append((i, *run))
                    rows += len(run[0])
                    if rows >= ROWS:
                        yield frame(x, found)
                        found, rows = [], 0
            if found:
                yield frame(x, found)

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The least and the greatest text that hold each rank, so a common rank gives two rows a frame."""
        for x in ranked(batches):
            rank, mark = x["rank"].to_numpy(), x["mark"].to_numpy()
            order = np.argsort(rank)
            rank, mark = rank[order], mark[order]
            first = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
            low, high = np.minimum.reduceat(mark, first), np.maximum.reduceat(mark, first)
            two = low < high
            yield pd.DataFrame({"rank": np.concatenate([rank[first], rank[first[two]]]), "mark": np.concatenate([low, high[two]])})

    runs = docs.mapInPandas(ranked, "rank long, mark long, doc long, run long")
    # Ranks that only one text holds are unique; copies of a text do not count.
    # Most ranks are rare: after the sums of each frame, more before the shuffle would only cost time.
    held = docs.mapInPandas(holders, "rank long, mark long").repartition("rank")
    held = held.groupBy("rank").agg(F.min("mark").alias("low"), F.max("mark").alias("high"))
    shared = written(held.where("low < high").select("rank"), "repeats-ranks")
    rivals = runs.select("rank", "doc", "run").join(shared, "rank", "left_semi")
    rivals = rivals.groupBy(F.col("doc").alias("of_doc")).agg(F.collect_list("rank").alias("ranks"), F.collect_list("run").alias("runs"))
    # Of several copies of a text only the first can be an earlier document to others.
    firsts = docs.groupBy("mark").agg(F.min("place").alias("place")).join(docs.select("mark", "place", "doc").distinct(), ["mark", "place"]).select(F.col("doc").alias("of_doc"))
    rivals = written(rivals.join(firsts, "of_doc", "left_semi"), "repeats-rivals")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["rank", "place", "doc", "start", "part"]
        for x in batches:
            rows = []
            for place, doc, text, ranks, runs in zip(*(x[c] for c in ("place", "doc", "text", "ranks", "runs"))):
                text, starts = _bytes(text), runs >> RUN_BITS
                stops = starts + (runs & LONGEST_RUN) + length - 1
                rows += [(r, place, doc, a, text[a:b]) for r, a, b in zip(ranks.tolist(), starts.tolist(), stops.tolist())]
                if len(rows) >= ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    texts = docs.join(rivals, F.col("doc") == F.col("of_doc"))
    parts = texts.select("place", "doc", "text", "ranks", "runs").mapInPandas(cut, "rank long, place long, doc long, start long, part binary")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by rank: strings are compared within a batch and with those of a rank that began before it."""
        hasher = Hasher()
        seen_rank, seen, seen_place = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        for whole in batches:
            ends, at = np.cumsum([len(p) for p in whole["part"]]), 0
            while at < len(whole):
                # As many parts as one block of bytes holds are hashed at once.
                skipped = ends[at - 1] if at else 0
                stop = int(np.searchsorted(ends, skipped + BLOCK, side="right"))
                x, end, at = whole.iloc[at:stop], ends[at:stop] - skipped, stop
                begin = np.concatenate([[0], end[:-1]])
                size = end - begin - length + 1
                place, rank = x["place"].to_numpy(), x["rank"].to_numpy()
                row = np.repeat(np.arange(len(x)), size)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                codes = hasher(np.frombuffer(b"".join(x["part"]), np.uint8), length)[begin[row] + nth]
                if rank[0] != seen_rank:
                    seen, seen_place = seen[:0], seen_place[:0]
                all_codes, all_places = np.concatenate([seen, codes]), np.concatenate([seen_place, place[row]])
                distinct, which = np.unique(all_codes, return_inverse=True)
                earliest = np.full(len(distinct), LAST_ID, np.int64)
                np.minimum.at(earliest, which, all_places)
                again = earliest[which[len(seen) :]] < place[row]
                keep = np.zeros(len(distinct), bool)
                keep[which[len(seen) :][rank[row] == rank[-1]]] = True
                if rank[0] == rank[-1]:
                    keep[which[: len(seen)]] = True
                seen_rank, seen, seen_place = rank[-1], distinct[keep], earliest[keep]
                # Neighbouring strings of one run make one span.
                new_row = nth == 0
                begins = np.flatnonzero(again & (new_row | np.concatenate([[True], ~again[:-1]])))
                stops = np.flatnonzero(again & np.concatenate([new_row[1:] | ~again[1:], [True]]))
                start = x["start"].to_numpy()[row[begins]]
                yield pd.DataFrame(
                    {"doc": x["doc"].to_numpy()[row[begins]], "start": start + nth[begins], "end": start + nth[stops] + length}
                )

    by_rank = parts.repartition("rank").sortWithinPartitions("rank", "place")
    spans = by_rank.mapInPandas(compared, "doc long, start long, end long")
    return spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each document without passages of ``length`` bytes that an earlier one holds.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept
    (the other bytes, joined). One row for each input row. Texts count as UTF-8
    bytes, a null one as empty; passages never cross documents and are judged on
    the input. Rows that share an id are not earlier than one another; a null id
    comes last.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("place"), F.xxhash64("text").alias("mark"), "text")
    rows = rows.withColumn("doc", F.xxhash64("place", "mark"))
    spans = repeated_spans(rows.select("place", "mark", "doc", "text"), length)
    marks = rows.select("place", "mark", "doc").distinct()
    copies = marks.join(marks.groupBy("mark").agg(F.min("place").alias("first")), "mark").where("first < place")
    lost = spans.select("doc", "spans", F.lit(False).alias("copy")).unionByName(
        copies.select("doc", F.lit(None).cast("array<struct<start:long,end:long>>").alias("spans"), F.lit(True).alias("copy"))
    )
    lost = written(lost.select(F.col("doc").alias("of_doc"), "spans", "copy"), "repeats-spans")

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            out = []
            for doc_id, text, spans, copy in zip(x["doc_id"], x["text"], x["spans"], x["copy"]):
                text = _bytes(text)
                merged: list[list[int]] = []
                whole = copy is True or copy == 1.0
                found = [(0, len(text))] if whole and len(text) >= length else sorted((s["start"], s["end"]) for s in (spans if spans is not None and not whole else ()))
                for start, end in found:
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                bounds = [0, *(p for span in merged for p in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                out.append((doc_id, len(text), len(text) - len(kept), len(merged), kept))
            frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))

    joined = rows.join(lost, F.col("doc") == F.col("of_doc"), "left")
    return joined.select("doc_id", "text", "spans", "copy").mapInPandas(cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes removed from each document as repeats of 50 bytes, and a hash of the rest."""
    return without_repeats(documents(spark, source_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
