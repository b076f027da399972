"""Pack tokenized documents into training sequences that keep the sources mixed.

Sequences hold at most ``length`` tokens and documents are cut freely, so next
to nothing is padding. The order in which documents enter is set by deficit
round-robin: every source has a queue, and each window of sequences gives every
source its share of the tokens plus what it was owed so far. A source that runs
dry, or whose document fills more than its turn, settles up in later windows.

Packing runs in parallel over parts of the corpus. What each source is owed at
the start of a part follows from a prefix sum over the parts before it, so the
balance carries over without one part waiting for another.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from eventmart.llm.common import documents
from eventmart.session import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
PART_TOKENS = 4_000_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from the lines of a rank file; the first free id stands for the end-of-text mark."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def tokenize(docs: DataFrame, vocabulary: str, end_id: int | None = 0, shift: int = 0) -> DataFrame:
    """Token ids of each whole text plus ``shift``, closed by ``end_id`` if there is one.

    Columns: doc_id, source, n_tokens and ids, a binary of little-endian
    unsigned 16-bit ids. ``vocabulary`` is the path of a rank file on the
    driver; its 50,000 lines travel with the tasks. A null text is empty.
    """
    with open(vocabulary, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks.value)
        end = b"" if end_id is None else np.array([end_id], "<u2").tobytes()
        for x in batches:
            ids = []
            for text in x.pop("text"):
                text = text or ""
                tokens = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
                ids.append((np.array(tokens, "<u2") + np.uint16(shift)).tobytes() + end)
            yield x.assign(n_tokens=[len(i) // 2 for i in ids], ids=ids)

    return docs.select("doc_id", "source", "text").mapInPandas(encoded, "doc_id long, source string, n_tokens long, ids binary")


def fill_order(tokens: dict, shares: dict, owed: dict, window: int, least: int) -> Iterator[tuple]:
    """Deficit round-robin: yields (source, tokens) turns until every queue is empty.

    ``tokens`` is what each queue holds, ``shares`` each source's part of a
    window, ``owed`` its balance at the start. Each window hands out exactly
    ``window`` tokens, the last one what is left. No turn is cut below ``least``
    tokens merely because little is owed; later windows take the excess back.
    """
    left, owed = dict(tokens), dict(owed)
    while left:
        room = min(window, sum(left.values()))
        for s in left:
            owed[s] = owed.get(s, 0.0) + shares[s] * room
        while room:
            # The most indebted source goes first; nobody takes more than the window has left.
            s = max(left, key=lambda k: (owed[k], str(k)))
            turn = min(left[s], room, max(least, round(owed[s])))
            yield s, turn
            owed[s] -= turn
            left[s] -= turn
            room -= turn
            if not left[s]:
                del left[s]


def pack_part(part: int, docs: pd.DataFrame, shares: dict, owed: dict, length: int, window: int) -> pd.DataFrame:
    """Pieces of one part's documents, in the order in which sequences take them."""
    docs = docs.sort_values(["place", "doc_id", "n_tokens"], kind="stable")
    names = docs["source"].where(docs["source"].notna(), None).to_numpy(dtype=object)
    queues = {s: np.flatnonzero([n == s for n in names]).tolist()[::-1] for s in dict.fromkeys(names)}
    size, doc_id, ids = docs["n_tokens"].to_numpy(), docs["doc_id"].tolist(), docs["ids"].tolist()
    held = {s: int(size[q].sum()) for s, q in queues.items()}
    done = dict.fromkeys(queues, 0)
    # What does not fill a last sequence goes into shorter ones whose lengths are powers of two, without padding.
    total = sum(held.values())
    tail = [1 << b for b in reversed(range(length.bit_length())) if (total % length) >> b & 1]
    full = total // length
    rows, at = [], 0
    sequence, offset, room = part << 32, 0, length if full else (tail[0] if tail else 0)
    for s, turn in fill_order(held, shares, owed, window, length):
        while turn:
            i = queues[s][-1]
            n = min(turn, room, int(size[i]) - done[s])
            piece = np.frombuffer(ids[i], "<u2", n, 2 * done[s]).astype("<u4")
            rows.append((doc_id[i], done[s], n, zlib.crc32(piece), int(size[i]), sequence, offset, s))
            done[s] += n
            if done[s] == size[i]:
                queues[s].pop()
                done[s] = 0
            turn, room, offset = turn - n, room - n, offset + n
            if not room:
                sequence, offset, at = sequence + 1, 0, at + 1
                room = length if at < full else (tail[at - full] if at - full < len(tail) else 0)
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024, window_sequences: int = 64, end_id: int = 0) -> DataFrame:
    """Every token of every document, in pieces placed in sequences of ``length``.

    Each window of ``window_sequences`` sequences holds the sources in the
    proportions of the whole corpus. Columns: doc_id, start (the document's
    tokens before the piece), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens (with the closing id), sequence_id,
    offset (of the piece in its sequence) and source.

    A null or empty text still gives its closing id. Repeated rows are packed
    each on its own, a null source is a source, a null id stays null, and an
    empty table gives no rows. The few tokens of a part that fill no sequence of
    full length fill shorter ones whose lengths are powers of two.
    """
    tokens = materialize(tokenize(docs, vocabulary, end_id), "packing-tokens")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    parts = total // PART_TOKENS + 1
    placed = tokens.withColumn("place", F.xxhash64("doc_id", "n_tokens")).withColumn("part", F.pmod("place", F.lit(parts)))

    # One row for each part and source, with what the source is owed from the parts before.
    held = placed.groupBy("part", "source").agg(F.sum("n_tokens").alias("held"))
    sums = held.groupBy("part").agg(F.sum("held").alias("part_total"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.select("part", F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("passed"))
    source_before = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    balance = (
        held.withColumn("share", F.sum("held").over(W.partitionBy("source")) / F.lit(max(total, 1)))
        .withColumn("given", F.coalesce(F.sum("held").over(source_before), F.lit(0)))
        .join(sums, "part")
        .select(F.col("part").alias("to_part"), F.col("source").alias("to_source"), "share", (F.col("share") * F.col("passed") - F.col("given")).alias("owed"))
    )

    def packed(key, own: pd.DataFrame, balance: pd.DataFrame) -> pd.DataFrame:
        names = balance["to_source"].where(balance["to_source"].notna(), None)
        return pack_part(int(key[0]), own, dict(zip(names, balance["share"])), dict(zip(names, balance["owed"])), length, length * window_sequences)

    return placed.groupBy("part").cogroup(balance.groupBy("to_part")).applyInPandas(packed, PIECES)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 byte-level BPE tokens.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    return pack_documents(documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
