"""Near-duplicate documents by SimHash, searched with a Gray-order hierarchical index.

A document's fingerprint holds, for each of 64 bits, the majority over the
hashes of its word shingles, so texts that share most shingles differ in few
bits. Documents are linked when their fingerprints differ in at most
``max_bits`` bits, and groups are the connected components of those links.

All pairs within the bound are found without comparing all pairs. Distinct
fingerprints are sorted by Gray rank, in which neighbours share long bit
patterns, and cut into blocks where their leading bits change. Those bits are
the upper node of a block; inside it, what all fingerprints of smaller and
smaller runs have in common is factored into a mask and its bits. A search adds
up the bits in which a fingerprint differs from the nodes above a run and leaves
out the whole run once they are too many. Differing bits fall into two halves,
one of which holds at most half of them: each fingerprint is therefore searched
in two orders, one for each leading half, with the smaller bound on that half. So
it visits its own block and those few whose leading bits differ in as many places
as that bound allows, whatever the size of the table.

Copies cost nothing, since only distinct fingerprints are compared, and each
task returns a spanning forest of the links it finds instead of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.common import documents, drop_repeated_keys, free_name
from eventmart.llm.components import smallest_reachable
from eventmart.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints to a block, and the number of leading bits that blocks are cut by.
BLOCK, LEAST_DEPTH, MOST_DEPTH = 65_536, 6, 16
RUNS = (1_024, 64, 8)
CHUNK = 1 << 16
#: Fingerprints searched at once, and at most by one task, in one block.
VISITORS, MOST_VISITS = 512, 4_000_000


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: lower-cased A-Z, words between ASCII white space, repeated shingles counted."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[len(words) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts[at : at + CHUNK], stops[at : at + CHUNK])], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, name: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprints("text"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def _swap(codes: np.ndarray) -> np.ndarray:
    return (codes << np.uint64(32)) | (codes >> np.uint64(32))


def _common(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of codes: a mask of the bits that all share, and those bits."""
    both, any_ = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
    mask = ~(both ^ any_)
    return mask, both & mask


def _near(codes: np.ndarray, mask: np.ndarray, bits: np.ndarray, most: int) -> np.ndarray:
    """Whether the shared bits still allow a partner: the bound holds on all bits and, halved, on the leading half."""
    apart = (codes ^ bits) & mask
    return (np.bitwise_count(apart) <= most) & (np.bitwise_count(apart >> np.uint64(32)) <= most // 2)


def links_in_block(block: np.ndarray, visitors: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (visitor, member) within the bound, walking down the runs of one Gray-ordered block."""
    levels = []
    for run in RUNS:
        starts = np.arange(0, len(block), run)
        levels.append((run, *_common(block, starts)))
    for at in range(0, len(visitors), VISITORS):
        some = visitors[at : at + VISITORS]
        who, where, width = np.arange(len(some)), np.zeros(len(some), np.int64), max(len(block), 1)
        for run, mask, bits in levels:
            fan = -(-width // run)
            child = (where[:, None] * fan + np.arange(fan)).ravel()
            parent = np.repeat(who, fan)
            real = child < len(mask)
            child, parent = child[real], parent[real]
            keep = _near(some[parent], mask[child], bits[child], most)
            who, where, width = parent[keep], child[keep], run
        member = (where[:, None] * width + np.arange(width)).ravel()
        who = np.repeat(who, width)
        real = member < len(block)
        member, who = member[real], who[real]
        apart = some[who] ^ block[member]
        keep = (apart != 0) & (np.bitwise_count(apart) <= most)
        yield some[who[keep]], block[member[keep]]


def spanning_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link for each node: every node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    far = label != np.arange(len(nodes))
    return nodes[far], nodes[label[far]]


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) whose components are those of all pairs within ``max_bits``.

    ``codes`` holds distinct fingerprints in the column ``code``.
    """
    spark = codes.sparkSession
    depth = min(MOST_DEPTH, max(LEAST_DEPTH, (codes.count() // BLOCK).bit_length()))
    swapped = F.shiftleft("code", 32).bitwiseOR(F.shiftrightunsigned("code", 32))
    turned = codes.select(F.lit(0).alias("turn"), "code").unionByName(codes.select(F.lit(1).alias("turn"), swapped.alias("code")))
    members = turned.withColumn("block", F.shiftrightunsigned("code", 64 - depth))

    # Leading bits in which a visitor may differ from a block.
    steps = [sum(1 << i for i in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(depth), n)]
    size = {(r.turn, r.block): r["count"] for r in members.groupBy("turn", "block").count().collect()}
    # Blocks in a dense cluster get many visits: those are dealt to several tasks, each with a copy of the block.
    visited = {(turn, block): sum(size.get((turn, block ^ step), 0) for step in steps) for turn, block in size}
    parts = spark.createDataFrame([(*k, -(-n // MOST_VISITS)) for k, n in visited.items()] or [(0, 0, 1)], "turn int, block long, parts int")
    parts = F.broadcast(parts)  # at most two rows for each combination of MOST_DEPTH bits

    # Of two blocks the one with the smaller number is visited, so that each pair is compared once.
    visits = members.withColumn("own", F.col("block")).withColumn("block", F.explode(F.array(*[F.col("block").bitwiseXOR(F.lit(s)) for s in steps])))
    visits = visits.where(F.col("block") <= F.col("own")).join(parts, ["turn", "block"])
    part = F.pmod(F.xxhash64("code"), "parts").cast("int")
    visits = visits.select(F.col("turn").alias("to_turn"), F.col("block").alias("to_block"), part.alias("to_part"), F.col("code").alias("visitor"))
    dealt = members.join(parts, ["turn", "block"]).select("turn", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "code")

    def searched(key, member: pd.DataFrame, visit: pd.DataFrame) -> pd.DataFrame:
        code = member["code"].to_numpy().view(np.uint64)
        code = code[np.argsort(gray_rank(code))]
        left, right = np.empty(0, np.uint64), np.empty(0, np.uint64)
        if len(code) and len(visit):
            for a, b in links_in_block(code, visit["visitor"].to_numpy().view(np.uint64), max_bits):
                left, right = np.concatenate([left, a]), np.concatenate([right, b])
                if len(left) > 1 << 20:
                    left, right = spanning_forest(left, right)
            if len(left):
                left, right = spanning_forest(left, right)
        if key[0]:
            left, right = _swap(left), _swap(right)
        return pd.DataFrame({"src": left.view(np.int64), "dst": right.view(np.int64)})

    found = dealt.groupBy("turn", "block", "part").cogroup(visits.groupBy("to_turn", "to_block", "to_part")).applyInPandas(searched, "src long, dst long")
    return materialize(found.distinct(), "simhash-links")


def _linked(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """The distinct fingerprints in the column ``code``, each with the ``first`` of its rows and the root of its group."""
    codes = materialize(prints.groupBy("code").agg(first.alias("first")), "simhash-distinct")
    roots = smallest_reachable(fingerprint_links(codes.select("code"), max_bits))
    return codes.join(roots, F.col("code") == F.col("node"), "left").select("code", "first", F.coalesce("root", "code").alias("root"))


def group_near_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    Columns: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links of at most ``max_bits`` differing bits reach.
    Texts that are null or without words have the fingerprint zero and form
    groups like any other. One row for each input row; a null doc_id is kept and
    never names a group unless no member has an id.
    """
    prints = materialize(with_fingerprint(docs.select("doc_id", "text"), "code", shingle_words).select("doc_id", "code"), "simhash-prints")
    named = _linked(prints, F.min("doc_id"), max_bits)
    firsts = named.groupBy(F.col("root").alias("of_root")).agg(F.min("first").alias("component_id"))
    members = named.join(firsts, F.col("root") == F.col("of_root")).select(F.col("code").alias("of_code"), "component_id")
    return prints.join(members, F.col("code") == F.col("of_code")).select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Columns are those of ``docs``. Every group keeps exactly one row. Rows
    without an id come last; among rows of one id, or of none, a hash of the text
    decides. Unrelated texts stay even if they share an id or have none.
    """
    prints = with_fingerprint(docs.select("doc_id", "text"), "code", shingle_words).select("doc_id", F.xxhash64("text").alias("mark"), "code")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark"))
    named = _linked(materialize(prints, "simhash-prints"), first, max_bits)
    place, mark, own = (free_name(docs, c) for c in ("first_id", "first_mark", "text_mark"))
    chosen = named.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias(place), F.col("first.mark").alias(mark))
    chosen = materialize(chosen, "simhash-chosen")
    same = F.col("doc_id").eqNullSafe(F.col(place)) & (F.col(own) == F.col(mark))
    kept = docs.withColumn(own, F.xxhash64("text")).join(chosen, same, "left_semi")
    return drop_repeated_keys(kept, "doc_id", own).drop(own)


def near_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return group_near_documents(documents(spark, source_dir))
