"""Corpus operators on documents, against direct searches over small tables. All texts are made up."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from eventmart.llm import licenses, lines, mixing, packing, quality, repeats, simhash, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, code long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def prose(seed: int, words: int = 40) -> str:
    rng = np.random.default_rng(seed)
    return "\n".join(" ".join(rng.choice(WORDS, 10)) + f" w{seed}x{i}" for i in range(max(1, words // 10)))


@pytest.fixture(scope="module")
def docs(spark):
    """Null ids and texts, blank and long texts, repeated rows, copies and columns named like the operators' own."""
    base = [prose(i) for i in range(12)]
    texts = [*base, base[0], base[1].replace("alpha", "omega", 1), base[2] + "\nA last line of quite a few words more than before", None, "", " \n ", "é" * 60, "ab " * 30_000]
    rows = [(i, t, "en", ["a", "b", None][i % 3], 1, 0.5, 7) for i, t in enumerate(texts)]
    rows += [rows[3], (None, base[4], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_apportionment():
    assert mixing.apportion([53, 24, 23], 7) == [3, 2, 2]
    assert mixing.share_out([100, 10, 10], [5, 2, 1], 180, 2) == [140, 20, 20]
    for seats in (1, 10, 999):
        assert sum(mixing.apportion([5.5, 3.0, 0.0, 1.25], seats)) == seats


def test_mix_reaches_targets(docs, empty):
    rows = mixing.mix_sources(docs, block_words=4).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    for source, t in target.items():
        assert abs(taken[source] - t) <= 4
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.mix_sources(docs, block_words=4).collect()))
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_fingerprints_and_groups(docs, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.lower().encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.select("doc_id", "text").collect()
    expected = [(r.doc_id, plain(r.text)) for r in rows]
    root = {code: code for _, code in expected}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    first = defaultdict(list)
    for doc_id, code in expected:
        first[find(code)] += [doc_id] * (doc_id is not None)
    want = Counter((d, f"{c:016x}", min(first[find(c)], default=None)) for d, c in expected)
    assert Counter(map(tuple, simhash.group_near_documents(docs).collect())) == want
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in first.values() if ids)
    assert simhash.group_near_documents(empty).count() == 0


def test_unrelated_texts_stay_without_own_ids(spark):
    texts = [prose(i) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])])


def test_block_search_finds_all_links():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 1 << 64, 3_000, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes[:500] ^ np.uint64(5), codes[:500] ^ np.uint64(1 << 63 | 1 << 40 | 1)]))
    block = codes[np.argsort(simhash.gray_rank(codes))]
    turned = simhash._swap(codes)
    other = turned[np.argsort(simhash.gray_rank(turned))]
    found = {(int(a), int(b)) for x, y in simhash.links_in_block(block, codes, 3) for a, b in zip(x, y)}
    found |= {(int(a), int(b)) for x, y in simhash.links_in_block(other, turned, 3) for a, b in zip(simhash._swap(x), simhash._swap(y))}
    near = {(int(a), int(b)) for a in codes for b in codes[(np.bitwise_count(codes ^ a) <= 3) & (codes != a)]}
    assert found == near


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_line_dedup(spark, docs, empty):
    texts = ["a b c d e f g h i\nx", "a b c d e f g h j", "a b c d e f h i", "z b c d e f g h z", "p q r s t u v w x", "p q r s t u v w x x", "a b c d e f g h i", None, ""]
    texts += ["All rights reserved.\n\nx y", "\nx z\n All  rights reserved.\nx\nx z"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, want = [], {}
    for i, text in enumerate(texts):
        want[i] = []
        for n, words in enumerate(line.split() for line in (text or "").encode().split(b"\n")):
            if words:
                if any(words == o or min(len(words), len(o)) >= 8 and one_edit(words, o) for o in seen):
                    want[i].append(n)
                seen.append(words)
    got = lines.without_repeated_lines(table, removed="gone").collect()
    assert {r.doc_id: r.gone for r in got} == want
    assert {r.doc_id: r.text for r in got}[6] == "" and {r.doc_id: r.text for r in got}[0] == texts[0]
    out = lines.without_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert lines.without_repeated_lines(empty).count() == 0


def test_repeated_passages(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    order = lambda d: repeats.LAST_ID if d is None else d
    first = {}
    for d, t in rows:
        for i in range(len(t) - 49):
            first[t[i : i + 50]] = min(first.get(t[i : i + 50], repeats.LAST_ID), order(d))
    want = Counter()
    for d, t in rows:
        gone = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < order(d):
                gone[i : i + 50] = b"\1" * 50
        want[d, len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(t, gone) if not g)] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect())
    assert got == want
    assert repeats.without_repeats(empty).count() == 0


def test_license_scan(spark, docs, empty):
    texts = ["MIT License. mit license mit\nApache-License é GENERAL public license", "Licensed under CC BY-NC 4.0.", "license of mit", "general public", None, ""]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0][1:7] == (11, 4, 0, 8, "apache,gpl,mit", "apache,gpl,mit")
    assert found[1][1:7] == (7, 0, None, None, "", "cc-by-nc-4.0")
    assert all(found[i].labels == "" and found[i].score == 0 for i in (2, 3, 4, 5))
    assert licenses.scan_licenses(docs).count() == docs.count()
    assert licenses.scan_licenses(empty).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    vocabulary = f"{folder}/{packing.VOCABULARY}"
    ids = defaultdict(list)
    for r in docs.collect():
        ids[r.doc_id].append(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4"))
    pieces = packing.pack_documents(docs, vocabulary, length=64, window_sequences=4).collect()
    held, taken = defaultdict(list), Counter()
    for p in pieces:
        assert any(len(x) == p.doc_tokens and zlib.crc32(x[p.start : p.start + p.length]) == p.ids_crc32 for x in ids[p.doc_id])
        held[p.sequence_id].append((p.offset, p.length))
        taken[p.doc_id] += p.length
    assert taken == {d: sum(map(len, x)) for d, x in ids.items()}
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_quality_learns_from_text(spark, empty):
    texts = [prose(i, 60) if i % 2 else "### $$$ !!! " * (5 + i % 40) for i in range(400)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, None), (400, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    rows = quality.score_documents(table, labels).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == r.doc_id % 2 for r in unseen) >= 0.95 * len(unseen) > 0
    assert quality.score_documents(empty, labels).count() == 0
    assert {r.score for r in quality.score_documents(table.limit(3), labels.limit(0)).collect()} == {0.5}


def test_token_files(spark, tmp_path):
    sizes = [3, 0, 700, 1, 0, 5]
    ids = np.concatenate([np.append(np.arange(1, n + 1), 0) for n in sizes] + [[9, 9]]).astype("<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    (tmp_path / "b.bin").write_bytes(b"")
    for block in (4, 64, 1 << 20):
        rows = token_files.count_tokens(token_files.read_blocks(spark, str(tmp_path), block), 0).orderBy("document").collect()
        assert [r.n_tokens for r in rows] == [*sizes, 2]
        assert [r.closed for r in rows] == [True] * 6 + [False]
        assert [r.start for r in rows] == np.cumsum([0] + [n + 1 for n in sizes]).tolist()


def test_token_file_over_two_gigabytes(spark, tmp_path):
    """The file is sparse: it takes up next to no disk."""
    ends, size = [5, (1 << 30) + 3], (1 << 31) + 20
    with open(tmp_path / "large #1%20.bin", "wb") as f:
        for end in ends:
            f.seek(2 * end)
            f.write(b"\1\0")
        f.truncate(size)
    rows = token_files.count_tokens(token_files.read_blocks(spark, str(tmp_path)), 1).orderBy("document").collect()
    assert [(r.start, r.n_tokens, r.closed) for r in rows] == [(0, 5, True), (6, ends[1] - 6, True), (ends[1] + 1, size // 2 - ends[1] - 1, False)]


@pytest.mark.parametrize("most_visits,max_bits", [(4_000_000, 3), (50, 3), (4_000_000, 5)])
def test_fingerprint_links_join_all_near_pairs(spark, monkeypatch, most_visits, max_bits):
    monkeypatch.setattr(simhash, "MOST_VISITS", most_visits)
    rng = np.random.default_rng(6)
    codes = rng.integers(0, 2**64, 400, dtype=np.uint64)
    near = codes[:200]
    for _ in range(3):  # chains of codes, each up to three bits from the one before
        near = near ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 200), dtype=np.uint64))
        codes = np.concatenate([codes, near])
    codes = np.unique(np.append(codes, np.uint64(0)))
    left, right = np.nonzero(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= max_bits, 1))
    want = dict(zip(*map(np.ndarray.tolist, simhash.spanning_forest(codes[left], codes[right]))))
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    links = simhash.fingerprint_links(table, max_bits).toPandas()
    got = simhash.spanning_forest(links["src"].to_numpy().view(np.uint64), links["dst"].to_numpy().view(np.uint64))
    assert dict(zip(*map(np.ndarray.tolist, got))) == want and len(want) > 300
