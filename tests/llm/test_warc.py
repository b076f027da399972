"""Archives are read back as they were written. All pages are made up."""

from __future__ import annotations

import io
from collections import Counter

import pytest
import zstandard

from eventmart.llm import warc

SCHEMA = "page_id long, url string, html string, original long, content_mark string"
SAME = "<p>the same\r\n\r\npage</p>"


@pytest.fixture(scope="module")
def pages():
    rows = [(i, f"http://a.example/{i}?q=ä b\r\nX: y", f"<p>page {i} é</p>" * (i + 1)) for i in range(40)]
    rows += [(i, None, SAME) for i in range(100, 160)] + [(200, "u", None), (201, "u", ""), (202, "u", "long " * 500_000)]
    return [*rows, rows[3], (159, None, SAME), (None, "u", SAME), (None, "u", "no id"), (None, "v", "no id")]


def archived(spark, pages, path, **options):
    frame = spark.createDataFrame([(*p, 1, "x") for p in pages], SCHEMA).repartition(3)
    warc.write_archive(frame, path, **options)
    return warc.read_archive(spark, path).collect()


def test_pages_survive(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 3_000)
    monkeypatch.setattr(warc, "FRAME_BYTES", 700)
    got = archived(spark, pages, str(tmp_path / "a"))
    kept = {r.record_id: bytes(r.payload) for r in got if r.payload is not None}
    whole = [(r.page_id, kept[r.refers_to_record or r.record_id].decode(), r.payload_bytes, r.payload_digest) for r in got]
    assert Counter(whole) == Counter((i, t or "", len((t or "").encode()), warc.payload_digest((t or "").encode())) for i, _, t in pages)
    revisits = {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"}
    assert revisits == {(i, 159) for i in [None, *range(100, 159)]} | {(200, 201)}
    assert len({r.file for r in got}) > 3 and all((r.payload is None) == (r.refers_to is not None) for r in got)


def test_small_pages_are_stored_whole(spark, pages, tmp_path):
    got = archived(spark, pages, str(tmp_path / "a"), least_bytes=1)
    assert {r.page_id for r in got if r.record_type == "revisit"} == {None, *range(100, 159)}


def test_single_records_and_other_tools(spark, pages, tmp_path):
    archived(spark, pages, str(tmp_path / "a"))
    for file in (tmp_path / "a").glob("part-*"):
        content = file.read_bytes()
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
        bundle = warc.Bundle(io.BytesIO(content))
        records = [bundle.record(key) for key, *_ in bundle.places()]
        assert len(plain) == sum(map(len, records)) and all(r in plain for r in records)
    with pytest.raises(KeyError):
        bundle.record(warc.record_key(-1, "x"))


def test_damage_and_no_pages(spark, tmp_path):
    _, record = warc.warc_record(1, "u", b"payload", None, False, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"payload", b"paxload"))
    assert archived(spark, [], str(tmp_path / "a")) == []
