"""Web archives in Zstandard files from which single records can be read.

Pages are written as WARC records. Of pages with equal content only one is
stored whole; the others become revisit records that refer to it. Records are
grouped into frames that are compressed on their own. A file, here called a
bundle, ends with two tables: where each record lies within its frame, and how
long each frame is (the seek table of Zstandard's seekable format). So a reader
that wants one record fetches the tables and one frame. To other tools a bundle
is an ordinary ``.warc.zst`` file: the tables are frames that they skip.

Spark writes the bundles itself, so they reach any store that it can write to,
and a lost task leaves nothing behind. Its text writer puts out the bytes of a
row followed by a line separator; with one row to a file, the separator is the
number that ends a seek table.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.common import free_name
from eventmart.session import materialize, run_dir

FRAME_BYTES, BUNDLE_BYTES, LEVEL = 1 << 20, 1 << 25, 3
#: Marks of Zstandard frames that readers skip, and the number at the end of a seek table.
INDEX_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
PLACE = "<16sIII"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = "record_id string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, refers_to_record string, file string, frame int, offset long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_key(page_id: int | None, digest: str) -> uuid.UUID:
    """The same page with the same content always has the same id."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{'' if page_id is None else page_id}/{digest}")


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool, date: str) -> tuple[uuid.UUID, bytes]:
    """A page's record and its id. A revisit of the page ``original`` leaves the payload out."""
    digest = payload_digest(payload)
    key = record_key(page_id, digest)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{key.urn}>",
        "WARC-Date": date,
        # Control characters and spaces would break the header.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f-\xa0]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": IDENTICAL if revisit else None,
        "WARC-Refers-To": f"<{record_key(original, digest).urn}>" if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": original if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return key, b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def bundle(records: list[tuple[uuid.UUID, bytes]], frame_bytes: int) -> bytes:
    """Records in frames of about ``frame_bytes`` before compression, then both tables, without the closing number."""
    frames, sizes, places = [], [], []
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    held: list[bytes] = []
    used = 0
    for i, (key, record) in enumerate(records):
        places.append(struct.pack(PLACE, key.bytes, len(sizes), used, len(record)))
        held.append(record)
        used += len(record)
        if used >= frame_bytes or i == len(records) - 1:
            frames.append(pack(b"".join(held)))
            sizes.append(struct.pack("<II", len(frames[-1]), used))
            held, used = [], 0
    index = b"".join(places)
    # The seek table's length counts the nine bytes after its entries.
    seek = struct.pack("<II", SEEK_FRAME, 8 * len(sizes) + 9) + b"".join(sizes) + struct.pack("<IB", len(sizes), 0)
    return b"".join([*frames, struct.pack("<II", INDEX_FRAME, len(index)), index, seek])


class Bundle:
    """One bundle behind a seekable file; nothing but the tables and the frames asked for is read."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(-9, io.SEEK_END)
        frames, _, mark = struct.unpack("<IBI", file.read(9))
        if mark != SEEK_END:
            raise ValueError("not a seekable Zstandard file")
        self.tables = end - 8 * frames - 8
        file.seek(end - 8 * frames)
        self.sizes = list(struct.iter_unpack("<II", file.read(8 * frames)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def places(self) -> Iterator[tuple[uuid.UUID, int, int, int]]:
        """Id of each record, its frame, and its offset and length there."""
        self.file.seek(self.starts[-1] + 8)
        for key, *place in struct.iter_unpack(PLACE, self.file.read(self.tables - self.starts[-1] - 8)):
            yield uuid.UUID(bytes=key), *place

    def frame(self, number: int) -> bytes:
        self.file.seek(self.starts[number])
        return zstandard.ZstdDecompressor().decompress(self.file.read(self.sizes[number][0]))

    def record(self, key: uuid.UUID) -> bytes:
        for found, frame, offset, length in self.places():
            if found == key:
                return self.frame(frame)[offset : offset + length]
        raise KeyError(key)


def parse_record(record: bytes) -> dict:
    """Fields of a record as in ``HEADERS``, and its payload (None for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, original = (fields.get(k) for k in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": page and int(page),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        # A revisit keeps the length in the page's own HTTP header.
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "refers_to": original and int(original),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": None if revisit else payload,
    }


def with_originals(pages: DataFrame, original: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with the largest page_id of equal content, null where no other page has it.

    Content under ``least_bytes`` is never compared.
    """
    mark, of = free_name(pages, "content_mark"), free_name(pages, "content_of")
    marked = pages.withColumn(mark, F.when(F.octet_length("html") >= least_bytes, F.sha2("html", 256)))
    groups = marked.where(F.col(mark).isNotNull()).groupBy(F.col(mark).alias(of)).agg(F.max("page_id").alias(original), F.count(F.lit(1)).alias("n"))
    # Written first, so that Spark knows how large the table is when it picks the join.
    groups = materialize(groups.where(F.col("n") > 1).drop("n"), "warc-originals")
    return marked.join(groups, F.col(mark) == F.col(of), "left").drop(mark, of)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as bundles of WARC records under ``path``, a new folder.

    One record for each row, null html as an empty page. Among pages of equal
    html of at least ``least_bytes`` bytes, the one with the largest page_id is
    stored whole and the others refer to it. Rows that share that page_id are
    all stored whole, as are pages without an id if no equal page has one.
    ``date`` is the time of the crawl, which the pages do not carry. Other
    columns are ignored; an empty table gives an empty archive.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = with_originals(rows, "original", least_bytes)
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    # Ids travel as text: pandas turns whole numbers beside nulls into floats.
    rows = rows.select(F.col("page_id").cast("string"), "url", "html", F.col("original").cast("string"), revisit.alias("revisit"))

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for x in batches:
            for page, url, html, original, again in x.itertuples(index=False):
                page, original = (None if v is None else int(v) for v in (page, original))
                held.append(warc_record(page, url, html.encode("utf-8", "surrogatepass"), original, again, date))
                size += len(held[-1][1])
                if size >= BUNDLE_BYTES:
                    yield pd.DataFrame({"bundle": [bundle(held, FRAME_BYTES)]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"bundle": [bundle(held, FRAME_BYTES)]})

    end = struct.pack("<I", SEEK_END).decode("latin-1")
    files = rows.mapInPandas(bundled, "bundle binary").select(F.col("bundle").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def _parsed(batches: Iterator[pd.DataFrame], payloads: bool) -> Iterator[pd.DataFrame]:
    for x in batches:
        for file, content in zip(x["path"], x["content"]):
            source = Bundle(io.BytesIO(content))
            last, text, rows = None, b"", []
            for _, frame, offset, length in source.places():
                if frame != last:
                    if rows:
                        yield _table(rows, payloads)
                    last, text, rows = frame, source.frame(frame), []
                rows.append({**parse_record(text[offset : offset + length]), "file": file, "frame": frame, "offset": offset})
            if rows:
                yield _table(rows, payloads)


def _table(rows: list[dict], payloads: bool) -> pd.DataFrame:
    out = pd.DataFrame(rows)
    for name in ("page_id", "refers_to"):
        out[name] = pd.array([r[name] for r in rows], dtype="Int64")
    return out if payloads else out.drop(columns="payload")


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record under ``path``: ids, type, length and digest of the full page, place in the archive and payload.

    Content that no longer fits its digest fails the read.
    """
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("path", "content")
    return files.mapInPandas(partial(_parsed, payloads=payloads), f"{HEADERS}{', payload binary' * payloads}")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and read back what the archive holds of each."""
    path = run_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet"), path)
    return read_archive(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id", "file", "frame", "offset")
