"""Count the tokens of documents in flat token files that have no index.

Such a file is nothing but token ids of fixed width, one document after the
other, each closed by an end-of-document id. Files are read in blocks, in each
of which all closing ids are found at once. A document may begin in one block
and end many blocks later: a prefix scan over a few numbers for each block says
how many tokens and documents came before it and where the last one closed.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from eventmart.session import materialize

BLOCK_BYTES = 1 << 20
#: Files up to this size are read as one value; one task reads about as much of a larger file.
RANGE_BYTES = 1 << 26


def _opened(file: str) -> tuple[FileSystem, str]:
    """A client for the store that holds ``file``, and the path there."""
    scheme, path = file.split(":", 1)
    return FileSystem.from_uri(f"{scheme}:{'//' * (not path.startswith('//'))}{quote(path)}")


def _readable(file: str) -> bool:
    try:
        store, path = _opened(file)
        with store.open_input_file(path):
            return True
    except (OSError, ValueError, NotImplementedError):
        return False


def read_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The files under ``path`` in blocks: file, block (from 0) and data.

    Large files are read in ranges by many tasks, through Arrow's client for their
    store. Where it has none, Spark reads each file as one value, which fails for
    files over 2 GB. ``block_bytes`` has to be a multiple of the width of an id.
    """
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
    large = files.where(F.col("length") > RANGE_BYTES).select(F.col("path").alias("file"), "length")
    some = large.select("file").take(1)
    in_ranges = bool(some) and _readable(some[0].file)

    cuts = F.sequence(F.lit(0), ((F.col("length") - 1) / block_bytes).cast("int"))
    blocks = F.transform(cuts, lambda i: F.substring("content", i * block_bytes + 1, F.lit(block_bytes)))
    whole = files.where(F.col("length") <= RANGE_BYTES) if in_ranges else files
    whole = whole.select(F.col("path").alias("file"), F.posexplode(blocks).alias("block", "data"))
    if not in_ranges:
        return whole

    step = max(1, RANGE_BYTES // block_bytes)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for file, first, length in zip(x["file"], x["first"], x["length"]):
                store, at = _opened(file)
                with store.open_input_file(at) as f:
                    for block in range(first, min(first + step, -(-length // block_bytes))):
                        f.seek(block * block_bytes)
                        data = f.read(min(block_bytes, length - block * block_bytes))
                        yield pd.DataFrame({"file": [file], "block": [block], "data": [data]})

    last = F.floor((F.col("length") - 1) / block_bytes)
    ranges = large.select("file", "length", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(step).cast("long"))).alias("first"))
    # Spark lists a file in one task; its ranges are dealt out before they are read.
    dealt = ranges.repartition(max(1, ranges.count()))
    return whole.unionByName(dealt.mapInPandas(read, "file string, block int, data binary"))


def count_tokens(blocks: DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """Every document of the files behind ``blocks`` with its number of tokens.

    ``blocks`` has file, block and data: little-endian unsigned ids of ``width``
    bytes. Columns: file, document (its place in the file, from 0), start (the
    tokens before it, closing ids included), n_tokens (without the closing id)
    and closed (false for tokens after the last closing id). Null or empty
    blocks hold nothing, and no blocks give no rows. A last id that is cut off
    is not counted.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            ids = [np.frombuffer(d or b"", f"<u{width}", len(d or b"") // width) for d in x.pop("data")]
            # A name for each row, by which the scan's results find back to it.
            row = np.random.default_rng().integers(0, 1 << 63, len(x))
            yield x.assign(row=row, tokens=[len(i) for i in ids], ends=[np.flatnonzero(i == end_id) for i in ids])

    # Written once: the scan reads a few numbers of each block, never the closing ids of a whole file.
    found = blocks.select("file", "block", "data").mapInPandas(scanned, "file string, block int, row long, tokens long, ends array<long>")
    found = materialize(found, "token-blocks")
    order = W.partitionBy("file").orderBy("block", "row")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    scan = found.select("file", "block", "row", "tokens", F.size("ends").alias("closing"), F.array_max("ends").alias("final"))
    scan = scan.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0))).select(
        F.col("row").alias("of_row"),
        "first",
        F.coalesce(F.sum("closing").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max(F.col("final") + F.col("first")).over(before), F.lit(-1)) + 1).alias("open"),
        F.lead("block").over(order).isNull().alias("last"),
    )
    found = found.join(scan, F.col("row") == F.col("of_row")).withColumn("ends", F.transform("ends", lambda e: e + F.col("first")))
    # The tokens after a file's last closing id make an open document that ends with the file.
    total = F.col("first") + F.col("tokens")
    begun = F.coalesce(F.array_max("ends") + 1, F.col("open"))
    ends = F.when(F.col("last") & (begun < total), F.concat("ends", F.array(total))).otherwise(F.col("ends"))
    found = found.select("file", "documents", "open", total.alias("total"), "last", ends.alias("ends"))
    rows = found.select("*", F.posexplode("ends").alias("nth", "end"))
    start = F.when(F.col("nth") == 0, F.col("open")).otherwise(F.get("ends", F.col("nth") - 1) + 1)
    return rows.select(
        "file", (F.col("documents") + F.col("nth")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("total")).alias("closed")
    )
