"""Small storage conventions shared by the write jobs.

Bucketed tables: rows carry ``bucket = pmod(xxhash64(key), n)`` and are
partitioned by it, so a merge rewrites only the buckets a batch touches and a
join on the key prunes untouched buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_of(key: Column | str, buckets: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")
