"""64-bit customer surrogate keys.

The key text joins customer_id, birthdate and name with defaults for NULLs.
The default key is the first 8 bytes of the text's MD5 digest read as a signed
big-endian long, computed entirely in the JVM. ``murmur3_key`` gives the same
bits as Hive's 64-bit Murmur3 for compatibility with keys stored by older
loads; it is a vectorized pandas UDF, so use it only where those bits matter.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# The UDF's code travels with the task, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Defaults for missing key parts: customer id, birthdate, name.
KEY_DEFAULTS = ("1", "1900-12-31", "")

# Hive Murmur3 64-bit constants: seed, the two block multipliers, the block
# adder, and the two finalizer multipliers.
MURMUR_SEED = 104729
MURMUR_C1 = 0x87C37B91114253D5
MURMUR_C2 = 0x4CF5AD432745937F
MURMUR_N1 = 0x52DCE729
MURMUR_F1 = 0xFF51AFD7ED558CCD
MURMUR_F2 = 0xC4CEB9FE1A85EC53


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_key_text(customer_id: Column | str, birthdate: Column | str, name: Column | str) -> Column:
    """The text a customer key is computed from."""
    cid, bd, nm = KEY_DEFAULTS
    return F.concat(
        F.coalesce(_col(customer_id), F.lit(cid)),
        F.coalesce(_col(birthdate), F.lit(bd)),
        F.coalesce(_col(name), F.lit(nm)),
    )


def md5_key(text: Column | str) -> Column:
    """First 8 bytes of MD5 over the UTF-8 text, as a signed 64-bit integer."""
    return F.conv(F.substring(F.md5(_col(text)), 1, 16), 16, -10).cast("long")


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _mix(k: np.ndarray) -> np.ndarray:
    return _rotl(k * np.uint64(MURMUR_C1), 31) * np.uint64(MURMUR_C2)


def murmur3_hash64(texts: pd.Series) -> pd.Series:
    """Hive's Murmur3 hash64 over each text's UTF-8 bytes, vectorized by block.

    Rows are laid out as a zero-padded byte matrix; each 8-byte block position
    is hashed for all rows long enough to have it.
    """
    n = len(texts)
    if n == 0:
        return pd.Series([], dtype="int64")
    raw = [("" if t is None else t).encode("utf-8") for t in texts]
    lens = np.fromiter((len(b) for b in raw), dtype=np.int64, count=n)
    width = max(8, int(-(-lens.max() // 8)) * 8)
    mat = np.zeros((n, width), dtype=np.uint8)
    mask = np.arange(width)[None, :] < lens[:, None]
    mat[mask] = np.frombuffer(b"".join(raw), dtype=np.uint8)
    words = mat.view("<u8")
    full = lens // 8
    h = np.full(n, MURMUR_SEED, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for b in range(int(full.max())):
            sel = full > b
            x = h[sel] ^ _mix(words[sel, b])
            h[sel] = _rotl(x, 27) * np.uint64(5) + np.uint64(MURMUR_N1)
        tail = (lens % 8) != 0
        if tail.any():
            h[tail] ^= _mix(words[tail, full[tail]])
        h ^= lens.astype(np.uint64)
        h ^= h >> np.uint64(33)
        h *= np.uint64(MURMUR_F1)
        h ^= h >> np.uint64(33)
        h *= np.uint64(MURMUR_F2)
        h ^= h >> np.uint64(33)
    return pd.Series(h.view(np.int64))


_murmur3_udf = F.pandas_udf(murmur3_hash64, LongType())


def murmur3_key(text: Column | str) -> Column:
    """Hive-compatible 64-bit Murmur3 of the UTF-8 text (NULL text hashes as empty)."""
    return _murmur3_udf(_col(text))
