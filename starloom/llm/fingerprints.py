"""Document fingerprints: a digest of hashed byte triplets that similar texts share.

The byte triplets of a text are counted in 256 buckets. The digest holds a code for the
text's length and, for each bucket, the quartile of its count. Digests are compared by a
difference score with an upper bound.

Defined results for odd input: null texts count as empty; texts of fewer than three bytes
count as one short triplet; equal texts have equal digests; every row is handled by
itself, so ties, repeated rows and other columns do not matter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
#: An odd constant that spreads 24-bit triplets over the buckets.
SPREAD = 0x9E3779B1
#: Most that the length adds to the difference, in units of one bucket's quartile.
LENGTH_WEIGHT = 24
CHUNK_BYTES = 1 << 22


def digest_text(text: str | None) -> str:
    """Two hexadecimal digits for the length, then two bits for each bucket."""
    data = np.frombuffer((text or "").encode().ljust(3, b"\0"), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(data) - 2, CHUNK_BYTES):
        part = data[start : start + CHUNK_BYTES + 2].astype(np.uint32)
        triplets = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount((triplets * np.uint32(SPREAD)) >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8).reshape(-1, 4)
    length = min(255, int(8 * np.log2(len(data))))
    return f"{length:02x}" + (codes @ np.array([64, 16, 4, 1], dtype=np.uint8)).astype(np.uint8).tobytes().hex()


def likeness_of(left: pd.Series, right: pd.Series) -> pd.Series:
    """1 for equal digests, 0 at the largest difference."""

    def parts(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(bytes.fromhex("".join(digests)), dtype=np.uint8).reshape(len(digests), -1)
        return data[:, 0].astype(int), np.stack([data[:, 1:] >> shift & 3 for shift in (6, 4, 2, 0)], 2).reshape(len(digests), -1).astype(int)

    if not len(left):
        return pd.Series([], dtype="float64")
    (left_length, left_codes), (right_length, right_codes) = parts(left), parts(right)
    difference = np.abs(left_codes - right_codes).sum(1) + np.minimum(LENGTH_WEIGHT, np.abs(left_length - right_length))
    return pd.Series(1 - difference / (3 * BUCKETS + LENGTH_WEIGHT))


def digest(text: Column) -> Column:
    def digests(texts: pd.Series) -> pd.Series:
        return pd.Series([digest_text(t) for t in texts], dtype=object)

    return F.pandas_udf(digests, "string")(text)


def likeness(left: Column, right: Column) -> Column:
    return F.pandas_udf(likeness_of, "double")(left, right)
