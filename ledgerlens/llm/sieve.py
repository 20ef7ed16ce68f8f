"""A fixed-size set of hashes that lets a scan skip most rows without a match.

It may let other rows pass, never holds a member back, and takes ``2**SIEVE_BITS``
bytes whatever the data, so that it can go to every task.  An exact join follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_BITS = 22


def sieve(hashes: DataFrame, column: str) -> np.ndarray:
    """Flags by the low bits of the 64-bit numbers in ``column``; at most ``2**SIEVE_BITS / 64`` rows reach the driver."""
    low = F.col(column).bitwiseAND(F.lit((1 << SIEVE_BITS) - 1))
    flag = F.expr("shiftleft(1L, cast(_low % 64 as int))")
    rows = hashes.select(low.alias("_low")).groupBy(F.floor(F.col("_low") / 64).alias("word")).agg(F.bit_or(flag).alias("flags")).collect()
    words = np.zeros(1 << (SIEVE_BITS - 6), dtype=np.int64)
    words[[r["word"] for r in rows if r["word"] is not None]] = [r["flags"] for r in rows if r["word"] is not None]
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def passes(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit numbers may be members."""
    return flags[hashes.astype(np.uint64) & np.uint64((1 << SIEVE_BITS) - 1)]
