"""Deterministic, hash-based pseudorandom values.

Each value is a hash of the seed, a salt and the record key, so it is stable across task retries,
reordering and repartitioning. Different salts produce independent values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

MANTISSA_BITS = 53


def random_long(key_columns: Sequence[str], salt: str, seed: int) -> Column:
    """Return a uniformly distributed pseudorandom 64-bit integer."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_columns)


def random_fraction(key_columns: Sequence[str], salt: str, seed: int) -> Column:
    """Return a pseudorandom double uniformly distributed in [0, 1)."""
    return (
        shiftrightunsigned(random_long(key_columns, salt, seed), 64 - MANTISSA_BITS)
        / 2.0**MANTISSA_BITS
    )
