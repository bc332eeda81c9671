"""Stable hashing of keys, identical in every process and language."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARD_MODULUS = 10 ** 8


def sha1_mod(key: Column, modulus: int = SHARD_MODULUS) -> Column:
    """(SHA-1 digest of the UTF-8 key as an unsigned big-endian integer) mod modulus.

    The 40 hex digits are folded left to right (Horner's rule) keeping the
    running value below the modulus, so the whole computation stays in longs.
    """
    digits = F.split(F.sha1(key), "")
    values = F.transform(digits, lambda d: F.conv(d, 16, 10).cast("long"))
    return F.aggregate(values, F.lit(0).cast("long"),
                       lambda acc, v: (acc * 16 + v) % F.lit(modulus).cast("long"))
