"""Seeded, partition-independent pseudo-random numbers.

``rand(seed)`` depends on how rows are partitioned, so draws made with it
change when a task is retried on another layout.  A hash of the seed, a
purpose string and the row's key gives the same draw wherever the row lands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A uniform non-negative 60-bit integer from md5(seed:purpose:keys)."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("bigint")


def hash_bit(h: str | Column, bit: int) -> Column:
    """True when bit ``bit`` (0 = lowest) of a hash column is set."""
    hc = F.col(h) if isinstance(h, str) else h
    return F.shiftright(hc, bit).bitwiseAND(F.lit(1)) == 1


def hash_bucket(h: str | Column, n_bits: int) -> Column:
    """The top ``n_bits`` of a 60-bit hash: buckets in hash order."""
    hc = F.col(h) if isinstance(h, str) else h
    return F.shiftright(hc, HASH_BITS - n_bits).cast("int")
