"""Seeded, partition-independent pseudo-random values per row.

Spark's ``rand(seed)`` depends on how rows fall into partitions; a hash of
(salt, seed, key) gives the same value for a key on any cluster.  Each use
takes its own salt so that two draws with the same seed are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_53_BITS = (1 << 53) - 1


def seeded_hash(salt: str, seed: int, key: Column) -> Column:
    """A 64-bit hash of the key, fixed by salt and seed."""
    return F.xxhash64(F.lit(salt), F.lit(int(seed)).cast("long"), key)


def seeded_uniform(salt: str, seed: int, key: Column) -> Column:
    """A value in [0, 1) that is uniform over keys, fixed by salt and seed."""
    return seeded_hash(salt, seed, key).bitwiseAND(F.lit(_53_BITS)) / float(1 << 53)
