"""Deterministic pseudo-random values hashed from row keys, stable across repartitioning and task retries.

Each hash is salted with a `purpose`. Different purposes give independent values even with the same key
and seed, so nested samples remain unbiased.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 12345


def seeded_hash(*keys: Column | str, purpose: str, seed: int = SEED) -> Column:
    """Return a 64-bit hash of the keys, salted with `purpose` and `seed`."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def hash_fraction(*keys: Column | str, purpose: str, seed: int = SEED) -> Column:
    """Hash the keys to a pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(
        seeded_hash(*keys, purpose=purpose, seed=seed), 11
    ) / float(2**53)


def hash_bucket(key: Column | str, num_buckets: Column | int, purpose: str) -> Column:
    """Hash the key to a zero-based bucket index."""
    return F.pmod(seeded_hash(key, purpose=purpose), num_buckets).cast("int")


def in_md5_sample(key: Column, fraction: float, seed: int = SEED) -> Column:
    """Return whether the MD5 of '<seed>:<key>' falls in the lowest `fraction` of the hash space.

    Slower than `hash_fraction`, but the sample can be reproduced in any database or language.
    """
    if fraction >= 1:
        return F.lit(True)
    return (
        F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
        < f"{math.ceil(fraction * 2**32):08x}"
    )
