"""Deterministic pseudo-random values generated by hashing row keys.

Unlike `rand`, these values do not depend on partitioning or row order, so a task that is retried
after an executor loss produces the same results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 123

_MANTISSA_BITS = 53


def seeded_hash(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a seeded 64-bit hash of the key columns. Different salts give independent values."""
    return xxhash64(lit(salt), lit(seed), *key_cols)


def random_order(salt: str, seed: int, key_col: str) -> list[Column | str]:
    """Return sort keys that put rows in pseudo-random order. `key_col` must be unique."""
    return [seeded_hash(salt, seed, key_col), key_col]


def random_int_below(
    bound: Column, salt: str, seed: int, *key_cols: Column | str
) -> Column:
    """Return a pseudo-random integer in [0, bound)."""
    return pmod(seeded_hash(salt, seed, *key_cols), bound)


def random_uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed pseudo-random double in [0, 1)."""
    return shiftrightunsigned(
        seeded_hash(salt, seed, *key_cols), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)
