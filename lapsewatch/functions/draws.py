"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike ``rand()``, these are stable across task retries and repartitioning.
Each use passes its own salt, which keeps the values for different uses independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_long(salt: str, *key_cols: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform 64-bit integer. Distinct values of a single bigint key never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def random_fraction(
    salt: str, *key_cols: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform double in ``[0, 1)``."""
    return shiftrightunsigned(random_long(salt, *key_cols, seed=seed), 11) / float(
        1 << 53
    )


def random_index(
    salt: str, count: Column | int, *key_cols: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform integer in ``[0, count)``."""
    return floor(random_fraction(salt, *key_cols, seed=seed) * count)
