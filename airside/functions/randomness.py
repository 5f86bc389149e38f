"""Deterministic pseudorandom column expressions.

Each value is a hash of the row's key, so it does not depend on row order, partitioning or task retries.
``purpose`` salts the hash, so values for different purposes are independent even with the same seed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_bits(purpose: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom integer, uniform over the signed 64-bit range."""
    return xxhash64(lit(f"{purpose}:{seed}"), *key_cols)


def random_fraction(purpose: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom double in ``[0, 1)``."""
    return shiftrightunsigned(random_bits(purpose, seed, *key_cols), 11) / float(
        1 << 53
    )


def random_below(
    upper_bound: Column, purpose: str, seed: int, *key_cols: Column | str
) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``."""
    return pmod(random_bits(purpose, seed, *key_cols), upper_bound)
