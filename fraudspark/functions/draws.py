"""Deterministic pseudo-random values, generated by hashing a seed, a salt and a row's key.

Unlike ``rand()``, they are stable across retries, repartitioning and changes in input order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a random 64-bit integer. For a single bigint key the hash is one-to-one, so distinct keys never collide."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a random double in ``[0, 1)``."""
    return shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)


def random_below(
    upper_bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a random integer in ``[0, upper_bound)``."""
    return pmod(random_bits(seed, salt, *keys), lit(upper_bound)).cast("int")
