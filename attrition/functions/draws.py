"""Deterministic pseudo-random values, computed by hashing a seed and a row's key.

Unlike `rand`, they are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudo-random bits per key. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) with the full 53-bit precision of a double."""
    return shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)


def random_index(
    size: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a pseudo-random integer in [0, `size`)."""
    return pmod(random_bits(seed, salt, *keys), lit(size))


def portable_uniform(seed: int, key: Column) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of MD5("seed:key"), reproducible in any SQL engine."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
