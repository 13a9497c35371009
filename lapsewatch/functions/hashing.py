"""Hashes that are portable across engines, and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_MANTISSA_BITS = 53


def md5_to_long(text: Column | str, n_digits: int) -> Column:
    """Return the first `n_digits` hex digits (at most 15) of the text's MD5 as a non-negative long."""
    return conv(substring(md5(text), 1, n_digits), 16, 10).cast("long")


def hash_to_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniform pseudo-random value in [0, 1).

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)
