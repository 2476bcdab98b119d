"""Deterministic pseudo-random values hashed from row keys, so task retries are reproducible."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def hash_uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def hash_bucket(
    num_buckets: int, salt: str, seed: int, *key_cols: Column | str
) -> Column:
    """Hash the key to a uniformly distributed bucket from 0 to ``num_buckets - 1``."""
    return F.floor(hash_uniform(salt, seed, *key_cols) * num_buckets).cast("int")
