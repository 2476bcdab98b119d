"""Join a very large table to a lookup table whose size depends on the data.

Vocabularies, word models and id lists are usually small but unbounded, so the lookup is measured
first. If it fits the limit, it is broadcast and the large table is not shuffled. Otherwise both
sides are shuffled, with salted join keys to spread hot keys across tasks. Inner and semi joins
first broadcast a Bloom filter of the lookup keys to drop most non-matching rows.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_SETTING = "spark.worklens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# Adaptive query execution splits any partitions that are still skewed after salting.
_NUM_SALT_BUCKETS = 8

# Per-row memory overhead of a broadcast hash table.
_ROW_OVERHEAD_BYTES = 48

# Each bitmap row holds two 64-bit integers: its index and its bits.
_BITMAP_ROW_BYTES = 16 + _ROW_OVERHEAD_BYTES


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame, limit_fraction: float = 1.0) -> bool:
    """Check whether the estimated size of ``df`` is within a fraction of the broadcast limit.

    This triggers an action, so ``df`` should already be materialised.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return total_bytes <= limit_fraction * get_broadcast_limit(df.sparkSession)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for a lookup of any size.

    ``df`` is not shuffled. The Bloom filter uses one hash function and its bitmap never exceeds
    the broadcast limit: more keys only increase the false positive rate.
    """
    num_buckets = max(get_broadcast_limit(df.sparkSession) // _BITMAP_ROW_BYTES, 1)
    # Equal keys produce the same hash only if they have the same type on both sides.
    key_schema = df.select(*on).union(lookup.select(*on)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    bucket = F.pmod(F.shiftright(key_hash, 6), F.lit(num_buckets))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )

    bitmap = lookup.groupBy(bucket.alias("bitmap_row")).agg(
        F.bit_or(bit_mask).alias("bitmap_bits")
    )
    is_set = (bucket == F.col("bitmap_row")) & (
        bit_mask.bitwiseAND(F.col("bitmap_bits")) != 0
    )
    bitmap = F.broadcast(bitmap)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a materialised ``lookup``."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    if how in ("inner", "left_semi"):
        df, _ = split_by_bloom_filter(df, lookup, on)
    # Salt by partition id: unlike a row hash, it also spreads exact duplicates across buckets.
    salted = df.withColumn(
        "salt", F.pmod(F.spark_partition_id(), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
    )
    return salted.join(replicated_lookup, [*on, "salt"], how).drop("salt")
