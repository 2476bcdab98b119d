"""Column expressions and DataFrame helpers shared by the corpus operators.

Ids may be null or duplicated, so they are never used as join keys. Results are computed per text
and joined back to the input rows on the text's hash key.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from worklens.operators.joins import fits_broadcast, join_lookup, split_by_bloom_filter
from worklens.reporting import ObservedMetrics
from worklens.session import session_defaults
from worklens.sources.scratch import materialise, with_row_ids

# A row id stores its partition id above this many low-order bits.
_ROW_NUMBER_BITS = 33

_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes(column: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def sanitise_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def text_hash_key(column: str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 as ``key``, treating null as empty."""
    return F.unhex(F.substring(F.sha2(text_bytes(column), 256), 1, 32)).alias("key")


def key_rows_by_text(docs: DataFrame) -> DataFrame:
    """Return the text hash ``key`` and the input nested in ``row`` to avoid name collisions."""
    return docs.select(text_hash_key(), F.struct("*").alias("row"))


def join_results_by_key(
    docs: DataFrame, results: DataFrame, how: Literal["left", "left_anti"]
) -> DataFrame:
    """Join full documents on ``key`` with materialised results that cover only some of them.

    If the results are too large to broadcast, the documents are scanned twice, and those ruled out
    by a Bloom filter skip the shuffle.
    """
    if fits_broadcast(results):
        return docs.join(F.broadcast(results), "key", how)
    candidates, unmatched = split_by_bloom_filter(docs, results, ["key"])
    joined = join_lookup(candidates, results, ["key"], how)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def materialise_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Materialise a DataFrame and collect aggregate metrics in the same pass."""
    observed = ObservedMetrics(df, **metrics)
    return materialise(observed.rows), Row(**observed.figures())


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Arrow batch size, unless the caller has already configured it.

    An executor holds several off-heap copies of each task's batch, and a Python worker retains
    that memory afterwards. By default a batch of full documents takes up to 64 MiB.
    """
    return session_defaults(spark, _SMALL_ARROW_BATCH_CONF)


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key for work that is compute-heavy relative to its input size.

    The partition count is explicit, since Spark would otherwise coalesce small partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def with_row_numbers(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, however large the group is.

    A window would sort a whole group in one task. A range-partitioned sort spreads it across tasks
    instead, and only the per-partition row counts are combined. ``group_col`` must not contain
    nulls, and ``order_cols`` should order the rows without ties.
    """
    sorted_df = with_row_ids(df.orderBy(group_col, *order_cols), "sorted_id")
    sorted_df = sorted_df.withColumn(
        "sorted_part", F.shiftright("sorted_id", _ROW_NUMBER_BITS)
    )
    row_count = F.count("*")
    preceding_count = (
        F.sum(row_count).over(Window.partitionBy(group_col).orderBy("sorted_part"))
        - row_count
    )
    offset = (preceding_count - F.min("sorted_id")).alias("sorted_shift")
    partition_offsets = materialise(
        sorted_df.groupBy(group_col, "sorted_part").agg(offset)
    )
    return join_lookup(sorted_df, partition_offsets, [group_col, "sorted_part"]).select(
        *df.columns, (F.col("sorted_id") + F.col("sorted_shift")).alias(output_col)
    )
