"""Top-k ranking. Sort keys are ascending, and the last one must be a unique tie-breaker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.numbers import round_for_sorting


def desc_rounded(measure: str) -> Column:
    """Return a descending sort key, rounded so that floating-point noise does not break ties."""
    return -round_for_sorting(F.col(measure))


def nulls_last(column: str) -> Column:
    """Return a sort key that orders nulls last."""
    return F.struct(F.col(column).isNull(), column)


def with_position(
    df: DataFrame, sort_keys: Sequence[Column], keep_empty: bool = False
) -> DataFrame:
    """Add a 1-based ``position`` to a small DataFrame, such as a top-k list or a yearly series.

    With ``keep_empty``, an empty input produces one row of nulls at position 0.
    """
    entry = F.struct(F.struct(*sort_keys), F.struct(*df.columns).alias("row"))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return (
        df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(explode("entries").alias("index", "entry"))
        .select(
            F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"), "entry.row.*"
        )
    )


def top_k(
    df: DataFrame, sort_keys: Sequence[Column], k: int, keep_empty: bool = False
) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits at most ``k`` rows."""
    return with_position(df.orderBy(*sort_keys).limit(k), sort_keys, keep_empty)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark also applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_keys))
    return df.withColumn("position", position).filter(F.col("position") <= k)
