"""Repartitioning strategies for expensive transformations and partitioned writes."""

import datetime
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.operators.joins import fits_broadcast
from worklens.reporting import ObservedMetrics
from worklens.sources.adverts import ROW_KEY
from worklens.sources.scratch import materialise

# Small-file thresholds: output is acceptable if files average a few megabytes or are few in number.
_MIN_ADVERTS_PER_FILE = 20_000
_FILE_COUNT_THRESHOLD = 600

# A row range ("stretch") is 2**17 consecutive rows of a file. It writes to an output partition
# without a shuffle if at least this fraction of its rows belong there, so to at most 128 of them.
_ROW_RANGE_BITS = 17
_MIN_FILL_RATIO = 1 / 128

# Daily partitions have one row per chunk. A task sorts all its rows before writing, and they need
# many times the memory of the source text, so it gets far fewer adverts than an input split holds.
_ADVERTS_PER_DAILY_TASK = 20_000


def repartition_for_write(df: DataFrame, subpartition_cols: Sequence[str]) -> DataFrame:
    """Rebalance rows by output partition so that each gets a few evenly sized files.

    Skewed partitions are still split across as many tasks as needed.
    """
    return df.hint("rebalance", "year", *subpartition_cols)


def count_adverts_per_day(adverts: DataFrame) -> dict[datetime.date | None, int]:
    """Collect the row count per date. Assumes the dates span only a few years."""
    return dict(adverts.groupBy("date").count().collect())


def repartition_for_extraction(
    adverts: DataFrame,
    subpartition_cols: Sequence[str] = (),
    tasks: int | None = None,
    per_day: Mapping[datetime.date | None, int] | None = None,
) -> DataFrame:
    """Repartition newly read adverts for extraction and a write by year and ``subpartition_cols``.

    Usually nothing is shuffled, or only late-arriving rows that would produce many small files. A
    single full shuffle happens only if the input is not in time order, has too few partitions to
    use all cores, or the caller sets ``tasks``. Setting it is useful when language model inference
    takes far longer than reading the text.

    Partitioning by ``date`` always shuffles, into tasks small enough to sort their chunks in
    memory. Pass ``per_day`` (see ``count_adverts_per_day``) to skip the scan that counts the rows.
    """
    if "date" in subpartition_cols:
        per_day = count_adverts_per_day(adverts) if per_day is None else per_day
        return _repartition_by_date_range(adverts, per_day, tasks)
    num_cores = adverts.sparkSession.sparkContext.defaultParallelism
    num_splits = adverts.rdd.getNumPartitions()
    needs_shuffle = bool(tasks) or num_splits <= num_cores // 2
    if not subpartition_cols:
        return (
            adverts.repartition(tasks or num_cores, ROW_KEY)
            if needs_shuffle
            else adverts
        )
    if (
        not needs_shuffle
        and (compacted_df := _repartition_outlier_rows(adverts, subpartition_cols))
        is not None
    ):
        return compacted_df

    # Rebalancing by size only evens out inputs with several splits per core. Smaller inputs are
    # range-partitioned instead, which requires a sampling pass.
    if tasks or num_splits <= 2 * num_cores:
        repartitioned_df = adverts.repartitionByRange(
            tasks or num_cores, "year", *subpartition_cols, ROW_KEY
        )
    else:
        repartitioned_df = repartition_for_write(adverts, subpartition_cols)
    return repartitioned_df.sortWithinPartitions("year", *subpartition_cols)


def _repartition_by_date_range(
    adverts: DataFrame, per_day: Mapping[datetime.date | None, int], tasks: int | None
) -> DataFrame:
    """Range-partition adverts by date into equally sized tasks, splitting high-volume days.

    Null dates are treated as a single day. The counts only determine partition boundaries: rows
    whose date is missing from ``per_day`` go to the first task.
    """
    if not per_day:
        return adverts
    spark = adverts.sparkSession
    days, counts = zip(
        *sorted(per_day.items(), key=lambda entry: entry[0] or datetime.date.min)
    )
    *offsets, total_rows = accumulate(counts, initial=0)
    min_tasks = math.ceil(total_rows / _ADVERTS_PER_DAILY_TASK)
    tasks = tasks or max(min_tasks, spark.sparkContext.defaultParallelism)

    day_ranges = pa.table(
        {"day": pa.array(days, pa.date32()), "day_start": offsets, "day_size": counts}
    )
    day_ranges = spark.createDataFrame(day_ranges)
    position = F.col("day_start") + F.pmod(F.xxhash64(ROW_KEY), F.col("day_size"))
    return (
        adverts.join(
            F.broadcast(day_ranges),
            adverts["date"].eqNullSafe(day_ranges["day"]),
            "left",
        )
        .withColumn("task", F.zeroifnull(position * tasks / total_rows).cast("int"))
        .repartitionById(tasks, "task")
        .select(*adverts.columns)
        .sortWithinPartitions("year", "date")
    )


def _repartition_outlier_rows(
    adverts: DataFrame, subpartition_cols: Sequence[str]
) -> DataFrame | None:
    """Shuffle only the rows that are not clustered with others from their output partition.

    Return None if most rows are outliers. The decision takes a single scan of the dates.
    """
    partition_hash = F.hash("year", *subpartition_cols)
    row_range = F.shiftright(ROW_KEY, _ROW_RANGE_BITS)
    group_cols = {
        "task": F.spark_partition_id(),
        "stretch": row_range,
        "folder": partition_hash,
    }
    counts_df = materialise(
        adverts.withColumns(group_cols).groupBy(*group_cols).count()
    )
    num_files, total_rows = counts_df.agg(
        F.count_distinct("task", "folder"), F.sum("count")
    ).first()
    if (
        num_files <= _FILE_COUNT_THRESHOLD
        or total_rows >= num_files * _MIN_ADVERTS_PER_FILE
    ):
        return adverts

    row_count = F.sum("count")
    fill_ratio = row_count / F.sum(row_count).over(Window.partitionBy("stretch"))
    dense_df = counts_df.groupBy("stretch", "folder").agg(
        row_count.alias("count"), fill_ratio.alias("share")
    )
    dense_df = dense_df.filter(F.col("share") >= _MIN_FILL_RATIO).groupBy("stretch")
    dense_df = dense_df.agg(
        F.collect_list("folder").alias("own_folders"), row_count.alias("count")
    )
    dense_metrics = ObservedMetrics(dense_df, rows=F.zeroifnull(row_count))
    dense_partitions = materialise(dense_metrics.rows).drop("count")
    if 2 * dense_metrics.figures()["rows"] < total_rows or not fits_broadcast(
        dense_partitions
    ):
        return None

    joined_df = adverts.join(
        F.broadcast(dense_partitions), row_range == F.col("stretch"), "left"
    )
    is_clustered = F.array_contains("own_folders", partition_hash).eqNullSafe(True)
    outliers_df = repartition_for_write(
        joined_df.filter(~is_clustered).select(*adverts.columns), subpartition_cols
    )
    clustered_df = joined_df.filter(is_clustered).select(*adverts.columns)
    return clustered_df.union(
        outliers_df.sortWithinPartitions("year", *subpartition_cols)
    )
