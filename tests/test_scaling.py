"""Tests for query plan scalability properties that results on small inputs cannot reveal."""

import datetime
import re
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan, rows_of
from worklens.operators.chunks import packed_chunks
from worklens.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_lookup,
    split_by_bloom_filter,
)
from worklens.operators.phrase_batches import split_words
from worklens.queries import occupations
from worklens.queries.tables import Tables
from worklens.session import session_defaults
from worklens.settings import SMALL_INPUT_RULES
from worklens.sources.layout import repartition_for_extraction, repartition_for_write
from worklens.sources.schema import ADVERT_SCHEMA


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def largest_partition_fraction(df):
    partition_sizes = Counter(rows_of(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_extraction_prunes_columns_and_pushes_down_year_filter_without_shuffle(
    spark, tiny_tables
):
    tables = Tables(spark, tiny_tables)
    packed_df = packed_chunks(tables.adverts, tables.extractor())
    (read_schema,) = re.findall(r"ReadSchema: (.*)", get_physical_plan(packed_df))
    scanned_columns = [
        name
        for name in re.findall(r"(\w+):", read_schema)
        if name in ADVERT_SCHEMA.names
    ]
    assert scanned_columns == ["job_id", "date", "soc_2020", "full_text"]
    assert "GreaterThanOrEqual(date,2020-01-01)" in get_physical_plan(packed_df)
    assert count_shuffles(packed_df) == 0


@pytest.mark.parametrize(
    "day, below_year, expected",
    [("id % 500", [], 0), ("id div 200", ["day"], 0), ("id % 500", ["day"], 1)],
)
def test_large_input_is_shuffled_only_to_avoid_small_files(
    spark, day, below_year, expected
):
    df = spark.range(0, 50_000, numPartitions=3 * spark.sparkContext.defaultParallelism)
    df = df.selectExpr("id AS row_key", "2024 AS year", f"{day} AS day")
    assert count_shuffles(repartition_for_extraction(df, below_year)) == expected


def test_mostly_sorted_input_shuffles_only_late_arriving_rows(spark):
    day_expr = "if(id % 20 = 0, pmod(hash(id), 400), id div 2000) AS day"
    df = spark.range(
        0, 800_000, numPartitions=3 * spark.sparkContext.defaultParallelism
    )
    df = df.selectExpr("id AS row_key", "2024 AS year", day_expr)
    repartitioned_df = repartition_for_extraction(df, ["day"])
    task_counts_df = repartitioned_df.mapInArrow(
        lambda batches: [pa.record_batch({"rows": [sum(map(len, batches))]})],
        "rows long",
    )
    unshuffled_count = sum(
        count for (count,) in rows_of(task_counts_df)[: df.rdd.getNumPartitions()]
    )
    assert 0.94 * 800_000 < unshuffled_count < 800_000
    assert repartitioned_df.count() == repartitioned_df.distinct().count() == 800_000


@pytest.mark.parametrize(
    "day", ["id div 2000", "id % 300", "greatest(id div 2000, 60)"]
)
def test_daily_partitioning_bounds_task_size_and_file_count(spark, day):
    num_rows = 60_000 * spark.sparkContext.defaultParallelism
    date = f"date_add(date'2024-01-01', int(({day}) % 366)) AS date"
    df = spark.range(num_rows).selectExpr("id AS row_key", "2024 AS year", date)
    assignments_df = repartition_for_extraction(df, ["date"]).select(
        "date", F.spark_partition_id().alias("task")
    )
    files = rows_of(assignments_df.groupBy("task", "date").count())
    rows_per_task = Counter()
    dates = set()
    for task, date, count in files:
        rows_per_task[task] += count
        dates.add(date)
    assert rows_per_task.total() == num_rows and max(rows_per_task.values()) < 21_000
    assert len(files) < len(dates) + len(rows_per_task)


@pytest.mark.parametrize("per_day", [None, {}, {datetime.date(2024, 1, 2): 1}])
def test_daily_partitioning_does_not_drop_or_duplicate_rows(table, per_day):
    dates = [datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)]
    rows = [
        (2024, day, key, job_id)
        for day in dates
        for key in (-1, 7, 7)
        for job_id in ("1", None)
    ]
    adverts_df = table("year int, date date, row_key long, job_id string", rows)
    assert_same_rows(
        repartition_for_extraction(adverts_df, ["date"], per_day=per_day), rows
    )
    assert not rows_of(
        repartition_for_extraction(adverts_df.limit(0), ["date"], per_day=per_day)
    )


@pytest.mark.parametrize("dated", [0, 100])
def test_daily_partitioning_balances_null_dates_across_tasks(spark, dated):
    date_expr = f"if(id < {dated}, date'2024-01-01', NULL) AS date"
    df = (
        spark.range(4_000)
        .selectExpr("id AS row_key", date_expr)
        .withColumn("year", F.year("date"))
    )
    repartitioned_df = repartition_for_extraction(df, ["date"], tasks=4)
    assert_same_rows(repartitioned_df, df)
    rows_per_task = dict(
        rows_of(repartitioned_df.groupBy(F.spark_partition_id()).count())
    )
    assert len(rows_per_task) == 4 and max(rows_per_task.values()) < 1_200


def test_classification_scans_packed_rows_once(spark, tiny_tables):
    flagged_df = Tables(spark, tiny_tables).vocabulary_flags(SMALL_INPUT_RULES)
    assert len(re.findall(r"ReadSchema: .*job_id", get_physical_plan(flagged_df))) == 1


def test_skewed_day_is_split_across_requested_tasks(spark):
    df = spark.range(9000).selectExpr(
        "id AS row_key", "2024 AS year", "least(id, 3000) AS day"
    )
    assert (
        largest_partition_fraction(repartition_for_extraction(df, ["day"], tasks=6))
        < 0.25
    )


def test_chunk_counting_pushes_down_filter_and_prunes_text_column(spark, tiny_tables):
    plan = get_physical_plan(occupations.monthly_intensity(spark, tiny_tables))
    assert "GreaterThanOrEqual(sim_data,0.45)" in plan
    assert "noun_chunk" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "limit, join", [(100_000, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    conf = {
        BROADCAST_LIMIT_SETTING: str(limit),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_defaults(spark, conf):
        assert join in get_physical_plan(
            join_lookup(spark.range(10), spark.range(100), ["id"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, table, how):
    df = table("key int", [(1,)] * 50 + [(2,), (None,)]).repartition(5)
    lookup_df = table(
        "key int, value string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    assert Counter(rows_of(salted_df)) == Counter(
        rows_of(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize(
    "limit, most_strangers", [(0, 9000), (12_800, 900), (2**27, 0)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, limit, most_strangers
):
    df = spark.range(10_000)
    lookup_df = spark.range(1000).select(F.col("id").cast("int"))
    with session_defaults(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        candidate_rows, unmatched_rows = map(
            rows_of, split_by_bloom_filter(df, lookup_df, ["id"])
        )
    assert sorted(candidate_rows + unmatched_rows) == rows_of(df)
    assert set(rows_of(lookup_df)) <= set(candidate_rows)
    assert len(candidate_rows) <= 1000 + most_strangers


def test_salted_join_distributes_skewed_key(spark, no_broadcast):
    df = spark.range(0, 8000, numPartitions=16).select(
        F.sign("id").cast("long").alias("id")
    )
    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert largest_partition_fraction(join_lookup(df, spark.range(5), ["id"])) < 0.5


def test_skewed_month_is_written_by_multiple_tasks(spark):
    df = spark.range(0, 80_000, numPartitions=16).selectExpr(
        "sign(id) AS year", "1 AS month"
    )
    small_partitions_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, small_partitions_conf):
        assert largest_partition_fraction(repartition_for_write(df, ["month"])) < 0.5


def test_pickled_worker_code_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['worklens'] = None;"
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['A b'])).to_pylist())"
    )
    payload = cloudpickle.dumps(split_words)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert stdout.strip() == b"[['a', 'b']]"
