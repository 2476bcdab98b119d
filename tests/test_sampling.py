"""Tests for the size, error bounds and determinism of samples, random orderings and estimates."""

import itertools
import math
import shutil
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of, run_duckdb_query
from worklens.operators import sampling
from worklens.queries import occupations, text
from worklens.queries.occupations_sql import REGIONAL_INTENSITY
from worklens.queries.tables import Tables
from worklens.queries.text_sql import extraction_ctes

ADVERT_KEYS_SQL = "SELECT job_id, date, soc_2020 FROM adverts"


def is_about_ten_percent(sample_size, population_size):
    return (
        abs(sample_size - population_size / 10) <= 1.6 * math.sqrt(population_size) + 3
    )


def test_duplicate_rows_get_unique_keys_independent_of_file_location(
    spark, tiny_tables, tmp_path
):
    duplicates = pq.read_table(f"{tiny_tables}/adverts.parquet").take([0] * 100)
    for location, partition in itertools.product(("here", "there"), range(3)):
        partition_dir = tmp_path / location / "adverts.parquet" / f"part={partition}"
        partition_dir.mkdir(parents=True)
        pq.write_table(duplicates, partition_dir / f"rows {location}%.parquet")
    first_keys, second_keys = (
        set(rows_of(Tables(spark, tmp_path / location).all_adverts.select("row_key")))
        for location in ("here", "there")
    )
    assert len(first_keys) == 300 and first_keys == second_keys


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000)
    sample = rows_of(sampling.sample_rows(df, 0.1, key="id"))
    assert_same_rows(sampling.sample_rows(df.repartition(7), 0.1, key="id"), sample)
    assert set(rows_of(sampling.sample_rows(df, 0.1, seed=1, key="id"))) != set(sample)
    assert sampling.sample_rows(df, 1.5, key="id").count() == 2000


def test_stratified_sampling_supports_many_strata_and_fraction_overrides(spark):
    df = spark.range(100_000).withColumn("code", F.col("id").cast("string"))
    sample_df = sampling.sample_strata(df, "code", 1.0, key="id", exceptions={"7": 0})
    assert rows_of(df.exceptAll(sample_df)) == [(7, "7")]


def test_random_index_is_uncorrelated_permutation(either_route, spark):
    ids, indices = zip(
        *rows_of(sampling.with_random_index(spark.range(50_000), key="id"))
    )
    assert sorted(indices) == list(range(50_000))
    assert abs(np.corrcoef(ids, indices)[0, 1]) < 0.02


def test_samples_exact_fraction_of_ids_per_year_with_all_their_rows(
    either_route, table
):
    ids = [(2020, str(i)) for i in range(100)] + [
        (2021, "0"),
        (2021, "1"),
        (2022, None),
    ]
    sample = rows_of(
        sampling.sample_ids_per_year(table("year int, job_id string", ids * 2), 0.07)
    )
    assert Counter(year for year, _ in set(sample)) == {2020: 7, 2021: 1}
    assert set(Counter(sample).values()) == {2}


def test_debug_chunks_returns_all_chunks_for_sampled_adverts(spark, odd_tables):
    actual = rows_of(text.debug_chunks(spark, odd_tables, fraction=0.1))
    sampled_keys = {(row[0], row[3]) for row in actual}
    all_chunks_sql = f"""{extraction_ctes()}
    SELECT job_id, soc_2020, date, year, month, noun_chunk, sim_data
    FROM dated LEFT JOIN chunks USING (advert)
    """
    expected = [
        row
        for row in run_duckdb_query(all_chunks_sql, odd_tables)
        if (row[0], row[3]) in sampled_keys
    ]
    assert any(row[5] is None for row in expected)
    assert_same_rows(actual, expected)


def test_random_date_range_is_inclusive(spark):
    dates = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    dated_df = sampling.assign_random_dates(
        spark.range(100), dates[0], dates[-1], key="id"
    )
    assert sorted({row[1] for row in rows_of(dated_df)}) == dates


def test_sampled_intensity_approximates_exact_share(spark, odd_tables):
    national_sql = f"FROM ({REGIONAL_INTENSITY}) WHERE area_level = 'all'"
    exact_by_year = {
        row[0]: (row[3], row[5]) for row in run_duckdb_query(national_sql, odd_tables)
    }
    estimates = rows_of(occupations.sampled_intensity(spark, odd_tables))
    assert len(estimates) == len(exact_by_year)
    for year, jobs, sample_size, share in estimates:
        assert is_about_ten_percent(sample_size, jobs)
        assert exact_by_year[year] == (
            jobs,
            pytest.approx(share, abs=200 / math.sqrt(sample_size)),
        )
    full_df = occupations.sampled_intensity(spark, odd_tables, fraction=1)
    assert_same_rows(
        full_df,
        [(year, jobs, jobs, share) for year, (jobs, share) in exact_by_year.items()],
    )


def test_approximate_percentiles_are_within_rank_tolerance(spark, odd_tables):
    sql = "SELECT year(date), list(sim_data) FILTER (NOT isnan(sim_data)) FROM archive_chunks"
    scores = {
        year: np.array(values)
        for year, values in run_duckdb_query(f"{sql} GROUP BY 1", odd_tables)
    }
    quantiles = rows_of(text.similarity_quantiles(spark, odd_tables))
    assert len(quantiles) == 5 * len(scores)
    for year, percentile, count, score in quantiles:
        assert count == len(scores[year]) and score in scores[year]
        lower_rank = np.mean(scores[year] < score)
        upper_rank = np.mean(scores[year] <= score)
        assert lower_rank - 0.001 <= percentile / 100 <= upper_rank + 0.001
