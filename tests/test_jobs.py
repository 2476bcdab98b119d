"""Tests for job outputs, reports, incremental reruns and input validation."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_file_mtimes
from worklens.operators.chunks import ADVERT_KEY, long_chunks
from worklens.operators.language_model import LanguageModelExtractor
from worklens.plans import capitalised, dictionary, threshold
from worklens.plans.options import Inputs, RunOptions
from worklens.plans.upkeep import resume_extraction
from worklens.settings import SMALL_INPUT_RULES, ThresholdRules
from worklens.sources.adverts import filter_by_years, read_adverts
from worklens.sources.tables import read_table

POLISHED = replace(dictionary.POLISHED, rules=SMALL_INPUT_RULES)
CHARTS = {
    "intensity_trend",
    "leading_occupations",
    "economy_series",
    "sector_series",
    "sector_heat_maps",
}


@pytest.fixture(scope="module")
def folder(test_data, tmp_path_factory):
    """Write the sample adverts as Parquet and CSV, dated to one day in each of 2023 and 2024."""
    source_dir = test_data / "sf0.01"
    target_dir = tmp_path_factory.mktemp("inputs")
    adverts = pq.read_table(source_dir / "adverts.parquet").filter(
        pc.field("full_text") != ""
    )
    dates = pa.array([date(2023 + i % 2, 6, 1) for i in range(len(adverts))])
    adverts = adverts.drop_columns("date").append_column("date", dates)
    pq.write_table(adverts, target_dir / "adverts.parquet")
    for year in (2023, 2024):
        (target_dir / "csv" / str(year)).mkdir(parents=True)
        year_adverts = adverts.filter(pc.year(pc.field("date")) == year)
        pyarrow.csv.write_csv(
            year_adverts, target_dir / "csv" / str(year) / "adverts.csv"
        )
    (target_dir / "csv/2024/no_text.csv").write_text("job_id,date,soc_2020,job_title\n")

    census = pq.read_table(source_dir / "census.parquet")
    headers = pq.read_table(source_dir / "census_headers.parquet").to_pydict()
    census = census.rename_columns(
        dict(zip(headers["column_name"], headers["header_text"]))
    )
    pyarrow.csv.write_csv(census, target_dir / "census.csv")
    pyarrow.csv.write_csv(
        pq.read_table(source_dir / "supply_use.parquet"), target_dir / "supply_use.csv"
    )
    return target_dir


@pytest.fixture(scope="module")
def inputs(test_data, folder):
    return Inputs.in_folder(
        test_data / "sf0.01", adverts=str(folder / "adverts.parquet")
    )


def get_written_years(result, stage):
    return [
        year for year, action in result.reports[stage].items() if action == "written"
    ]


def names_in(folder: Path):
    return {path.name for path in folder.iterdir() if not path.name.startswith(".")}


def assert_charts_match_results(spark, output_dir: Path):
    valuation_df, sectors_df, series_df, heat_maps_df = (
        read_table(spark, output_dir / name)
        for name in (
            "valuation",
            "sectors",
            "charts/sector_series",
            "charts/sector_heat_maps",
        )
    )
    assert_same_rows(
        series_df.filter("scenario = 'low'").select(
            "year", "sic_code", "total_investment"
        ),
        valuation_df.select("year", "sic_code", "total_investment_low"),
    )
    valued_sectors_df = sectors_df.join(
        valuation_df, ["year", "sic_code"], "left_semi"
    ).filter("year = 2024")
    assert_same_rows(
        heat_maps_df.filter("measure = 'any_data_intensive_jobs'").select(
            "sic_code", "y2024"
        ),
        valued_sectors_df.select("sic_code", "any_data_intensive_jobs"),
    )


def test_dictionary_job_initial_run_and_rerun(spark, inputs, folder, tmp_path):
    def run_job(job_inputs, **options):
        options = RunOptions(**options)
        return dictionary.run_dictionary_job(
            spark, job_inputs, tmp_path, POLISHED, options
        )

    first_run = run_job(inputs, charts=True)
    assert get_written_years(first_run, "packed_chunks") == [2023, 2024]
    assert first_run.reports["years without stored chunks"] == [2020, 2021, 2022, 2025]
    assert list(tmp_path.glob("packed_chunks/*/year=2024/month=6/*.parquet"))
    dictionary_charts = {"markup_bounds", "leading_terms", "word_cloud"}
    assert names_in(tmp_path / "charts") == CHARTS | dictionary_charts
    assert read_table(spark, tmp_path / "audit").filter("position = 1").count() == 5

    (report_path,) = tmp_path.glob("reports/*.json")
    vocab_sizes = {
        title: metrics[0]["terms_in_5_adverts"]
        for title, metrics in json.loads(report_path.read_text()).items()
        if title.startswith("vocabulary size")
    }
    assert (
        vocab_sizes["vocabulary size"]
        > vocab_sizes["vocabulary size after the polish"]
        > 0
    )

    chunk_mtimes = get_file_mtimes(tmp_path / "packed_chunks")
    rerun_inputs = replace(
        inputs,
        census=str(folder / "census.csv"),
        supply_use=str(folder / "supply_use.csv"),
        vocabulary=str(tmp_path / "polished_vocabulary"),
    )
    second_run = run_job(rerun_inputs, years=2024)
    assert get_file_mtimes(tmp_path / "packed_chunks") == chunk_mtimes
    assert_same_rows(second_run.table, first_run.table.filter("year = 2024"))


def test_writes_separate_audit_per_min_adverts_threshold(spark, inputs, tmp_path):
    method = replace(POLISHED, other_minimums=[500])
    dictionary.run_dictionary_job(
        spark, inputs, tmp_path, method, RunOptions(years=2024)
    )
    audit_rows = read_table(spark, tmp_path / "audit").filter("position > 0").collect()
    for dataset in ("weights", "occupations", "sectors", "valuation"):
        assert {row.min_adverts for row in audit_rows if row.dataset == dataset} == {
            5,
            500,
        }
    for row in audit_rows:
        record = json.loads(row.row_json)
        assert record.get("min_adverts", row.min_adverts) == row.min_adverts
        assert record.get("global_count", row.min_adverts) >= row.min_adverts


def test_failed_default_run_preserves_completed_years(spark, tiny_tables, tmp_path):
    adverts = pq.read_table(f"{tiny_tables}/adverts.parquet")
    years = pc.year(adverts["date"]).cast("string")
    adverts = adverts.drop_columns("full_text").append_column("full_text", years)
    pq.write_table(adverts, tmp_path / "a")

    def run_extraction(failing_year=None):
        def parse(texts):
            if failing_year in texts:
                raise RuntimeError("This failure is part of the test")
            return [[("a year", 1.0)] for _ in texts]

        model = LanguageModelExtractor(lambda: parse, "years")
        inputs = Inputs(adverts=str(tmp_path / "a"), language_model=model)
        return dictionary.run_packed_extraction(spark, inputs, tmp_path / "out")

    with pytest.raises(Exception, match="part of the test"):
        run_extraction(failing_year="2023")
    completed_mtimes = get_file_mtimes(tmp_path / "out")
    resumed_run = run_extraction()
    assert get_written_years(resumed_run, "packed_chunks") == [2023, 2024, 2025]
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path / "out").items()
    expected_df = filter_by_years(spark.read.parquet(str(tmp_path / "a")))
    assert_same_rows(resumed_run.table["job_id", "year"], expected_df["job_id", "year"])
    assert (
        resumed_run.reports["rows loaded"]["all"]
        == expected_df.filter("year >= 2023").count()
    )


def test_extraction_scans_adverts_once_per_year_and_preserves_duplicates_and_nulls(
    spark, table, tmp_path, monkeypatch
):
    dates = [
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2024, 2, 29),
        date(2019, 1, 1),
        None,
    ]
    edge_cases = [
        ("1", "2433", "sql"),
        ("1", "2433", "sql"),
        (None, None, "data"),
        ("2", "", None),
    ]
    schema = (
        "date date, job_title string, job_id string, soc_2020 string, full_text string"
    )
    rows = [(day, None, *advert) for day in dates for advert in edge_cases]
    path = str(tmp_path / "adverts")
    rows_read = spark.sparkContext.accumulator(0)
    table(schema, rows).coalesce(1).write.parquet(path)
    count_rows_udf = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        "worklens.plans.run.read_adverts",
        lambda *args: read_adverts(*args).filter(count_rows_udf("date")),
    )

    def parse(texts):
        return [[(text, 1.0)] if text else [] for text in texts]

    model = LanguageModelExtractor(lambda: parse, "whole texts")
    inputs = Inputs(adverts=path, language_model=model)
    options = RunOptions("2022-2024")
    result = threshold.run_extraction_phase(spark, inputs, tmp_path / "out", options)
    # One scan for each of the three years, plus one for the daily row counts across all years.
    assert rows_read.value == (3 + 1) * len(rows)
    assert result.reports["rows loaded"] == {"2022": 4, "2023": 4, "2024": 4, "all": 12}
    assert_same_rows(
        result.table, long_chunks(filter_by_years(spark.read.parquet(path)), model)
    )


def test_dictionary_job_raises_without_chunks_or_sectors(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="no chunks for any"):
        dictionary.run_dictionary_job(
            spark, inputs, tmp_path, options=RunOptions(years=2020)
        )
    census_path = tmp_path / "census.csv"
    census_path.write_text("occupation,62 Computing\n0001 Nobody,5\n")
    with pytest.raises(ValueError, match="No year has sector rows"):
        dictionary.run_dictionary_job(
            spark, replace(inputs, census=census_path), tmp_path
        )


def test_resume_extraction_does_not_treat_sampled_output_as_complete(
    spark, inputs, tmp_path
):
    def run_extraction(**options):
        summary_df = resume_extraction(spark, inputs, tmp_path, RunOptions(**options))
        return {
            row.year: (row.action, row.stored_adverts) for row in summary_df.collect()
        }

    sample_count = run_extraction(years=2023, sample_fraction=0.2, stratified=True)[
        2023
    ][1]
    action, full_count = run_extraction(years=2023, extraction_tasks=3)[2023]
    assert action == "extracted" and sample_count == pytest.approx(
        full_count / 5, rel=0.25
    )
    assert run_extraction(years="2022-2023") == {
        2022: ("empty", 0),
        2023: ("skipped", full_count),
    }
    assert run_extraction(years=2023, force=True) == {2023: ("extracted", full_count)}


def test_census_job_recomputes_only_affected_stages_and_years(spark, inputs, tmp_path):
    def run_job(years, method=threshold.CENSUS, **options):
        options = RunOptions(years, **options)
        return threshold.run_census_job(spark, inputs, tmp_path, method, options)

    stages = ("chunks", "features", "categories", "occupations", "sectors")
    first_run = run_job(2023)
    second_run = run_job("2023-2024", charts=True)
    assert [get_written_years(second_run, stage) for stage in stages] == [[2024]] * 5
    assert_same_rows(second_run.table.filter("year = 2023"), first_run.table)
    assert list(tmp_path.glob("chunks/*/year=2023/date=2023-06-01/*.parquet"))
    assert {"sic_code": "U"} in second_run.reports["sectors without accounts"]
    assert len(second_run.reports["economy totals"]) == 4
    assert names_in(tmp_path / "charts") == CHARTS | {"sensitivity", "leading_adverts"}
    assert_charts_match_results(spark, tmp_path)

    relaxed_run = run_job(2024, threshold.ThresholdMethod(ThresholdRules(min_chunks=2)))
    assert [get_written_years(relaxed_run, stage) for stage in stages] == [
        [],
        [],
        [2024],
        [2024],
        [2024],
    ]
    run_job(2024, threshold.ThresholdMethod(keep_silent=True))
    advert_keys_df = (
        read_table(spark, tmp_path / "chunks").filter("year = 2024").select(*ADVERT_KEY)
    )
    occupations_df = read_table(spark, tmp_path / "occupations").filter("year = 2024")
    assert_same_rows(
        occupations_df.groupBy().sum("total_jobs"),
        [(advert_keys_df.distinct().count(),)],
    )
    run_job(2024, threshold.ThresholdMethod(list_chunks=True))
    assert "top_chunks" in read_table(spark, tmp_path / "features").columns


def test_valuation_phase_requires_stored_chunks_but_not_advert_text(
    spark, inputs, tmp_path
):
    inputs_without_text = Inputs(census=inputs.census, supply_use=inputs.supply_use)
    with pytest.raises(ValueError, match="no chunks for any"):
        threshold.run_valuation_phase(spark, inputs_without_text, tmp_path)
    threshold.run_extraction_phase(spark, inputs, tmp_path, RunOptions(years=2024))
    result = threshold.run_valuation_phase(
        spark,
        inputs_without_text,
        tmp_path,
        options=RunOptions("2023-2024", charts=True),
    )
    assert result.reports["years without stored chunks"] == [2023]
    assert names_in(tmp_path / "charts") == CHARTS
    missing_df = read_table(spark, tmp_path / "audit").filter("position = 0")
    assert [row.dataset for row in missing_df.collect()] == ["vocabulary"]


def test_forced_capitalised_job_ignores_stale_versions(spark, inputs, tmp_path):
    def run_job(**options):
        method = capitalised.CapitalisedMethod(debug_fraction=0.001)
        options = RunOptions("2023-2024", **options)
        return capitalised.run_capitalised_job(spark, inputs, tmp_path, method, options)

    first_run = run_job(charts=True)
    unforced_run = run_job()
    forced_run = run_job(force=True)
    for stage in ("debug_chunks", "features", "categories", "occupations", "sections"):
        assert (
            get_written_years(unforced_run, stage),
            get_written_years(forced_run, stage),
        ) == ([], [2023, 2024])
    assert_same_rows(forced_run.table, first_run.table)
    assert len(forced_run.reports["economy series"]) == 6
    assert names_in(tmp_path / "charts") == CHARTS
    assert (
        read_table(spark, tmp_path / "debug_chunks").select("job_id").distinct().count()
        == 4
    )


def test_band_job_output_matches_for_csv_and_parquet(spark, inputs, folder, tmp_path):
    csv_inputs = replace(inputs, adverts=str(folder / "csv"), advert_format="csv")
    result = capitalised.run_band_job(spark, csv_inputs, tmp_path / "a")
    rejected_report = result.reports["rejected files"]
    assert rejected_report["rows"] == 1
    assert read_table(spark, rejected_report["path"]).first().missing_columns == [
        "full_text"
    ]
    assert_same_rows(
        result.table, capitalised.run_band_job(spark, inputs, tmp_path / "b").table
    )
    assert_same_rows(
        result.table, capitalised.run_band_job(spark, csv_inputs, tmp_path / "a").table
    )


def test_extracted_chunks_match_for_csv_and_parquet(spark, inputs, folder, tmp_path):
    csv_inputs = replace(inputs, adverts=str(folder / "csv"), advert_format="csv")
    options = RunOptions("2022-2023")
    columns = ("date", "noun_chunk", "sim_data")
    result = threshold.run_extraction_phase(spark, csv_inputs, tmp_path / "a", options)
    expected = threshold.run_extraction_phase(spark, inputs, tmp_path / "b", options)
    assert (
        get_written_years(result, "chunks")
        == get_written_years(expected, "chunks")
        == [2023]
    )
    assert_same_rows(result.table[columns], expected.table[columns])


@pytest.mark.parametrize(
    "options, message",
    [
        (RunOptions(years="2019-2020"), "Not available"),
        (RunOptions(root="/elsewhere"), "outside the root"),
        (RunOptions(), "needs the input supply_use"),
    ],
)
def test_invalid_config_raises_before_writing_output(spark, tmp_path, options, message):
    with pytest.raises(ValueError, match=message):
        threshold.run_census_job(spark, Inputs(), tmp_path, options=options)
    assert not names_in(tmp_path)
