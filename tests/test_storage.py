"""Tests for versioned tables, yearly stages, load merging and shared scratch storage."""

import json
import random
import types
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_file_mtimes, get_physical_plan, rows_of
from worklens.operators.deliveries import PRECEDENCE_COLUMNS, UNDATED_PARTITION
from worklens.plans.ingest import apply_load
from worklens.plans.upkeep import store_features, store_term_sketches
from worklens.sources import scratch
from worklens.sources.files import Files, require_path_under_root
from worklens.sources.schema import (
    ADVERT_SCHEMA,
    CHUNK_SCHEMA,
    PACKED_SCHEMA,
    conform_to_schema,
)
from worklens.sources.stages import EMPTY, SKIPPED, WRITTEN, YearlyStage
from worklens.sources.tables import read_table
from worklens.sources.versions import VersionedTable


@pytest.fixture
def versions(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "table")


@pytest.fixture
def stage(spark, tmp_path):
    return YearlyStage(spark, tmp_path / "stage", below_year=["month"])


@pytest.fixture
def two_months_of(table):
    def build(years):
        rows = [(year, month) for year in years if year != 2025 for month in (1, 2)]
        return table("year int, month int", rows).withColumn("value", F.lit("old"))

    return build


def test_readers_see_only_published_versions_and_history_is_retained(spark, versions):
    first_path = Path(versions.publish(spark.range(1)).path)
    mtimes_before = get_file_mtimes(first_path)
    second_version = versions.publish(spark.range(2))
    versions.write_draft(spark.range(3))

    assert read_table(spark, versions.path).count() == 2
    assert versions.read(back=1).count() == 1
    assert get_file_mtimes(first_path) == mtimes_before
    assert versions.history()[1:] == [versions.latest()] == [second_version]
    marker = json.loads(Path(second_version.path, "_COMPLETE.json").read_text())
    assert marker == {"written_at": second_version.written_at}
    with pytest.raises(FileNotFoundError):
        versions.read(back=2)


def test_version_with_row_count_mismatch_is_not_published(spark, versions):
    with pytest.raises(OSError, match="Wrote 3 rows .* but read back 2"):
        versions.complete(versions.write_draft(spark.range(3)), rows_read_back=2)
    assert versions.latest() is None


def test_publish_raises_when_pointer_write_fails(spark, versions):
    Path(versions.path).mkdir()
    Path(versions.path, "_latest").write_text(
        "a file where the folder of pointers belongs"
    )
    with pytest.raises(Exception, match="_latest"):
        versions.publish(spark.range(1))


def test_read_unions_last_full_version_with_later_appends(spark, versions):
    for start, append in enumerate([False, False, True, True]):
        versions.publish(spark.range(start, start + 1), append=append)
    assert_same_rows(versions.read(), [(1,), (2,), (3,)])
    assert_same_rows(versions.read(back=1), [(1,), (2,)])


def test_reading_appended_table_opens_few_pointer_files(spark, versions, monkeypatch):
    for start in range(34):
        versions.complete(
            versions.write_draft(spark.range(start, start + 1, 1, 1)), 1, append=True
        )
    read_json, calls = Files.read_json, []
    monkeypatch.setattr(
        Files, "read_json", lambda *args: calls.append(args) or read_json(*args)
    )
    assert_same_rows(versions.read(back=3), spark.range(31))
    assert len(calls) == 16
    assert_same_rows(versions.read(), spark.range(34))


def test_task_retry_does_not_lose_or_duplicate_rows(spark, versions):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is part of the test")

    df = spark.range(0, 50_000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    assert (
        versions.publish(df).rows_written
        == versions.read().distinct().count()
        == 50_000
    )
    assert scratch.with_row_ids(df).select("row_id").distinct().count() == 50_000


def test_replace_fully_overwrites_only_the_requested_years(
    spark, table, stage, two_months_of
):
    stage.replace(two_months_of([2020, 2021, 2022]))
    mtimes_before = get_file_mtimes(Path(stage.table.path))
    rerun_df = table(
        "year int, month int, value string", [(2021, 2, "new"), (2020, 1, "ignored")]
    )
    stage.replace(rerun_df, years=[2021, 2022])

    expected = [(2020, 1, "old"), (2020, 2, "old"), (2021, 2, "new")]
    assert_same_rows(stage.read(), expected)
    assert_same_rows(read_table(spark, stage.table.path), expected)
    assert mtimes_before.items() <= get_file_mtimes(Path(stage.table.path)).items()


@pytest.fixture
def daily_stage(spark, tmp_path):
    return YearlyStage(spark, tmp_path / "daily", below_year=["date"])


@pytest.fixture
def daily_rows(table):
    days = [
        (2023, date(2023, 1, 1)),
        (2024, date(2024, 1, 1)),
        (2024, date(2024, 2, 1)),
    ]
    rows = [
        (*day, job_id) for day in [*days, (2024, None)] for job_id in ("1", "1", None)
    ]
    return table("year int, date date, job_id string", rows)


def test_daily_partition_counts_use_parquet_footers(
    spark, daily_stage, daily_rows, monkeypatch
):
    collect = type(daily_rows).collect
    plans = []
    conf_before = spark.conf.getAll
    monkeypatch.setattr(
        type(daily_rows),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or collect(df),
    )
    assert daily_stage.replace(daily_rows) == {2023: 3, 2024: 9}
    assert ["PushedAggregation: [COUNT(*)]" in plan for plan in plans] == [True]
    assert spark.conf.getAll == conf_before
    assert_same_rows(daily_stage.read(), daily_rows)
    assert daily_stage.replace(daily_rows.limit(0), [2024]) == {}
    assert_same_rows(daily_stage.read(), daily_rows.filter("year = 2023"))


def test_daily_partitions_with_null_year_or_missing_rows_are_not_published(
    daily_stage, daily_rows, monkeypatch
):
    with pytest.raises(ValueError, match="9 rows .* have no year"):
        daily_stage.replace(
            daily_rows.withColumn("year", F.nullif("year", F.lit(2024)))
        )
    partitions_of = daily_stage.table.partitions_of
    monkeypatch.setattr(
        daily_stage.table, "partitions_of", lambda draft: partitions_of(draft)[1:]
    )
    with pytest.raises(OSError, match="Wrote 12 rows .* but read back 9"):
        daily_stage.replace(daily_rows)
    assert daily_stage.table.latest() is None


def test_interrupted_stage_resumes_from_incomplete_year(stage, two_months_of):
    def fail_on_2022(years):
        if 2022 in years:
            stage.table.write_draft(two_months_of(years).limit(1), stage.partition_by)
            raise InterruptedError
        return two_months_of(years)

    years = [2020, 2021, 2022, 2025]
    with pytest.raises(InterruptedError):
        stage.refresh(fail_on_2022, years, years_per_write=1)
    actions = stage.refresh(two_months_of, years)
    assert actions == {2020: SKIPPED, 2021: SKIPPED, 2022: WRITTEN, 2025: EMPTY}
    assert_same_rows(stage.read(), two_months_of(years))
    assert stage.refresh(pytest.fail, years) == actions | {2022: SKIPPED}


def test_year_is_recomputed_when_forced_or_when_settings_or_input_change(
    spark, stage, two_months_of, tmp_path
):
    derived = YearlyStage(spark, tmp_path / "derived")

    def refresh(**options):
        return list(
            derived.refresh(stage.read, [2020, 2021], after=stage, **options).values()
        )

    stage.replace(two_months_of([2020, 2021]))
    assert refresh() == [WRITTEN, WRITTEN]
    assert refresh() == [SKIPPED, SKIPPED]
    stage.replace(two_months_of([2021]), [2021])
    assert refresh() == [SKIPPED, WRITTEN]
    assert refresh(force=True) == refresh(settings=0.5) == [WRITTEN, WRITTEN]
    assert derived.read().count() == 4


def test_features_for_one_year_can_be_recomputed_with_new_threshold(table, tmp_path):
    days = [date(2023, 1, 1), date(2024, 1, 1), date(2024, 2, 1)]
    rows = [("1", None, day, "a", 0.45) for day in days] + [
        ("1", None, days[2], "b", 0.5)
    ]
    store_features(table(CHUNK_SCHEMA, rows), tmp_path, 0.45)
    stored_df = store_features(table(CHUNK_SCHEMA, rows), tmp_path, 0.5, years=[2024])
    assert_same_rows(
        stored_df.select("date", "top_chunks"), [(days[0], ["a"]), (days[2], ["b"])]
    )


def test_sketches_for_new_year_merge_with_stored_sketches(table, tmp_path):
    def make_packed_df(year, ids):
        return table(
            PACKED_SCHEMA, [(job_id, "2433", year, 1, ["sql"], [0.5]) for job_id in ids]
        )

    store_term_sketches(make_packed_df(2024, "abc"), tmp_path, 0.35)
    assert rows_of(
        store_term_sketches(make_packed_df(2025, "cd"), tmp_path, 0.35, [2025])
    ) == [("sql", 4)]


def test_loads_upsert_highest_precedence_row_per_id(
    spark, either_route, table, tmp_path
):
    rng = random.Random(6)
    days = [None, date(2020, 1, 1), date(2026, 1, 1)]
    texts = [None, "", "Z", "a", "￮", "🙂"]
    rows = [
        (
            job_id,
            *(
                rng.choice(days if name == "date" else texts)
                for name in PRECEDENCE_COLUMNS
            ),
        )
        for job_id in rng.choices([None, "", *"0123456789", *["common"] * 6], k=400)
    ]
    columns = dict.fromkeys(("job_id", *PRECEDENCE_COLUMNS), "string") | {
        "date": "date"
    }
    schema = ", ".join(map(" ".join, columns.items()))
    for load in (2, 0, 1, 0):
        current_df = apply_load(table(schema, rows[load::3]), f"load-{load}", tmp_path)

    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[1:]]
    )
    assert_same_rows(
        current_df, {row[0]: row for row in sorted_rows if row[0] is not None}.values()
    )
    quarantined_df = read_table(spark, tmp_path / "without_id/load-0")
    assert_same_rows(quarantined_df, [row for row in rows[::3] if row[0] is None])


def test_load_rewrites_only_affected_month_partitions(
    spark, either_route, table, tmp_path
):
    def load(run_id, months):
        rows = [
            (job, run_id, month and date(2020, month, 1))
            for job, month in months.items()
        ]
        rows = conform_to_schema(
            table("job_id string, run_id string, date date", rows), ADVERT_SCHEMA
        )
        current_df = apply_load(rows, run_id, tmp_path)
        return dict(rows_of(current_df.select("job_id", F.month("date"))))

    stage = YearlyStage(spark, tmp_path / "current", unit="month")
    initial_months = {"stays": 1, "moves": 2, "undated": None}
    load("a", initial_months)
    entries_before = stage.stored()
    expected = {"stays": 1, "moves": 3, "undated": None}
    assert load("b", {"moves": 3, None: 1}) == expected
    unchanged = {
        month: entry == entries_before.get(month)
        for month, entry in stage.stored().items()
    }
    assert unchanged == {UNDATED_PARTITION: True, 202001: True, 202003: False}

    mtimes_before = get_file_mtimes(tmp_path / "current")
    assert load("c", {}) == load("a", initial_months) == expected
    assert get_file_mtimes(tmp_path / "current") == mtimes_before


@pytest.mark.parametrize("path", ["root/../other", "root-2", "."])
def test_path_outside_root_is_rejected(spark, tmp_path, path):
    require_path_under_root(spark, f"file:{tmp_path}/root/out", tmp_path / "root")
    with pytest.raises(ValueError, match="outside the root"):
        require_path_under_root(spark, f"{tmp_path}/{path}", tmp_path / "root")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    stored_df = scratch.materialise(spark.range(1))
    assert rows_of(stored_df) == [(0,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )


def test_materialise_result_deletes_only_its_own_intermediate_tables(spark):
    existing_df = scratch.materialise(spark.range(3))
    temp_files = []

    def build():
        intermediate_df = scratch.materialise(existing_df.filter("id > 0"))
        temp_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 1")

    assert rows_of(scratch.materialise_result(spark, build)) == [(2,)]
    assert temp_files and not any(
        Files(spark, file).exists(file) for file in temp_files
    )
    assert existing_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(types.SimpleNamespace(sparkContext=context, conf={}))
