"""Test the command-line interface."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from worklens.cli import build_parser, main
from worklens.cli.commands import COMMANDS
from worklens.cli.flags import FLAGS, apply_overrides
from worklens.plans.dictionary import POLISHED
from worklens.queries import adverts_sql, jobs_sql, vocabulary_sql
from worklens.queries.catalogue import QUERIES
from worklens.queries.tables import Tables
from worklens.settings import BROAD_ANCHORS, Markups
from worklens.sources.tables import read_table


@pytest.fixture
def run(spark):
    def run_command(command_line):
        return main(command_line.split())

    return run_command


def test_every_flag_is_used_by_a_command():
    used_flags = {
        name for cmd in COMMANDS.values() for name in (*cmd.required, *cmd.optional)
    }
    assert used_flags == FLAGS.keys()


def test_flags_override_only_specified_nested_settings():
    command_line = (
        'dictionary --output x --min-sim 0.4 --anchors broad --markups {"low":1.5}'
    )
    method = apply_overrides(
        POLISHED, vars(build_parser().parse_args(command_line.split()))
    )
    assert method == replace(
        POLISHED,
        rules=replace(POLISHED.rules, min_sim=0.4, anchors=BROAD_ANCHORS),
        pricing=replace(POLISHED.pricing, markups=Markups(low=1.5)),
    )


def test_strict_method_with_overrides_matches_broad_method(
    spark, run, odd_tables, tmp_path
):
    flags = (
        "--method strict --anchors broad --min-sim 0.5 --min-adverts 5 --unit millions"
    )
    assert run(f"dictionary --tables {odd_tables} --output {tmp_path} {flags}") == 0
    valuation = read_table(spark, tmp_path / "valuation").drop("min_adverts")
    assert_matches_sql(valuation, jobs_sql.BROAD_VALUATION, odd_tables)


@pytest.mark.parametrize(
    "commands, result",
    [
        (["extract-chunks", "value-chunks"], "valuation"),
        (["census"], "valuation"),
        (["capitalised"], "valuation"),
        (["band"], "band"),
    ],
)
def test_jobs_output_only_selected_years(
    spark, run, tiny_tables, tmp_path, commands, result
):
    for command in commands:
        assert (
            run(f"{command} --tables {tiny_tables} --output {tmp_path} --years 2024")
            == 0
        )
    assert_same_rows(
        read_table(spark, tmp_path / result).select("year").distinct(), [(2024,)]
    )


def test_commands_can_be_chained(spark, run, tiny_tables, tmp_path):
    (tmp_path / "csv/2024").mkdir(parents=True)
    (tmp_path / "csv/2024/a.csv").write_text(
        "job_id,run_id,date,soc_2020,job_title,full_text\n1,b,,,,sql\n1,a,,,,tea\n"
    )
    for command_line in (
        f"convert-csv --adverts {tmp_path}/csv --output {tmp_path}",
        f"merge --adverts {tmp_path}/adverts --load-name first --output {tmp_path}",
        f"design --adverts {tmp_path}/current --output {tmp_path}/design",
        f"extract-packed --tables {tiny_tables} --adverts {tmp_path}/design --output {tmp_path}",
    ):
        assert run(command_line) == 0
    (advert,) = read_table(spark, tmp_path / "packed_chunks").collect()
    assert advert.noun_chunks[:2] == ["sql keywords", "data analytics"]


@pytest.mark.parametrize(
    "command, source, result",
    [
        ("stream-chunks --tables {tables}", "adverts", "packed_chunks"),
        (
            "stream-indicator --tables {tables} --vocabulary {terms}",
            "adverts",
            "summary",
        ),
        ("stream-occupations", "archive_chunks", "summary"),
        ("stream-vocabulary --min-adverts 5", "archive_packed", "vocabulary"),
    ],
)
def test_streaming_commands_process_backlog(
    spark, run, odd_tables, tmp_path, command, source, result
):
    terms_path = str(tmp_path / "terms")
    Tables(spark, odd_tables).chunks.select("noun_chunk").distinct().write.parquet(
        terms_path
    )
    path_flags = f"--inbox {odd_tables}/{source}.parquet --output {tmp_path}"
    command = command.format(tables=odd_tables, terms=terms_path)
    assert run(f"{command} {path_flags} --once --files-per-batch 2") == 0
    assert not read_table(spark, tmp_path / result).isEmpty()


def test_query_prints_and_writes_result(spark, run, tiny_tables, tmp_path, capsys):
    assert (
        run(f"query --name code_profile --tables {tiny_tables} --output {tmp_path}")
        == 0
    )
    assert "soc4_digits" in capsys.readouterr().out
    assert_matches_sql(
        read_table(spark, tmp_path), adverts_sql.CODE_PROFILE, tiny_tables
    )


def test_query_accepts_only_supported_settings(
    spark, run, odd_tables, tmp_path, caplog
):
    command = f"query --name learn_vocabulary --tables {odd_tables} --output {tmp_path}"
    assert run(f"{command} --min-adverts 20 --min-sim 0.5") == 0
    expected = vocabulary_sql.build_learned_vocabulary_sql(min_sim=0.5, min_adverts=20)
    assert_matches_sql(read_table(spark, tmp_path), expected, odd_tables)
    assert run(f"{command} --min-chunks 2") == 1
    assert "learn_vocabulary has no setting min_chunks" in caplog.text


def test_validation_error_logs_message_and_exits_nonzero(run, tmp_path, caplog):
    assert run(f"census --output {tmp_path} --years 1999") == 1
    assert "Not available: [1999]" in caplog.text


def test_docs_match_query_catalogue_and_list_all_commands():
    root = Path(__file__).parents[1]
    documented = re.findall(
        r"^\| `(\w+)`", (root / "docs/questions.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(QUERIES)
    assert all(f"`{name}`" in (root / "README.md").read_text() for name in COMMANDS)
