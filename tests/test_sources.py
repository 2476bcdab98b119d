"""Tests for the advert, census and accounts readers, using synthetic valid and malformed files."""

import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, rows_of
from worklens.plans.ingest import convert_csv_adverts, load_csv_adverts
from worklens.session import session_defaults
from worklens.sources import advert_csv
from worklens.sources.accounts import read_accounts
from worklens.sources.advert_csv import read_advert_csv
from worklens.sources.adverts import filter_by_years, read_adverts, count_rows_per_year
from worklens.sources.census import read_census
from worklens.sources.large_csv import split_files
from worklens.sources.schema import ADVERT_SCHEMA, REQUIRED_COLUMNS, conform_to_schema
from worklens.sources.tables import read_table
from worklens.sources.years import (
    UnavailableYearsError,
    read_yearly_parquet,
    resolve_years,
)

HEADER = ",".join(REQUIRED_COLUMNS)


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return str(path)


@pytest.fixture
def small_blocks(spark):
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "100KB"}):
        yield


def test_random_csv_files_round_trip(spark, either_route, small_blocks, tmp_path):
    rng, expected = random.Random(5), []
    fragments = [
        "a",
        "job_id",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r ",
        "\t",
        "é",
        "#",
        "x" * 900,
    ]
    fragments += ["\r"]

    def format_csv_row(fields):
        omit_quotes = [
            not set(field) & set(',"\r\n') and rng.random() < 0.7 for field in fields
        ]
        quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        return ",".join(
            field if omit else quoted
            for field, quoted, omit in zip(fields, quoted_fields, omit_quotes)
        )

    for file_index in range(60):
        year, columns = 2020 + file_index % 3, rng.sample(
            [*REQUIRED_COLUMNS, "feed_note"], 6
        )
        line_endings = rng.choice(
            [["\n"], ["\r\n"], ["\n", "\r\n", "\n\n", "\r\n\r\n"]]
        )
        content = rng.choice(["", "\ufeff"]) + format_csv_row(
            [rng.choice([c, c.upper()]) for c in columns]
        )
        for _ in range(rng.choice([0, 3, 200])):
            values = {
                name: "".join(rng.choices(fragments, k=rng.randrange(4)))
                for name in columns
            }
            values["date"] = "2024-02-29"
            fields = [*values.values(), "surplus"][: rng.choice([4, 6, 6, 7])]
            content += rng.choice(line_endings) + format_csv_row(fields)
            record = {name: field or None for name, field in zip(columns, fields)}
            record["date"] = record.get("date") and date(2024, 2, 29)
            expected.append((year, *map(record.get, REQUIRED_COLUMNS)))
        write(
            tmp_path / str(year) / f"{file_index}.csv",
            content + rng.choice(["", *line_endings]),
        )

    result = read_advert_csv(spark, str(tmp_path))
    assert result.rejected_files.isEmpty()
    assert_same_rows(result.records.select("folder_year", *REQUIRED_COLUMNS), expected)
    split_result = read_advert_csv(spark, str(tmp_path), split_over_bytes=3000)
    assert_same_rows(split_result.records, result.records)


def test_reads_record_spanning_multiple_blocks(spark, small_blocks, tmp_path):
    records = [
        HEADER,
        '1,,,,"' + 'a "" ,\r\n\n' * 30_000 + '"',
        "2,,,,b\r",
        '"",,,,"\n"',
    ]
    write(tmp_path / "large.csv", "\ufeff" + "\n\n".join(records))
    write(tmp_path / "small.csv", HEADER)
    split_result = split_files(spark, {2020: str(tmp_path)}, over_bytes=1000)
    assert split_result.misquoted == []
    assert_same_rows(
        split_result.records.select("row_id", "text"), enumerate(records, start=1)
    )


def test_large_file_with_malformed_quotes_falls_back_to_sequential_read(
    spark, tmp_path
):
    bodies = {
        "sound": '1,,,,"a\nb"',
        "stray": '2,,,,5" nail\n3,,,,6" nail',
        "open": '4,,,,"a\nb',
    }
    for name, body in bodies.items():
        write(tmp_path / "2020" / name, f"{HEADER}\n{body}\n")
    misquoted_files = split_files(
        spark, {2020: str(tmp_path / "2020")}, over_bytes=0
    ).misquoted
    assert {file.rpartition("/")[2] for file in misquoted_files} == {"stray", "open"}
    split_result = read_advert_csv(spark, str(tmp_path), split_over_bytes=0)
    assert_same_rows(
        split_result.records, read_advert_csv(spark, str(tmp_path)).records
    )


def test_rejects_and_reports_files_missing_required_columns(spark, tmp_path):
    write(tmp_path / "2020/good.csv", f"{HEADER},JOB_ID\n1,,,, ,second\n2,,,,\n")
    write(tmp_path / "2020/short.csv", "job_id,date,soc_2020\n3,,\n")
    write(tmp_path / "year=2021/late_header.csv", f"a,b\n{HEADER}\n4,,,,text\n")
    write(tmp_path / "2019/other_year.csv", f"{HEADER}\n5,,,,text\n")
    assert rows_of(load_csv_adverts(spark, str(tmp_path))) == [
        (2020, "1", None, None, None, " ")
    ]
    rejected_files = rows_of(read_advert_csv(spark, str(tmp_path)).rejected_files)
    assert {
        file.rpartition("/")[2]: missing_columns
        for _, file, missing_columns in rejected_files
    } == {
        "short.csv": ["job_title", "full_text"],
        "late_header.csv": list(REQUIRED_COLUMNS),
    }


def test_reads_csv_with_many_extra_columns(spark, tmp_path):
    extra_columns = ",".join(f"other_{i}" for i in range(60))
    write(
        tmp_path / "2020/wide.csv",
        f"{extra_columns},{HEADER}\n{extra_columns},1,,,,text\n",
    )
    adverts_df = load_csv_adverts(spark, str(tmp_path))
    assert rows_of(adverts_df) == [(2020, "1", None, None, None, "text")]


def test_finds_column_after_unnamed_columns_in_single_parse(
    spark, tmp_path, monkeypatch
):
    original_records = advert_csv._CsvFiles.records
    calls = []
    monkeypatch.setattr(
        advert_csv._CsvFiles,
        "records",
        lambda f: calls.append(f) or original_records(f),
    )
    for num_unnamed in (36, 700):
        header = HEADER.replace(",full_text", "," * num_unnamed + ",full_text")
        write(
            tmp_path / f"2020/{num_unnamed}.csv",
            f"{header}\n{num_unnamed},,,{',' * num_unnamed},text\n",
        )
    adverts_df = load_csv_adverts(spark, str(tmp_path)).select("job_id", "full_text")
    assert_same_rows(adverts_df, [("36", "text"), ("700", "text")])
    assert len(calls) == 1


def test_reports_all_rejected_files(spark, tmp_path, caplog):
    for file_index in range(251):
        write(tmp_path / f"in/2020/{file_index}.csv", "job_id\n1\n")
    with caplog.at_level("INFO", "worklens"):
        load_csv_adverts(spark, str(tmp_path / "in"), output=str(tmp_path / "out"))
    assert f'{{"path": "{tmp_path}/out/rejected_files", "rows": 251}}' in caplog.text
    assert read_table(spark, tmp_path / "out/rejected_files").distinct().count() == 251


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("limit", [None, 0])
def test_preserves_trailing_carriage_return_in_quoted_field(
    spark, tmp_path, end, limit
):
    texts = ['"\r"', '"abc\r"', "abc", '"abc\r"']
    write(
        tmp_path / "2020/last.csv",
        end.join([HEADER, *(f",,,,{text}" for text in texts)]),
    )
    write(tmp_path / "2020/only.csv", end.join([f"full_text,{HEADER}", *texts]))
    records_df = read_advert_csv(spark, str(tmp_path), split_over_bytes=limit).records
    assert_same_rows(
        records_df.select("full_text"), [(text.strip('"'),) for text in texts] * 2
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("limit", [None, 0])
def test_skips_only_empty_lines(spark, tmp_path, end, limit):
    write(
        tmp_path / "2020/a.csv", end.join(["", HEADER, "", " ", '""', ",", "1", "", ""])
    )
    ids_df = read_advert_csv(
        spark, str(tmp_path), split_over_bytes=limit
    ).records.select("job_id")
    assert_same_rows(ids_df, [(" ",), (None,), (None,), ("1",)])


def test_csv_conversion_rerun_overwrites_typed_table(spark, tmp_path):
    for job_id in ("001", "002"):
        write(
            tmp_path / "in/2020/a.csv", f"score,{HEADER}\n0.5,{job_id},2021-02-30,,,\n"
        )
        convert_csv_adverts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    typed_df = read_adverts(spark, str(tmp_path / "out/adverts"))
    assert typed_df.drop("row_key").schema == ADVERT_SCHEMA
    assert rows_of(typed_df.select("job_id", "date", "score", "region")) == [
        ("002", None, 0.5, None)
    ]


def test_read_census_preserves_header_punctuation(spark, tmp_path):
    content = (
        '\ufeffNote,"Job, in full","01 Farmers\' ""own"" use, n.e.c.",62 `IT` (café),Total\r\n'
        'x,2433  Statisticians,"1,500",c,9\r\n'
        "x,All occupations,1,1,1\r\n"
    )
    census_df = read_census(
        spark, write(tmp_path / "census.csv", content), "Job, in full"
    )
    assert rows_of(census_df) == [
        ("2433", "Statisticians", "01", 'Farmers\' "own" use, n.e.c.', 1500),
        ("2433", "Statisticians", "62", "`IT` (café)", 0),
    ]


def test_read_census_preserves_headers_differing_only_in_case(spark, tmp_path):
    path = write(
        tmp_path / "census.csv", "\ufeffJob,01 Farm,,01 FARM,01 Farm\n2433 A,1,2,3,4\n"
    )
    census_df = read_census(spark, path, "Job").select("sic_title", "workers")
    assert rows_of(census_df) == [("Farm", 1), ("FARM", 3), ("Farm", 4)]


def test_read_accounts_filters_by_year_and_converts_units(spark, tmp_path):
    content = (
        "\ufeffyear,Name,SIC_Code,GVA_basic_prices,COMP_EMP\n"
        '2022,"Mining, making", b-e ,10.5,"1,000"\n'
        "2022,Again,B-E,7,[x]\n2022,No code,,1,1\n2023,Later,J,1,1\nA footnote\n"
    )
    accounts_df = read_accounts(
        spark, write(tmp_path / "accounts.csv", content), 2022, "units"
    )
    assert rows_of(accounts_df) == [("B-E", 10_500_000.0, None)]


def test_read_adverts_accepts_string_dates(spark, table, tmp_path):
    rows = [
        ("1", day, None, None, "")
        for day in ("2020-01-01", "2019-12-31", "unknown", None)
    ]
    schema = ", ".join(f"{name} string" for name in REQUIRED_COLUMNS)
    table(schema, rows).write.parquet(str(tmp_path / "adverts"))
    adverts_df = filter_by_years(read_adverts(spark, str(tmp_path / "adverts")))
    assert_same_rows(count_rows_per_year(adverts_df), [(2020, 1), (None, 1)])


def test_read_adverts_error_lists_missing_columns(spark, table, tmp_path):
    table("job_id string, date date, soc_2020 string", []).write.parquet(
        str(tmp_path / "adverts")
    )
    with pytest.raises(ValueError, match="job_title, full_text"):
        read_adverts(spark, str(tmp_path / "adverts"))


def test_conform_to_schema_reorders_adds_drops_and_casts_columns(table):
    df = table("extra int, SCORE string, id int", [(0, "n/a", 7)])
    conformed_df = conform_to_schema(
        df, StructType.fromDDL("id string, day date, score float")
    )
    assert conformed_df.dtypes == [
        ("id", "string"),
        ("day", "date"),
        ("score", "float"),
    ]
    assert rows_of(conformed_df) == [("7", None, None)]


@pytest.mark.parametrize(
    "selection, years",
    [
        (" all ", [2020, 2021, 2022, 2023, 2024, 2025]),
        ("2021-2023", [2021, 2022, 2023]),
        (2024, [2024]),
        ("2022, 2020", [2020, 2022]),
        (["2025", 2020, 2020], [2020, 2025]),
    ],
)
def test_resolve_years_accepts_multiple_formats(selection, years):
    assert resolve_years(selection) == years


def test_resolve_years_error_lists_unavailable_and_available_years():
    with pytest.raises(
        UnavailableYearsError, match=r"\[2018, 2019\].*\[2020, .*2025\]"
    ):
        resolve_years("2018-2021")


@pytest.mark.parametrize("selection", ["", "soon", "2023-2021", "2020,", []])
def test_resolve_years_rejects_invalid_selection(selection):
    with pytest.raises(ValueError):
        resolve_years(selection)


def test_read_yearly_parquet_unions_by_column_name(spark, table, tmp_path, caplog):
    table("a int", [(1,), (1,)]).write.parquet(str(tmp_path / "2020"))
    table("b int, a int", [(3, 2)]).write.parquet(str(tmp_path / "2022"))
    with caplog.at_level("INFO", "worklens"):
        combined_df = read_yearly_parquet(spark, str(tmp_path), [2020, 2021, 2022])
    assert_same_rows(combined_df, [(1, None), (1, None), (2, 3)])
    assert "years without a folder: [2021]" in caplog.text


def test_read_yearly_parquet_raises_on_missing_or_corrupt_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_yearly_parquet(spark, str(tmp_path))
    write(tmp_path / "2020/part-0.parquet", "not Parquet")
    with pytest.raises(Py4JJavaError, match="part-0.parquet"):
        read_yearly_parquet(spark, str(tmp_path))
