"""Copies of the sample tables with edge-case rows appended, or with empty advert tables.

All rows here are synthetic test data, and many are intentionally malformed.
"""

import math
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ADVERT_TABLES = ("adverts", "advert_csv_files", "archive_packed", "archive_chunks")
REFERENCE_TABLES = (
    "word_vectors",
    "polish_vectors",
    "stop_words",
    "census",
    "census_headers",
    "supply_use",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n ",
    "2024 365",
    "the of and",
    "!!! ;;; ...",
    "DATA  ANALYTICS;data analytics , Data\u00a0Analytics",
    "sql 2019 server, 3 data 4, data٣, data², da\u0301ta, 資料 data 🙂 data",
    'İstanbul DATA ΟΔΟΣ, ΣΟΦΟΣ. data_warehouse <b>data</b> \\data\\ "data"',
    "data " * 60,
    "database, statistics, sql, python, etl, dashboard; " * 400
    + "the very last spreadsheet",
)

EDGE_CASE_CODES = (
    None,
    "",
    "n/a",
    "SOC 2433",
    "24331",
    "243",
    "\t4152",
    "\u00a02136",
    "２４３３",
    "2421",
)


def _make_advert_row(index: int, **overrides: object) -> dict:
    defaults = {
        "job_id": f"odd-{index}",
        "date": date(2020 + index % 6, 12, 31),
        "soc_2020": EDGE_CASE_CODES[index % len(EDGE_CASE_CODES)],
        "full_text": "data analytics, sql database, data warehouse",
        "run_id": "run-2024-02",
    }
    return defaults | overrides


def _make_packed_row(
    job_id: str | None, soc_code: str | None, chunks: list, scores: list
) -> dict:
    chunk_fields = {"noun_chunks": chunks, "sim_scores": scores}
    return {
        "job_id": job_id,
        "soc_2020": soc_code,
        "year": 2024,
        "month": 2,
        **chunk_fields,
    }


def _make_chunk_row(
    job_id: str | None, soc_code: str | None, chunk: str, score: float
) -> dict:
    chunk_fields = {"noun_chunk": chunk, "sim_data": score}
    return {
        "job_id": job_id,
        "soc_2020": soc_code,
        "date": date(2024, 2, 29),
        **chunk_fields,
    }


def _make_accounts_row(
    year: str | None, sic_code: str | None, gva: str | None, compensation: str | None
) -> dict:
    return {
        "year": year,
        "sic_code": sic_code,
        "gva_basic_prices": gva,
        "comp_emp": compensation,
    }


_TERMS = ["sql database", "data warehouse", "etl"]
_EDGE_CASE_TERMS = ["", "data\r\nlake", "data  lake", "￮ data", "🙂 data"]

EDGE_CASE_ROWS = {
    "adverts": [
        *(
            _make_advert_row(index, full_text=text)
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(_make_advert_row(index) for index in range(20, 30)),
        *[_make_advert_row(33, job_id=None)] * 40,
        _make_advert_row(34, job_id="", run_id="run-2024-13"),
        _make_advert_row(34, job_id="", run_id="run-2025-06\n"),
        _make_advert_row(35, date=date(2019, 12, 31)),
        _make_advert_row(36, date=date(2026, 1, 1)),
        {},
    ],
    "archive_packed": [
        _make_packed_row("odd-1", "2134", _TERMS, [math.nan, None, 0.9]),
        _make_packed_row("odd-2", "2134", [None, *_TERMS], [0.9, 0.35, 0.35]),
        _make_packed_row("odd-3", "SOC 2134", _TERMS[:1], [0.9, 0.9, 0.9]),
        _make_packed_row("odd-4", "2421", [], [0.9]),
        _make_packed_row("odd-5", "2421", ["x"], [math.nan]),
        *(_make_packed_row("odd-6", "7111", [term], [0.5]) for term in _TERMS),
        *(_make_packed_row(None, code, _TERMS, [0.5] * 3) for code in EDGE_CASE_CODES),
        *(
            _make_packed_row(str(index), "3133", _EDGE_CASE_TERMS, [0.6] * 5)
            for index in range(6)
        ),
        *[_make_packed_row("", "4152", _TERMS * 2, [0.45] * 6)] * 40,
    ],
    "archive_chunks": [
        *(_make_chunk_row("odd-1", "2421", "data", math.nan) for _ in range(3)),
        *(_make_chunk_row("odd-2", "2421", term, 1.0) for term in _EDGE_CASE_TERMS),
        *(_make_chunk_row(None, code, "data", 1.0) for code in EDGE_CASE_CODES * 3),
        *(
            _make_chunk_row("odd-3", "4112", "data", score)
            for score in (0.45, 0.45, 0.4499999, -1.0)
        ),
    ],
    "census": [
        {"soc_label": "2433", "sic_62": " 1,500 ", "sic_64": "1e3", "sic_01": "9" * 13},
        {
            "soc_label": "0000\u00a0 Two\nlines",
            "sic_99": "7",
            "sic_34": "٣",
            "sic_41": "8\n",
        },
        {"soc_label": "２４３３ Wide digits", "sic_62": "5"},
    ],
    "supply_use": [
        _make_accounts_row(" 2023 ", " u ", "-5", "12.5"),
        _make_accounts_row("2023", "l", "100", None),
        _make_accounts_row("2023", "J", "1e9", "NaN"),
        _make_accounts_row("2023", "é", "1.", ".5"),
        _make_accounts_row("2023", " ", "1", "1"),
        _make_accounts_row("2023.0", "K", "99999999", "1"),
        _make_accounts_row("1999", "U", "10", "5"),
    ],
}


def write_with_edge_case_rows(source: Path, target: Path) -> str:
    """Copy the tables with ``EDGE_CASE_ROWS`` appended, splitting each into three part files."""
    for name in (*ADVERT_TABLES, *REFERENCE_TABLES):
        table = pq.read_table(source / f"{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)]
        )
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        part_size = math.ceil(len(table) / 3)
        for part in range(3):
            pq.write_table(
                table.slice(part * part_size, part_size),
                table_dir / f"part-{part}.parquet",
            )
    return str(target)


def write_with_empty_adverts(source: Path, target: Path) -> str:
    """Copy the reference tables and write empty advert tables with their original schemas."""
    for name in (*ADVERT_TABLES, *REFERENCE_TABLES):
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            table[:0] if name in ADVERT_TABLES else table, target / f"{name}.parquet"
        )
    return str(target)
