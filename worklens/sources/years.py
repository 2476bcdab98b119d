"""Helpers to parse year selections and to read and union per-year folders."""

import functools
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from worklens.reporting import report
from worklens.settings import AVAILABLE_YEARS
from worklens.sources.files import Files, join

YearSelection = str | int | Iterable[int]


class UnavailableYearsError(ValueError):
    """Raised when a selection includes years that are not available."""


def resolve_years(
    selection: YearSelection, available: Sequence[int] = AVAILABLE_YEARS
) -> list[int]:
    """Resolve ``"ALL"``, ``"2021-2023"``, ``2024``, ``"2020,2022"`` or a list to sorted years."""
    if isinstance(selection, (str, int)):
        text = str(selection).strip()
        selection = available if text.upper() == "ALL" else years_in_text(text)
    years = sorted({int(year) for year in selection})
    if not years:
        raise ValueError("No year is selected")
    unavailable = [year for year in years if year not in available]
    if unavailable:
        raise UnavailableYearsError(
            f"Not available: {unavailable}. Choose from {list(available)}"
        )
    return years


def years_in_text(text: str) -> list[int]:
    """Parse a comma-separated list of years and inclusive year ranges."""
    years = []
    for item in text.split(","):
        match = re.fullmatch(r"\s*([0-9]{4})\s*(?:-\s*([0-9]{4})\s*)?", item)
        if match is None or (match[2] or match[1]) < match[1]:
            raise ValueError(f"{item!r} is neither a year nor a rising range of years")
        years.extend(range(int(match[1]), int(match[2] or match[1]) + 1))
    return years


def find_year_folders(
    spark: SparkSession, root: str, years: Sequence[int]
) -> dict[int, str]:
    """Map each year to its folder, named like ``2024`` or ``year=2024``.

    Missing years are reported and skipped. Raise ``FileNotFoundError`` if all are missing.
    """
    names = {
        name.rpartition("=")[2]: name for name in Files(spark, root).names_in(str(root))
    }
    folders = {
        year: join(root, names[str(year)]) for year in years if str(year) in names
    }
    if not folders:
        raise FileNotFoundError(
            f"{root} has no folder for any of the years {list(years)}"
        )
    if len(folders) < len(years):
        report(
            "years without a folder", [year for year in years if year not in folders]
        )
    return folders


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_yearly_parquet(
    spark: SparkSession, root: str, years: Sequence[int] = AVAILABLE_YEARS
) -> DataFrame:
    """Read and union yearly Parquet folders, allowing for missing or reordered columns."""
    folders = find_year_folders(spark, root, years)
    return union_all(spark.read.parquet(folder) for folder in folders.values())
