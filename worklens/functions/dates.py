"""Column expressions for dates."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.numbers import any_of


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def in_years(date_col: Column, years: Iterable[int]) -> Column:
    """Return whether a date falls in one of the given years.

    Uses date ranges so the predicate can be pushed down to Parquet row-group statistics. A
    filter on ``year(date_col)`` would require a full scan.
    """
    years = set(years)
    start_years = sorted(year for year in years if year - 1 not in years)
    end_years = sorted(year for year in years if year + 1 not in years)
    return any_of(
        date_col.between(datetime.date(start, 1, 1), datetime.date(end, 12, 31))
        for start, end in zip(start_years, end_years)
    )


def calendar_columns(date_col: Column | str = "date") -> dict[str, Column]:
    """Return a date's ``year`` and ``month`` expressions for ``DataFrame.withColumns``."""
    return {"year": F.year(date_col), "month": F.month(date_col)}


def month_number(year: Column, month: Column) -> Column:
    """Return a month index that increases by one per calendar month."""
    return year * 12 + month
