"""Numeric parsing, comparison and arithmetic helpers."""

import functools
import operator
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_count(cell: Column) -> Column:
    """Parse a count such as ``" 1,500"``. Blanks, negatives and suppression markers become 0."""
    digits = F.trim(F.translate(cell, ",", ""))
    return F.when(digits.rlike(r"\A[0-9]{1,12}\z"), digits.try_cast("long")).otherwise(
        0
    )


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a plain decimal. Anything else, such as ``1e3``, ``NaN`` or ``1,500``, becomes null."""
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(data_type))


def meets_threshold(score: Column, threshold: float) -> Column:
    """Check ``score >= threshold``, excluding NaN, which Spark orders above all other values."""
    return (score >= threshold) & ~F.isnan(score)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def percent(
    part: Column | str, total: Column | str, default: float | None = None
) -> Column:
    """Return ``100 * part / total``, or ``default`` where the total is null or not positive."""
    part, total = (
        F.col(value) if isinstance(value, str) else value for value in (part, total)
    )
    percentage = F.when(total > 0, F.try_divide(part * 100.0, total))
    return percentage if default is None else percentage.otherwise(float(default))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow when both are in the billions."""
    return left.cast("decimal(15,0)") * right.cast("decimal(15,0)")


def ratio_meets_threshold(
    numerator: Column, denominator: Column, threshold: float
) -> Column:
    """Check whether a ratio of integers is at least the threshold, without rounding error."""
    fraction = Fraction(str(threshold))
    return numerator * fraction.denominator >= denominator * fraction.numerator


def round_for_sorting(value: Column) -> Column:
    """Return a rounded sort key so that values differing only by floating-point noise tie."""
    return F.rint(value * 1e9)


def format_threshold(threshold: float) -> str:
    """Format a threshold with at least two decimals. A string is a safer key than a double."""
    return max(f"{threshold:.2f}", str(threshold), key=len)
