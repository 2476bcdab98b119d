"""Test column expressions on malformed and edge-case values."""

import math
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from worklens.functions import codes, dates, numbers
from worklens.operators.phrase_batches import normalize_chunk_labels, lower_case


@pytest.fixture
def evaluate(table):
    """Return a helper that checks an expression against a mapping of inputs to expected results."""

    def check(expression, expected, input_type="string"):
        inputs = table(f"value {input_type}", [(value,) for value in expected])
        results = [
            result for (result,) in rows_of(inputs.select(expression(F.col("value"))))
        ]
        assert dict(zip(expected, results)) == expected

    return check


def test_soc4_prefix_returns_first_four_characters(evaluate):
    expected = {"24331": "2433", "SOC 2433": "SOC ", "243": "243", "": "", None: None}
    evaluate(codes.soc4_prefix, expected)


def test_soc4_digits_extracts_four_ascii_digits_at_any_position(evaluate):
    expected = {
        "24331": "2433",
        "SOC 2433/01": "2433",
        "243": None,
        "２４３３": None,
        None: None,
    }
    evaluate(codes.soc4_digits, expected)


def test_extracts_code_and_title_from_label(evaluate):
    evaluate(
        lambda label: codes.extract_leading_code(label, 4),
        {"2433 A": "2433", " 2433 A": None},
    )
    evaluate(lambda label: codes.extract_title(label, 4), {"2433\u00a0 A, b ": "A, b "})


def test_section_uses_first_non_whitespace_character(evaluate):
    expected = {
        "1137": "M",
        "\t\u00a03133": "J",
        "8": "C",
        "0000": None,
        "SOC 2": None,
        "": None,
    }
    evaluate(codes.section_of_occupation, expected)


def test_sections_map_to_groups_and_unmapped_values_pass_through(evaluate):
    expected = {
        " c ": "B-E",
        "H": "G-I",
        "n": "M-N",
        "T": "R-T",
        "j": "J",
        "é": "É",
        None: None,
    }
    evaluate(codes.group_of_section, expected)


def test_unused_industry_codes_are_mapped_unless_strict(evaluate):
    common_cases = {
        "01": "A",
        "04": None,
        "05": "B-E",
        "39": "B-E",
        "40": None,
        "68": "L",
        "99": "U",
    }
    evaluate(codes.group_of_industry, common_cases | {"34": "B-E", "76": "M-N"})
    evaluate(
        lambda sic2: codes.group_of_industry(sic2, True),
        common_cases | {"34": None, "76": None},
    )


def test_code_can_belong_to_multiple_anchor_groups(evaluate):
    anchors = {"one": ["1111"], "both": ["1111", "2222"]}
    expected = {"1111": ["one", "both"], "2222": ["both"], "3333": [], None: []}
    evaluate(lambda soc4: codes.anchor_groups(soc4, anchors), expected)


def test_parse_count_returns_zero_for_invalid_values(evaluate):
    invalid_cases = dict.fromkeys(
        ["c", "-", "-9", "12*", "1.0", "9" * 13, "8\n", "", None], 0
    )
    evaluate(numbers.parse_count, {" 1,500 ": 1500, "007": 7, **invalid_cases})


def test_parse_decimal_accepts_only_plain_decimals(evaluate):
    invalid_cases = dict.fromkeys(
        ["1e3", "NaN", "1,500", ".5", "1.", "+1", "1d", "[x]", None]
    )
    evaluate(numbers.parse_decimal, {"-12.50": -12.5, "7": 7.0, **invalid_cases})


def test_parse_day_accepts_only_valid_iso_dates(evaluate):
    invalid_cases = dict.fromkeys(
        ["2021-02-30", "31/01/2021", "2021-1-5", " 2021-01-05", "2021", None]
    )
    evaluate(dates.parse_day, {"2024-02-29": date(2024, 2, 29), **invalid_cases})


def test_in_years_supports_non_consecutive_years(evaluate):
    expected = {
        date(2020, 12, 31): True,
        date(2021, 1, 1): False,
        date(2023, 12, 31): True,
        None: None,
    }
    evaluate(lambda day: dates.in_years(day, [2020, 2022, 2023]), expected, "date")


def test_nan_does_not_meet_threshold(evaluate):
    expected = {0.45: True, 0.4499: False, math.nan: False}
    evaluate(lambda score: numbers.meets_threshold(score, 0.45), expected, "double")


def test_percent_requires_positive_denominator(evaluate):
    evaluate(
        lambda total: numbers.percent(F.lit(1), total),
        {4: 25.0, 0: None, -1: None},
        "int",
    )
    evaluate(
        lambda total: numbers.percent(F.lit(1), total, 0), {0: 0.0, None: 0.0}, "int"
    )


def test_ratios_are_compared_exactly_beyond_64_bits(evaluate):
    large_factor = F.lit(999_999_999_999)

    def is_ratio_at_least_ten(count):
        denominator = numbers.exact_product(large_factor, F.lit(10**11))
        return numbers.ratio_meets_threshold(
            numbers.exact_product(large_factor, count), denominator, 10
        )

    evaluate(is_ratio_at_least_ten, {10**12: True, 10**12 - 1: False}, "long")


def get_phrase_labels(phrases, compact):
    labels = normalize_chunk_labels(lower_case(pa.array(list(phrases))), compact)
    return dict(zip(phrases, labels.to_pylist()))


def test_label_strips_digits_and_outer_whitespace_but_keeps_inner_spaces():
    expected = {"\tThe 3 SQL 2019 servers\n": "the  sql  servers", "42": ""}
    assert get_phrase_labels(expected, compact=False) == expected


def test_compact_label_keeps_digits_and_truncates_by_code_points():
    expected = {"SQL 2019": "sql 2019", "𝐚" * 99 + " b": "𝐚" * 99 + " "}
    assert get_phrase_labels(expected, compact=True) == expected
