"""Occupation codes (UK SOC 2020) and industry codes (UK SIC 2007)."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.text import upper_case
from worklens.settings import Anchors

# Inclusive range of two-digit SIC codes in each national accounts group.
INDUSTRY_GROUPS = {
    "A": (1, 3),
    "B-E": (5, 39),
    "F": (41, 43),
    "G-I": (45, 56),
    "J": (58, 63),
    "K": (64, 66),
    "L": (68, 68),
    "M-N": (69, 82),
    "O-Q": (84, 88),
    "R-T": (90, 98),
    "U": (99, 99),
}

# Codes within those ranges that are unassigned in SIC 2007.
UNUSED_INDUSTRIES = (34, 48, 54, 76)

# National accounts groups that span multiple industry sections.
MERGED_SECTIONS = {"B-E": "BCDE", "G-I": "GHI", "M-N": "MN", "O-Q": "OPQ", "R-T": "RST"}

# Assumed industry section for each SOC major group (the first digit of an occupation code).
SECTION_OF_MAJOR_GROUP = {
    "1": "M",
    "2": "M",
    "3": "J",
    "4": "N",
    "5": "F",
    "6": "Q",
    "7": "G",
    "8": "C",
    "9": "N",
}


def _complex_literal(value: dict | list, data_type: str) -> Column:
    """Build a map or array literal from one JSON string, avoiding a JVM call per entry."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup(
    mapping: Mapping[str, str | float], key: Column, value_type: str = "string"
) -> Column:
    """Look up a key in a small Python mapping, returning null if it is missing."""
    return F.try_element_at(
        _complex_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return _complex_literal(list(values), "array<string>")


def _first_match(text: Column, pattern: str) -> Column:
    return F.regexp_substr(text, F.lit(pattern))


def soc4_prefix(code: Column) -> Column:
    """Return the first four characters of a raw occupation code, without validation."""
    return F.substring(code, 1, 4)


def soc4_digits(code: Column) -> Column:
    """Extract the first four consecutive ASCII digits in a raw occupation code, or null."""
    return _first_match(code, "[0-9]{4}")


def extract_leading_code(label: Column, num_digits: int) -> Column:
    """The code that starts a label such as ``2433 Statisticians``, else null."""
    return _first_match(label, rf"\A[0-9]{{{num_digits}}}")


def extract_title(label: Column, num_digits: int) -> Column:
    """Strip the leading code and any whitespace after it from a label."""
    return F.regexp_replace(label, rf"\A[0-9]{{{num_digits}}}\p{{IsWhite_Space}}*", "")


def anchor_codes(anchors: Anchors) -> list[str]:
    """Return the sorted, distinct occupation codes across all anchor groups."""
    return sorted({code for group in anchors.values() for code in group})


def anchor_groups(soc4: Column, anchors: Anchors) -> Column:
    """Return the names of the anchor groups containing an occupation, or an empty array."""
    group_names = [
        F.when(soc4.isin(list(codes)), name) for name, codes in anchors.items()
    ]
    null_array = F.array(F.lit(None).cast("string"))
    return F.array_except(F.array(*group_names).cast("array<string>"), null_array)


def section_of_occupation(code: Column) -> Column:
    """Infer the industry section from an occupation code's first non-whitespace character."""
    return lookup(SECTION_OF_MAJOR_GROUP, _first_match(code, r"\P{IsWhite_Space}"))


def normalise_sector_code(code: Column) -> Column:
    """Trim and uppercase a section or group code."""
    return upper_case(F.trim(code))


def group_of_section(section: Column) -> Column:
    """Normalise a section and map it to its national accounts group. Other values pass through."""
    section_to_group = {
        letter: group
        for group, letters in MERGED_SECTIONS.items()
        for letter in letters
    }
    section = normalise_sector_code(section)
    return F.coalesce(lookup(section_to_group, section), section)


def group_of_industry(sic2: Column, strict: bool = False) -> Column:
    """Map a two-digit SIC code to its group, or null. ``strict`` maps unassigned codes to null."""
    industry_to_group = {
        f"{code:02d}": group
        for group, (first, last) in INDUSTRY_GROUPS.items()
        for code in range(first, last + 1)
        if not (strict and code in UNUSED_INDUSTRIES)
    }
    return lookup(industry_to_group, sic2)
