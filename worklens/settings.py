"""Constants and rule sets that configure the measurement of data work."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

Anchors = Mapping[str, Sequence[str]]
"""Mapping from anchor group name to the four-digit occupation codes treated as known data work."""

Rates = tuple[float, float, float]
"""One rate per entry in ``CATEGORIES``."""

AVAILABLE_YEARS = (2020, 2021, 2022, 2023, 2024, 2025)
BENCHMARK_YEAR = 2023
AUDIT_YEAR = 2024
SEED = 42
TARGET_WORD = "data"

# Data work categories and their display labels in reports.
CATEGORY_LABELS = {
    "data_entry": "Data entry",
    "database": "Database",
    "data_analytics": "Data analytics",
}
CATEGORIES = tuple(CATEGORY_LABELS)

# UK SOC 2020 codes of occupations that consist entirely of data work.
STRICT_ANCHORS: Anchors = {
    "data_entry": ("4152",),
    "database": ("2134", "3133"),
    "data_analytics": ("3544", "2433"),
}

# UK SOC 2020 codes of a wider set of occupations in which data work is common.
BROAD_ANCHORS: Anchors = {
    "data_entry": ("4111", "4112", "4113", "4114", "4121", "4131", "4132", "4150"),
    "database": ("2423", "2136"),
    "data_analytics": ("2421", "2424", "2133", "2135"),
}

ANCHOR_SETS = {"strict": STRICT_ANCHORS, "broad": BROAD_ANCHORS}

# Reference data terms. The polished vocabulary keeps only learned terms similar to one of these.
GOLD_TERMS = (
    "data",
    "database",
    "analytics",
    "statistics",
    "software",
    "algorithm",
    "sql",
    "python",
    "spreadsheet",
    "dashboard",
    "cloud",
    "server",
    "etl",
    "visualization",
    "reporting",
    "infrastructure",
    "automation",
    "modeling",
    "machine learning",
    "artificial intelligence",
)
MIN_GOLD_SCORE = 0.45

# Ratio of the total cost of data work to its labour cost, by industry group.
SECTOR_MARKUPS = {
    "A": 3.62,
    "B-E": 6.45,
    "F": 6.64,
    "G-I": 2.95,
    "J": 2.97,
    "K": 3.91,
    "L": 3.62,
    "M-N": 2.79,
    "O-Q": 2.07,
    "R-T": 3.06,
    "U": 3.62,
}

# Economy-wide markups that the sensitivity table compares with the sector markups.
MARKUP_SCENARIOS = {"low": 1.50, "central": 3.62}

# Fraction of data entry, database and analytics labour costs capitalised as investment.
CAPITALISATION_SCENARIOS: Mapping[str, Rates] = {
    "Low": (0.15, 0.35, 0.55),
    "Central": (0.25, 0.50, 0.75),
    "High": (0.35, 0.65, 0.95),
}
CENTRAL_RATES = CAPITALISATION_SCENARIOS["Central"]

# Factors that convert national accounts amounts, reported in millions, to each monetary unit.
MONEY_UNITS = {"millions": 1.0, "units": 1_000_000.0}


@dataclass(frozen=True)
class Markups:
    """Multipliers that convert the labour cost of data work to its value.

    ``low`` is the lower bound for every sector, and ``economy`` is the fallback for groups missing
    from ``by_group``.
    """

    low: float = 1.58
    economy: float = 3.62
    by_group: Mapping[str, float] = field(default_factory=lambda: SECTOR_MARKUPS)


@dataclass(frozen=True)
class VocabularyRules:
    """Parameters for learning and applying a data-work vocabulary.

    Only noun chunks scoring at least ``min_sim`` are counted. A term is learned if it occurs in at
    least ``min_adverts`` adverts and is at least ``min_relative_frequency`` times as frequent in an
    anchor group as overall. An advert is data-intensive if it contains at least ``min_terms``
    distinct learned terms.
    """

    anchors: Anchors = field(default_factory=lambda: STRICT_ANCHORS)
    min_sim: float = 0.35
    min_relative_frequency: float = 10
    min_adverts: int = 500
    min_terms: int = 3


@dataclass(frozen=True)
class ThresholdRules:
    """Parameters for classifying adverts by similarity threshold.

    An advert is data-intensive if ``min_chunks`` or more of its chunks score at least ``min_sim``.
    """

    anchors: Anchors = field(default_factory=lambda: BROAD_ANCHORS)
    min_sim: float = 0.45
    min_chunks: int = 3


# For thousands rather than millions of adverts, where no term meets the production ``min_adverts``.
SMALL_INPUT_RULES = VocabularyRules(min_adverts=5)

# The census method counts data-related chunks.
CHUNK_COUNT_RULES = ThresholdRules()

# The capitalised method treats any data-related chunk as evidence of data work.
ANY_SIGNAL_RULES = ThresholdRules(min_sim=0.01, min_chunks=1)
