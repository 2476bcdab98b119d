"""Job inputs, configuration and result types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from worklens.operators.extraction import Extractor
from worklens.operators.valuation import CATEGORY_SUM, TOTAL_SHARE
from worklens.settings import (
    AUDIT_YEAR,
    AVAILABLE_YEARS,
    BENCHMARK_YEAR,
    MONEY_UNITS,
    SEED,
    TARGET_WORD,
    Markups,
)
from worklens.sources.tables import table_path
from worklens.sources.years import YearSelection

TABLES = (
    "adverts",
    "stop_words",
    "word_vectors",
    "polish_vectors",
    "census",
    "supply_use",
)
ADVERT_FORMATS = ("parquet", "csv")


def _validate_choice(name: str, value: str, allowed: Sequence[str]) -> None:
    if value not in allowed:
        raise ValueError(f"The {name} must be one of {list(allowed)}, not {value!r}")


@dataclass(frozen=True)
class Inputs:
    """Input table paths. Each job requires only the tables it reads.

    ``adverts`` is a Parquet table or, with ``advert_format="csv"``, a folder of yearly CSV
    folders. The census and the supply and use table are read as CSV if their paths end in ``.csv``.
    ``language_model`` is a spaCy pipeline name or a custom extractor, used instead of stop words
    and word vectors.
    ``vocabulary`` points to a previous run's vocabulary, which the dictionary job reuses instead of
    learning a new one.
    """

    adverts: str | None = None
    stop_words: str | None = None
    word_vectors: str | None = None
    polish_vectors: str | None = None
    census: str | None = None
    supply_use: str | None = None
    advert_format: str = "parquet"
    census_label_column: str | None = None
    language_model: str | Extractor | None = None
    vocabulary: str | None = None

    def __post_init__(self) -> None:
        _validate_choice("advert format", self.advert_format, ADVERT_FORMATS)

    @classmethod
    def in_folder(cls, folder: str, **overrides: str) -> "Inputs":
        """The tables of a folder that holds them as ``adverts.parquet`` and so on."""
        return cls(**{name: table_path(folder, name) for name in TABLES} | overrides)

    def path(self, table_name: str) -> str:
        """Return the path of a required table, raising ``ValueError`` if it is not set."""
        if getattr(self, table_name) is None:
            raise ValueError(f"This job needs the input {table_name}")
        return str(getattr(self, table_name))


@dataclass(frozen=True)
class RunOptions:
    """Options controlling a run's advert selection, outputs and reuse of stored results.

    Attributes:
        years: ``"ALL"``, a range, a single year or a list, selected from ``available_years``.
        sample_fraction: The fraction of adverts to sample, by occupation if ``stratified`` is set.
        target: The word that chunks are scored against.
        force: Recompute years and stages that are already stored.
        root: A folder that the output path must be under.
        years_per_write: The number of years extracted and committed per batch. Larger batches save
            scans of input that is not sorted by date, but an interruption loses the whole batch.
        extraction_tasks: The number of extraction tasks, for when input size is a poor guide.
        audit_year: The year whose summaries are included in the audit.
        charts: Also publish the summary tables for the standard charts.
    """

    years: YearSelection = "ALL"
    available_years: Sequence[int] = AVAILABLE_YEARS
    sample_fraction: float = 1.0
    stratified: bool = False
    seed: int = SEED
    target: str = TARGET_WORD
    force: bool = False
    root: str | None = None
    years_per_write: int = 1
    extraction_tasks: int | None = None
    audit_year: int = AUDIT_YEAR
    charts: bool = False


@dataclass(frozen=True)
class Pricing:
    """Settings for converting sector shares to monetary values.

    See ``worklens.operators.valuation``.
    """

    basis: str = CATEGORY_SUM
    unit: str = "millions"
    benchmark_year: int = BENCHMARK_YEAR
    markups: Markups = field(default_factory=Markups)

    def __post_init__(self) -> None:
        _validate_choice("basis", self.basis, (CATEGORY_SUM, TOTAL_SHARE))
        _validate_choice("unit", self.unit, tuple(MONEY_UNITS))


@dataclass(frozen=True)
class JobResult:
    """A job's main output ``table`` as stored, and its reported metrics keyed by title."""

    table: DataFrame
    reports: Mapping[str, Any]
