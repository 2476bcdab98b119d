"""CLI flag definitions. Each flag is named after the setting it overrides."""

import argparse
import dataclasses
import json
from collections.abc import Mapping, Sequence
from typing import Any, TypeVar

from worklens.operators.valuation import CATEGORY_SUM, TOTAL_SHARE
from worklens.plans.dictionary import DICTIONARY_METHODS
from worklens.plans.options import ADVERT_FORMATS
from worklens.queries.catalogue import QUERIES
from worklens.settings import ANCHOR_SETS, MONEY_UNITS, Anchors
from worklens.sources.years import years_in_text

ParsedArgs = Mapping[str, Any]
"""Parsed CLI arguments keyed by flag name. Omitted flags have no entry."""

Settings = TypeVar("Settings")


def anchors(text: str) -> Anchors:
    """Look up an anchor set by name, or parse groups of occupation codes from JSON."""
    return ANCHOR_SETS[text] if text in ANCHOR_SETS else json.loads(text)


def _path(help_text: str) -> dict[str, Any]:
    return {"metavar": "PATH", "help": help_text}


def _number_flag(value_type: type, help_text: str) -> dict[str, Any]:
    return {
        "type": value_type,
        "metavar": "N" if value_type is int else "X",
        "help": help_text,
    }


def _boolean_flag(help_text: str) -> dict[str, Any]:
    return {"action": "store_true", "help": help_text}


def _json_flag(help_text: str) -> dict[str, Any]:
    return {"type": json.loads, "metavar": "JSON", "help": help_text}


FLAGS = {
    # Inputs and outputs.
    "tables": _path(
        "a folder that holds the inputs as adverts.parquet, census.parquet and so on"
    ),
    "output": _path("the folder for stages, results and reports"),
    "root": _path("refuse an output outside this folder"),
    "adverts": _path(
        "a Parquet table, or a folder with one folder of CSV files per year"
    ),
    "advert_format": {"choices": ADVERT_FORMATS, "help": "the format of the adverts"},
    "stop_words": _path("the table of words that end a phrase"),
    "word_vectors": _path("the word model that scores phrases"),
    "polish_vectors": _path("the word model that checks a learned vocabulary"),
    "language_model": {
        "metavar": "NAME",
        "help": "a spaCy pipeline to find and score chunks",
    },
    "census": _path("workers by occupation and industry, as Parquet or .csv"),
    "census_label_column": {
        "metavar": "NAME",
        "help": "the occupation column, if not the first",
    },
    "supply_use": _path("the national accounts, as Parquet or .csv"),
    "vocabulary": _path(
        "a stored vocabulary, such as a dictionary job's polished_vocabulary"
    ),
    "inbox": _path("the folder in which Parquet files arrive"),
    # Run scope and options.
    "years": {
        "help": "ALL, a year, a range such as 2021-2023, or a list such as 2020,2022"
    },
    "available_years": {
        "type": years_in_text,
        "metavar": "YEARS",
        "help": "instead of 2020-2025",
    },
    "sample_fraction": _number_flag(float, "use only this share of the adverts"),
    "stratified": _boolean_flag("sample within each occupation"),
    "seed": _number_flag(int, "the seed of all random draws"),
    "target": {
        "metavar": "WORD",
        "help": 'the word to score chunks against, instead of "data"',
    },
    "force": _boolean_flag("redo years and stages that are already stored"),
    "years_per_write": _number_flag(
        int, "finish the extraction this many years at a time, not one"
    ),
    "extraction_tasks": _number_flag(int, "spread the extraction over this many tasks"),
    "audit_year": _number_flag(int, "the year whose summaries the audit shows"),
    "charts": _boolean_flag("also publish the tables behind the usual charts"),
    # Advert classification.
    "method": {
        "choices": tuple(DICTIONARY_METHODS),
        "help": "the preset that other flags adjust",
    },
    "anchors": {
        "type": anchors,
        "help": 'strict, broad, or JSON such as {"database": ["2134"]}',
    },
    "min_sim": _number_flag(float, "the score from which a chunk is data-like"),
    "min_chunks": _number_flag(
        int, "the data-like chunks that make an advert intensive"
    ),
    "min_terms": _number_flag(
        int, "the different vocabulary terms that make an advert intensive"
    ),
    "min_adverts": _number_flag(int, "the adverts that a term must occur in"),
    "other_minimums": {
        **_number_flag(int, "further values of --min-adverts to report"),
        "nargs": "+",
    },
    "min_relative_frequency": _number_flag(
        float, "how much commoner a term must be among anchors"
    ),
    "min_gold": _number_flag(
        float, "the cosine with a core data word that a term must reach"
    ),
    "min_share": _number_flag(
        float, "the share of a word's uses from which it votes for a label"
    ),
    "keep_silent": _boolean_flag(
        "count adverts without a data-like chunk in the denominator too"
    ),
    "list_chunks": _boolean_flag(
        "store each advert's data-like chunks with its features"
    ),
    "top_chunks": _number_flag(int, "the chunks to keep for each advert"),
    "debug_fraction": _number_flag(
        float, "also store all chunks of this share of the adverts"
    ),
    # Valuation.
    "benchmark_year": _number_flag(
        int, "the year of the accounts that price every year"
    ),
    "unit": {"choices": tuple(MONEY_UNITS), "help": "the unit of money in the result"},
    "basis": {
        "choices": (TOTAL_SHARE, CATEGORY_SUM),
        "help": "what the sector markup applies to",
    },
    "markups": _json_flag(
        'such as {"low": 1.5, "economy": 3.6, "by_group": {"J": 3.0}}'
    ),
    "scenarios": _json_flag(
        'Low, Central and High rates, such as {"Low": [0.1, 0.3, 0.5], ...}'
    ),
    # Other commands.
    "load_name": {
        "metavar": "NAME",
        "help": "a name for this load; repeating it is harmless",
    },
    "files_per_batch": _number_flag(
        int, "work off a backlog this many files at a time"
    ),
    "interval_seconds": _number_flag(
        int, "look for new files this often, instead of every minute"
    ),
    "once": _boolean_flag("stop when everything that has arrived is processed"),
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
}


def add_flags(
    parser: argparse.ArgumentParser, required: Sequence[str], optional: Sequence[str]
) -> None:
    """Add the named required and optional flags to the parser."""
    for name in (*required, *optional):
        parser.add_argument(
            f"--{name.replace('_', '-')}", required=name in required, **FLAGS[name]
        )


def apply_overrides(settings: Settings, args: ParsedArgs) -> Settings:
    """Return a copy of a dataclass with CLI overrides applied, including to nested dataclasses."""
    overrides = {}
    for field in dataclasses.fields(settings):
        value = getattr(settings, field.name)
        if dataclasses.is_dataclass(value):
            overrides[field.name] = apply_overrides(value, args)
            if field.name in args:
                overrides[field.name] = dataclasses.replace(value, **args[field.name])
        elif field.name in args:
            overrides[field.name] = args[field.name]
    return dataclasses.replace(settings, **overrides)
