"""Queries that run the end-to-end jobs with default settings over all available years."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from worklens.plans.capitalised import run_capitalised_job
from worklens.plans.comparison import compare_all_methods
from worklens.plans.dictionary import BROAD, POLISHED, STRICT, run_dictionary_job
from worklens.plans.options import Inputs
from worklens.plans.threshold import (
    run_census_job,
    run_extraction_phase,
    run_valuation_phase,
)
from worklens.queries.tables import Tables
from worklens.session import create_isolated_session
from worklens.settings import SMALL_INPUT_RULES
from worklens.sources.census import unpivot_census
from worklens.sources.files import join
from worklens.sources.scratch import new_output_path
from worklens.sources.tables import read_table

_SMALL_MINIMUM = SMALL_INPUT_RULES.min_adverts


def polished_dictionary_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the main job: learn and polish a vocabulary, then value all data-intensive work.

    Results cover both the production and the small-input ``min_adverts`` thresholds.
    """
    method = replace(POLISHED, other_minimums=(_SMALL_MINIMUM,))
    output = output or new_output_path(spark, "polished")
    return run_dictionary_job(spark, Inputs.in_folder(folder), output, method).table


def strict_dictionary_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the main job without polishing, valuing only the three categories at sector markups."""
    method = replace(STRICT, other_minimums=(_SMALL_MINIMUM,))
    output = output or new_output_path(spark, "strict")
    return run_dictionary_job(spark, Inputs.in_folder(folder), output, method).table


def broad_dictionary_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the dictionary valuation with the broad anchors and a higher similarity threshold."""
    output = output or new_output_path(spark, "broad")
    result = run_dictionary_job(spark, Inputs.in_folder(folder), output, BROAD)
    return result.table.drop("min_adverts")


def census_markup_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a valuation using chunk counts, census weights and markups, with restartable stages."""
    output = output or new_output_path(spark, "census")
    return run_census_job(spark, Inputs.in_folder(folder), output).table


def threshold_mixed_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the extraction phase, then value the stored chunks in an isolated session."""
    inputs = Inputs.in_folder(folder)
    output = output or new_output_path(spark, "threshold")
    run_extraction_phase(spark, inputs, output)
    valuation_inputs = Inputs(census=inputs.census, supply_use=inputs.supply_use)
    run_valuation_phase(create_isolated_session(spark), valuation_inputs, output)
    return read_table(spark, join(output, "valuation"))


def capitalised_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a valuation using advert features, rule-based sectors and capitalisation rates."""
    output = output or new_output_path(spark, "capitalised")
    return run_capitalised_job(spark, Inputs.in_folder(folder), output).table


def compare_methods(
    spark: SparkSession, folder: str, min_adverts: int = _SMALL_MINIMUM
) -> DataFrame:
    """Compare the economy-wide totals of all six methods, in millions."""
    tables = Tables(spark, folder)
    return compare_all_methods(
        tables.texts(),
        tables.extractor(),
        tables.polish_model,
        unpivot_census(tables["census"]),
        tables.accounts(),
        min_adverts,
    )
