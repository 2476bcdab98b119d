"""Queries that classify data-intensive adverts and aggregate them by occupation, period and area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from worklens.operators.classification import FLAGS, summarise
from worklens.operators.intensity import (
    compute_intensity_by_area,
    compute_intensity_by_concept,
    estimate_from_sample,
    compute_monthly_series,
)
from worklens.operators.league_tables import leading_adverts, leading_occupations
from worklens.operators.reshaping import unpivot_categories
from worklens.operators.sweeps import sweep_thresholds
from worklens.queries.adverts import TRIAL_FRACTION
from worklens.queries.tables import Tables
from worklens.settings import (
    AUDIT_YEAR,
    CHUNK_COUNT_RULES,
    SMALL_INPUT_RULES,
    ThresholdRules,
    VocabularyRules,
)
from worklens.sources.adverts import filter_by_years
from worklens.sources.scratch import new_output_path
from worklens.sources.stages import publish_by_year

CONCEPTS = ("data", "safety", "repairs")

_RANKING_COLUMNS = ("ranking", "year", "position", "soc4")


def classify_by_vocabulary(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Flag each archived advert as data-intensive if it has enough distinct vocabulary terms."""
    return Tables(spark, folder).vocabulary_flags(rules)


def dictionary_occupation_summary(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Return data-intensive advert counts and shares per year and occupation (vocabulary method)."""
    return summarise(Tables(spark, folder).vocabulary_flags(rules))


def classify_by_threshold(
    spark: SparkSession,
    folder: str,
    rules: ThresholdRules = CHUNK_COUNT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Classify adverts that have a data-related chunk and publish them partitioned by year.

    By default, an advert is data-intensive if it has at least three such chunks.
    """
    flagged_adverts = Tables(spark, folder).threshold_flags(rules)
    flagged_adverts = flagged_adverts.select(
        "date", "job_id", "soc_2020", "soc4", "year", "month", "n_chunks_data", *FLAGS
    )
    return publish_by_year(
        flagged_adverts, output or new_output_path(spark, "categories")
    )


def threshold_occupation_summary(
    spark: SparkSession,
    folder: str,
    rules: ThresholdRules = CHUNK_COUNT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Publish data-intensive advert counts and shares per year and occupation (threshold method)."""
    summary = summarise(Tables(spark, folder).threshold_flags(rules))
    return publish_by_year(summary, output or new_output_path(spark, "occupations"))


def top_occupations(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Return the top 20 occupations per year, by share and by count of data-intensive adverts."""
    ranked_occupations = leading_occupations(
        dictionary_occupation_summary(spark, folder, rules)
    )
    return ranked_occupations.select(
        *_RANKING_COLUMNS, "total_jobs", "any_data_intensive_jobs", "total_data_share"
    )


def top_occupation_categories(
    spark: SparkSession, folder: str, rules: ThresholdRules = CHUNK_COUNT_RULES
) -> DataFrame:
    """Unpivot the top occupations (threshold method) into labelled category rows for stacked charts."""
    ranked_occupations = leading_occupations(
        summarise(Tables(spark, folder).threshold_flags(rules))
    )
    return unpivot_categories(ranked_occupations, _RANKING_COLUMNS)


def top_adverts(
    spark: SparkSession,
    folder: str,
    rules: ThresholdRules = CHUNK_COUNT_RULES,
    year: int = AUDIT_YEAR,
) -> DataFrame:
    """Return the top 10 adverts in ``year`` by mean similarity to "data", with their chunks."""
    chunks = filter_by_years(Tables(spark, folder).chunks, [year])
    return leading_adverts(chunks, rules.min_sim).select(
        "position",
        "job_id",
        "date",
        "soc_2020",
        "avg_sim_data",
        "n_chunks_data",
        "top_chunks",
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare data-intensive shares across similarity thresholds, chunk counts and denominators."""
    return sweep_thresholds(
        Tables(spark, folder).chunks, (0.01, 0.35, 0.45, 0.50), (1, 2, 3, 5)
    )


def monthly_intensity(
    spark: SparkSession, folder: str, rules: ThresholdRules = CHUNK_COUNT_RULES
) -> DataFrame:
    """Compute the monthly and trailing 12-month data-intensive share for each occupation."""
    return compute_monthly_series(Tables(spark, folder).threshold_flags(rules))


def regional_intensity(
    spark: SparkSession, folder: str, rules: ThresholdRules = CHUNK_COUNT_RULES
) -> DataFrame:
    """Compute the data-intensive share at district, region and national level from raw advert text."""
    tables = Tables(spark, folder)
    return compute_intensity_by_area(tables.texts(), tables.extractor(), rules)


def concept_intensity(
    spark: SparkSession,
    folder: str,
    rules: ThresholdRules = CHUNK_COUNT_RULES,
    targets: Sequence[str] = CONCEPTS,
) -> DataFrame:
    """Compute the intensive share per target word, to compare data work with other kinds of work."""
    tables = Tables(spark, folder)
    return compute_intensity_by_concept(
        tables.texts(), tables.extractor(), targets, rules
    )


def sampled_intensity(
    spark: SparkSession,
    folder: str,
    rules: ThresholdRules = CHUNK_COUNT_RULES,
    fraction: float = TRIAL_FRACTION,
) -> DataFrame:
    """Estimate the yearly data-intensive share, scoring only a sample of adverts for speed."""
    tables = Tables(spark, folder)
    return estimate_from_sample(tables.adverts, tables.extractor(), rules, fraction)
