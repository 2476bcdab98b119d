"""Queries that aggregate data-intensive adverts by industry."""

from pyspark.sql import DataFrame, SparkSession

from worklens.operators.classification import summarise
from worklens.operators.intensity import compute_yearly_trend
from worklens.operators.league_tables import get_extreme_weight_sums
from worklens.operators.raking import rake_to_census
from worklens.operators.sectors import allocate, find_allocation_losses, merge_sections
from worklens.operators.valuation import with_accounts
from worklens.queries.tables import Tables
from worklens.settings import (
    ANY_SIGNAL_RULES,
    CHUNK_COUNT_RULES,
    SMALL_INPUT_RULES,
    ThresholdRules,
    VocabularyRules,
)
from worklens.sources.scratch import materialise, new_output_path
from worklens.sources.stages import publish_by_year


def census_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each occupation's allocation weights for the industry groups where it has workers."""
    return Tables(spark, folder).weights()


def census_weights_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return weights for every occupation and industry group pair, excluding unused SIC divisions."""
    return Tables(spark, folder).weights(strict=True)


def weight_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the occupations with the highest and lowest weight sums, to detect anomalies."""
    return get_extreme_weight_sums(Tables(spark, folder).weights(strict=True))


def sector_summary(
    spark: SparkSession,
    folder: str,
    rules: VocabularyRules = SMALL_INPUT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Allocate vocabulary-based occupation counts to industry groups and publish them by year."""
    sectors = Tables(spark, folder).vocabulary_sectors(rules)
    return publish_by_year(sectors, output or new_output_path(spark, "sectors"))


def rule_sector_summary(
    spark: SparkSession, folder: str, rules: ThresholdRules = ANY_SIGNAL_RULES
) -> DataFrame:
    """Summarise data-intensive adverts by industry section, mapped from the first SOC digit."""
    return Tables(spark, folder).rule_sections(rules)


def regroup_shares(
    spark: SparkSession, folder: str, rules: ThresholdRules = ANY_SIGNAL_RULES
) -> DataFrame:
    """Roll up the rule-based section summary to national accounts industry groups."""
    return merge_sections(Tables(spark, folder).rule_sections(rules))


def unmatched_codes(
    spark: SparkSession, folder: str, rules: ThresholdRules = CHUNK_COUNT_RULES
) -> DataFrame:
    """Return advert counts for occupations without census weights and sectors without accounts."""
    tables = Tables(spark, folder)
    occupations = materialise(summarise(tables.threshold_flags(rules)))
    return find_allocation_losses(occupations, tables.weights(), tables.accounts())


def intensity_trend(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Compute the yearly data-intensive share for all occupations and for sectors with accounts."""
    tables = Tables(spark, folder)
    occupations = materialise(summarise(tables.vocabulary_flags(rules)))
    sectors_with_accounts = with_accounts(
        allocate(occupations, tables.weights()), tables.accounts()
    )
    return compute_yearly_trend(
        {"occupations": occupations, "valued_sectors": sectors_with_accounts}
    )


def rake_allocation(
    spark: SparkSession, folder: str, rules: ThresholdRules = CHUNK_COUNT_RULES
) -> DataFrame:
    """Rake the allocation to the census industry distribution, preserving occupation totals."""
    tables = Tables(spark, folder)
    return rake_to_census(summarise(tables.threshold_flags(rules)), tables.weights())
