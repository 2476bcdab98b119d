"""Queries that estimate the value of data work from archived chunks, without reparsing adverts."""

from pyspark.sql import DataFrame, SparkSession

from worklens.operators.classification import flag_by_vocabulary, summarise
from worklens.operators.reshaping import pivot_by_year
from worklens.operators.sectors import (
    allocate,
    merge_sections,
    find_sectors_without_accounts,
)
from worklens.operators.valuation import (
    TOTAL_SHARE,
    compute_capitalisation_series,
    compute_economy_totals,
    markup_bounds,
    compute_markup_scenarios,
    compute_markup_series,
    markup_scenario_columns,
    value_at_markups,
    value_at_rates,
    value_categories,
    with_accounts,
    with_latest_accounts,
)
from worklens.plans.review import write_audit
from worklens.queries.tables import Tables
from worklens.reporting import report
from worklens.settings import (
    ANY_SIGNAL_RULES,
    BENCHMARK_YEAR,
    CHUNK_COUNT_RULES,
    SMALL_INPUT_RULES,
    Markups,
    ThresholdRules,
    VocabularyRules,
)
from worklens.sources.accounts import AMOUNT_COLUMNS, clean_yearly_accounts
from worklens.sources.scratch import materialise, new_output_path


def value_total_share(
    spark: SparkSession,
    folder: str,
    rules: VocabularyRules = SMALL_INPUT_RULES,
    year: int = BENCHMARK_YEAR,
    markups: Markups = Markups(),
) -> DataFrame:
    """Value all data-intensive work per sector and year, using the accounts for ``year``.

    Amounts are in currency units rather than millions.
    """
    tables = Tables(spark, folder)
    sectors_with_accounts = with_accounts(
        tables.vocabulary_sectors(rules), tables.accounts(year, "units")
    )
    return value_at_markups(sectors_with_accounts, markups, TOTAL_SHARE)


def dictionary_economy_series(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Compute yearly economy-wide investment in currency units (vocabulary method)."""
    return compute_economy_totals(
        value_total_share(spark, folder, rules), markup_scenario_columns()
    )


def value_with_yearly_accounts(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Value each year's data work, in millions, using the latest accounts as of that year."""
    tables = Tables(spark, folder)
    accounts = clean_yearly_accounts(tables["supply_use"])
    sectors_with_accounts = with_latest_accounts(
        tables.vocabulary_sectors(rules), accounts
    )
    return value_at_markups(
        sectors_with_accounts, basis=TOTAL_SHARE, by=("year", "accounts_year")
    ).select(
        "year",
        "sic_code",
        "accounts_year",
        *AMOUNT_COLUMNS,
        "total_data_share",
        "total_investment_sector",
        "inv_share_gva_sector",
    )


def sector_year_matrix(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Pivot each sector's intensity, volume and investment share of GVA by year, for heat maps."""
    tables = Tables(spark, folder)
    sectors_with_accounts = with_accounts(
        tables.vocabulary_sectors(rules), tables.accounts()
    )
    valuation = value_at_markups(
        sectors_with_accounts, basis=TOTAL_SHARE, by=("year", "any_data_intensive_jobs")
    )
    measures = ("total_data_share", "any_data_intensive_jobs", "inv_share_gva_sector")
    return pivot_by_year(valuation, measures)


def value_components(
    spark: SparkSession, folder: str, rules: ThresholdRules = CHUNK_COUNT_RULES
) -> DataFrame:
    """Value data entry, database and analytics work per sector and year, at low and sector markups."""
    tables = Tables(spark, folder)
    sectors = materialise(tables.threshold_sectors(rules))
    accounts = tables.accounts()
    report("sectors without accounts", find_sectors_without_accounts(sectors, accounts))
    return value_categories(with_accounts(sectors, accounts))


def economy_series(
    spark: SparkSession, folder: str, rules: ThresholdRules = CHUNK_COUNT_RULES
) -> DataFrame:
    """Compute the headline series: investment and its share of GVA per year and markup scenario."""
    tables = Tables(spark, folder)
    sectors_with_accounts = with_accounts(
        tables.threshold_sectors(rules), tables.accounts()
    )
    return compute_markup_series(value_categories(sectors_with_accounts))


def markup_sensitivity(
    spark: SparkSession, folder: str, rules: ThresholdRules = CHUNK_COUNT_RULES
) -> DataFrame:
    """Value data work under low, central and sector markups, per sector and economy-wide."""
    tables = Tables(spark, folder)
    return compute_markup_scenarios(
        with_accounts(tables.threshold_sectors(rules), tables.accounts())
    )


def value_capitalised(
    spark: SparkSession, folder: str, rules: ThresholdRules = ANY_SIGNAL_RULES
) -> DataFrame:
    """Compute the compensation for data work that is capitalised as investment, per sector and year."""
    return value_at_rates(
        _build_rule_sectors_with_accounts(Tables(spark, folder), rules)
    )


def capitalisation_sensitivity(
    spark: SparkSession, folder: str, rules: ThresholdRules = ANY_SIGNAL_RULES
) -> DataFrame:
    """Compute yearly economy-wide investment at Low, Central and High rates, in report order."""
    return compute_capitalisation_series(
        _build_rule_sectors_with_accounts(Tables(spark, folder), rules)
    )


def alpha_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each industry group's lower and upper markup bounds, with the economy-wide average."""
    return markup_bounds(Tables(spark, folder).weights())


def audit_snapshot(
    spark: SparkSession,
    folder: str,
    rules: VocabularyRules = SMALL_INPUT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write an audit of the column names and first rows at each stage of ``value_total_share``."""
    tables = Tables(spark, folder)
    vocabulary = tables.polished_vocabulary(rules)
    occupations = materialise(
        summarise(flag_by_vocabulary(tables.packed, vocabulary, rules))
    )
    weights = materialise(tables.weights())
    sectors = materialise(allocate(occupations, weights))
    sectors_with_accounts = with_accounts(sectors, tables.accounts(unit="units"))
    audit = write_audit(
        output or new_output_path(spark, "audit"),
        vocabulary=vocabulary,
        weights=weights,
        occupations=occupations,
        sectors=sectors,
        valuation=value_at_markups(sectors_with_accounts, basis=TOTAL_SHARE),
    )
    return audit.drop("audited_at")


def _build_rule_sectors_with_accounts(
    tables: Tables, rules: ThresholdRules
) -> DataFrame:
    return with_accounts(merge_sections(tables.rule_sections(rules)), tables.accounts())
