"""Estimate investment in data work.

A sector's share of data-intensive adverts is a proxy for the share of its labour cost spent on
data work. That cost is then either marked up to cover non-labour costs, or capitalised at the rate
that counts as investment. All shares are percentages. GVA is gross value added.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.codes import lookup
from worklens.functions.numbers import percent
from worklens.operators.classification import CATEGORY_SHARES, SHARES
from worklens.operators.ranking import with_position
from worklens.operators.reshaping import explode_cases
from worklens.settings import (
    CAPITALISATION_SCENARIOS,
    CENTRAL_RATES,
    MARKUP_SCENARIOS,
    Markups,
    Rates,
)
from worklens.sources.accounts import AMOUNT_COLUMNS

# Basis for the sector markup: all data-intensive adverts, or only those with a category.
TOTAL_SHARE = "total_share"
CATEGORY_SUM = "category_sum"


def with_accounts(sectors_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Inner join sectors to accounts, applying the benchmark year's amounts to every year."""
    # The accounts join key is never null, but plain equality would make Spark push down a null
    # filter, which evaluates the sector of every advert before aggregation.
    join_condition = F.col("sic_code").eqNullSafe(F.col("accounts_code"))
    accounts_df = accounts_df.withColumnRenamed("sic_code", "accounts_code")
    return sectors_df.join(accounts_df, join_condition).drop("accounts_code")


def with_latest_accounts(
    sectors_df: DataFrame, yearly_accounts_df: DataFrame
) -> DataFrame:
    """As-of join each sector row to the latest valid accounts with ``accounts_year <= year``.

    Accounts apply until the sector's next valid year, so each row has at most one match.
    """
    sector_window = Window.partitionBy("sic_code").orderBy("accounts_year")
    periods_df = (
        yearly_accounts_df.filter(
            (F.col("gva_basic_prices") > 0) & (F.col("comp_emp") > 0)
        )
        .withColumnRenamed("year", "accounts_year")
        .withColumn("superseded_in", F.lead("accounts_year").over(sector_window))
    )
    year = F.col("year")
    end_year = F.col("superseded_in")
    is_current = (F.col("accounts_year") <= year) & (
        end_year.isNull() | (year < end_year)
    )
    return (
        sectors_df.join(periods_df, "sic_code").filter(is_current).drop("superseded_in")
    )


def sector_markup(markups: Markups) -> Column:
    """Look up the markup for ``sic_code``, defaulting to the economy-wide markup."""
    group_markup = lookup(markups.by_group, F.col("sic_code"), "double")
    return F.coalesce(group_markup, F.lit(markups.economy))


def compute_labour_cost(share_col: str) -> Column:
    """Return employee compensation scaled by the percentage of adverts in ``share_col``."""
    return F.col("comp_emp") * F.col(share_col) / 100


def value_at_markups(
    sector_accounts_df: DataFrame,
    markups: Markups = Markups(),
    basis: str = TOTAL_SHARE,
    by: Sequence[str] = ("year",),
) -> DataFrame:
    """Compute per-category, total and lower-bound investment for sectors joined to accounts.

    The lower bound always uses the total share, so on the ``CATEGORY_SUM`` basis it can exceed
    the sector total.
    """
    alpha = sector_markup(markups)
    entry, database, analytics = (
        alpha * compute_labour_cost(share) for share in CATEGORY_SHARES
    )
    totals = {
        TOTAL_SHARE: alpha * compute_labour_cost("total_data_share"),
        CATEGORY_SUM: entry + database + analytics,
    }
    lower_bound = markups.low * compute_labour_cost("total_data_share")
    return sector_accounts_df.select(
        *by,
        "sic_code",
        "total_jobs",
        "total_data_share",
        *AMOUNT_COLUMNS,
        alpha.alias("alpha_sector"),
        entry.alias("inv_entry"),
        database.alias("inv_db"),
        analytics.alias("inv_ana"),
        lower_bound.alias("inv_low_tot"),
        totals[basis].alias("total_investment_sector"),
        percent(totals[basis], "gva_basic_prices", 0).alias("inv_share_gva_sector"),
        percent(lower_bound, "gva_basic_prices", 0).alias("inv_share_gva_low"),
    )


def value_categories(df: DataFrame, markups: Markups = Markups()) -> DataFrame:
    """Compute sector investment in the three categories only, at the low and sector markups."""
    labour_cost = sum(compute_labour_cost(share) for share in CATEGORY_SHARES)
    alphas = {"low": F.lit(float(markups.low)), "sector": sector_markup(markups)}
    columns = [alpha.alias(f"alpha_{name}") for name, alpha in alphas.items()]
    for name, alpha in alphas.items():
        columns += [
            (alpha * labour_cost).alias(f"total_investment_{name}"),
            percent(alpha * labour_cost, "gva_basic_prices", 0).alias(
                f"investment_share_gva_{name}"
            ),
        ]
    return df.select(
        "year", "sic_code", *AMOUNT_COLUMNS, "total_jobs", *SHARES, *columns
    )


def capitalised_labour_cost(rates: Rates) -> Column:
    """Sum the three categories' labour costs, weighted by their capitalisation rates."""
    return sum(
        rate * compute_labour_cost(share)
        for rate, share in zip(rates, CATEGORY_SHARES, strict=True)
    )


def value_at_rates(
    sector_accounts_df: DataFrame, rates: Rates = CENTRAL_RATES
) -> DataFrame:
    """Compute sector investment by capitalising each category's labour cost at its rate."""
    investment = capitalised_labour_cost(rates)
    return sector_accounts_df.select(
        "year",
        "sic_code",
        *AMOUNT_COLUMNS,
        *SHARES,
        investment.alias("total_data_investment"),
        percent(investment, "gva_basic_prices").alias("data_investment_share_of_gva"),
    )


def sum_over_sectors(
    valuation_df: DataFrame, by: Sequence[str], otherwise: float | None = None
) -> DataFrame:
    """Aggregate sector ``investment`` to ``total_investment``, ``total_gva`` and ``share_of_gva``.

    The share is a ratio of sums over the input sectors, and falls back to ``otherwise`` if they
    have no GVA.
    """
    totals_df = valuation_df.groupBy(*by).agg(
        F.sum("investment").alias("total_investment"),
        F.sum("gva_basic_prices").alias("total_gva"),
    )
    return totals_df.withColumn(
        "share_of_gva", percent("total_investment", "total_gva", otherwise)
    )


def compute_economy_totals(
    sectors_df: DataFrame,
    scenarios: Mapping[str, Column],
    otherwise: float | None = None,
    by: Sequence[str] = ("year",),
) -> DataFrame:
    """Apply ``sum_over_sectors`` per ``scenario``, given each scenario's investment expression."""
    cases = {name: {"investment": investment} for name, investment in scenarios.items()}
    exploded_df = sectors_df.select(
        *by, "gva_basic_prices", explode_cases("scenario", cases)
    )
    return sum_over_sectors(exploded_df, (*by, "scenario"), otherwise)


def markup_scenario_columns() -> dict[str, Column]:
    """Map each scenario to its investment column in the output of ``value_at_markups``."""
    return {"low": F.col("inv_low_tot"), "sector": F.col("total_investment_sector")}


def category_scenario_columns() -> dict[str, Column]:
    """Map each scenario to its investment column in the output of ``value_categories``."""
    return {
        "low": F.col("total_investment_low"),
        "sector": F.col("total_investment_sector"),
    }


def capitalised_scenario_columns(scenarios: Mapping[str, Rates]) -> dict[str, Column]:
    """Map each rate scenario to an investment expression over sectors joined to accounts."""
    return {name: capitalised_labour_cost(rates) for name, rates in scenarios.items()}


def compute_markup_series(category_valuation_df: DataFrame) -> DataFrame:
    """Aggregate ``value_categories`` output to economy totals at the low and sector markups."""
    return compute_economy_totals(
        category_valuation_df, category_scenario_columns(), otherwise=0
    )


def compute_markup_scenarios(
    df: DataFrame,
    markups: Markups = Markups(),
    flat_markups: Mapping[str, float] = MARKUP_SCENARIOS,
) -> DataFrame:
    """Compute total data investment at the flat and sector markups, per sector and for ``ALL``."""
    alphas = {**flat_markups, "sector": sector_markup(markups)}
    cost = compute_labour_cost("total_data_share")
    scenario_rows = explode_cases(
        "scenario", {name: {"investment": a * cost} for name, a in alphas.items()}
    )
    return (
        df.select("year", "sic_code", "gva_basic_prices", scenario_rows)
        .withColumn("sic_code", F.explode(F.array("sic_code", F.lit("ALL"))))
        .groupBy("year", "sic_code", "scenario")
        .agg(
            F.sum("investment").alias("investment"),
            F.sum("gva_basic_prices").alias("gva"),
        )
        .withColumn("share_of_gva", percent("investment", "gva"))
    )


def compute_capitalisation_series(
    sector_accounts_df: DataFrame,
    scenarios: Mapping[str, Rates] = CAPITALISATION_SCENARIOS,
) -> DataFrame:
    """Compute economy-wide investment per year and scenario, with ``position`` as report order."""
    totals_df = compute_economy_totals(
        sector_accounts_df, capitalised_scenario_columns(scenarios)
    )
    sort_keys = [
        F.col("year"),
        F.array_position(F.lit(list(scenarios)), F.col("scenario")),
    ]
    return with_position(totals_df, sort_keys).select(
        "year",
        F.col("scenario").alias("alpha_scenario"),
        "position",
        F.col("total_investment").alias("total_data_investment"),
        "total_gva",
        F.col("share_of_gva").alias("data_investment_share_of_gva"),
    )


def validate_band_scenarios(scenarios: Mapping[str, Rates]) -> None:
    """Raise ``ValueError`` if the Low, Central or High rates are missing."""
    missing = [name for name in CAPITALISATION_SCENARIOS if name not in scenarios]
    if missing:
        raise ValueError(f"Capitalisation rates are missing for: {', '.join(missing)}")


def compute_capitalisation_band(
    sector_accounts_df: DataFrame,
    scenarios: Mapping[str, Rates] = CAPITALISATION_SCENARIOS,
) -> DataFrame:
    """Return one row per year with ``low``, ``central`` and ``high`` investment shares of GVA."""
    validate_band_scenarios(scenarios)
    gva = F.sum("gva_basic_prices")
    band_cols = [
        percent(F.sum(capitalised_labour_cost(scenarios[name])), gva).alias(
            name.lower()
        )
        for name in CAPITALISATION_SCENARIOS
    ]
    total_jobs = F.sum("total_jobs").alias("total_jobs")
    return sector_accounts_df.groupBy("year").agg(
        total_jobs, gva.alias("total_gva"), *band_cols
    )


def markup_bounds(sectors_df: DataFrame, markups: Markups = Markups()) -> DataFrame:
    """Return the lower and upper markup per distinct ``sic_code``, with the economy average."""
    bounds = {"lower": F.lit(float(markups.low)), "upper": sector_markup(markups)}
    bound_rows = explode_cases(
        "bound", {name: {"alpha": alpha} for name, alpha in bounds.items()}
    )
    average = F.lit(float(markups.economy)).alias("economy_average")
    return (
        sectors_df.select("sic_code").distinct().select("sic_code", bound_rows, average)
    )
