"""DuckDB SQL equivalents of the queries in ``valuation``."""

from worklens.queries.occupations_sql import THRESHOLD_OCCUPATIONS
from worklens.queries.sectors_sql import (
    BENCHMARK_ACCOUNTS,
    CENSUS_WEIGHTS,
    RULE_GROUPS,
    STRICT_CENSUS_WEIGHTS,
    VOCABULARY_SECTORS,
    YEARLY_ACCOUNTS,
    sector_allocation_sql,
)

_MARKUP = """
(CASE sic_code WHEN 'B-E' THEN 6.45 WHEN 'F' THEN 6.64 WHEN 'G-I' THEN 2.95 WHEN 'J' THEN 2.97
               WHEN 'K' THEN 3.91 WHEN 'M-N' THEN 2.79 WHEN 'O-Q' THEN 2.07 WHEN 'R-T' THEN 3.06
               ELSE 3.62 END)::DOUBLE
"""

_SHARE_COLUMNS = (
    "data_entry_share, database_share, data_analytics_share, total_data_share"
)


def _percent_of_gva_sql(amount: str, default: str = "0") -> str:
    return f"if(gva_basic_prices > 0, 100 * {amount} / gva_basic_prices, {default})"


def build_markup_valuation_sql(
    sectors_sql: str, on_total_share: bool, unit: int = 1
) -> str:
    """Build SQL that estimates data investment by applying markups to a sector summary."""
    total_share_expr = "alpha_sector * comp_emp * total_data_share / 100"
    return f"""
    SELECT year, sic_code, total_jobs, total_data_share, gva_basic_prices, comp_emp,
           {_MARKUP} AS alpha_sector,
           alpha_sector * comp_emp * data_entry_share / 100 AS inv_entry,
           alpha_sector * comp_emp * database_share / 100 AS inv_db,
           alpha_sector * comp_emp * data_analytics_share / 100 AS inv_ana,
           1.58 * comp_emp * total_data_share / 100 AS inv_low_tot,
           {total_share_expr if on_total_share else "inv_entry + inv_db + inv_ana"}
               AS total_investment_sector,
           {_percent_of_gva_sql("total_investment_sector")} AS inv_share_gva_sector,
           {_percent_of_gva_sql("inv_low_tot")} AS inv_share_gva_low
    FROM ({sectors_sql}) JOIN (
        SELECT sic_code, gva_basic_prices * {unit} AS gva_basic_prices,
               comp_emp * {unit} AS comp_emp
        FROM ({BENCHMARK_ACCOUNTS})
    ) USING (sic_code)
    """


def build_category_valuation_sql(occupations_sql: str) -> str:
    """Build SQL that values the three categories by sector, using the strict census weights."""
    compensation_expr = (
        "comp_emp * (data_entry_share + database_share + data_analytics_share) / 100"
    )
    return f"""
    SELECT year, sic_code, gva_basic_prices, comp_emp, total_jobs, {_SHARE_COLUMNS},
           1.58::DOUBLE AS alpha_low, {_MARKUP} AS alpha_sector,
           alpha_low * {compensation_expr} AS total_investment_low,
           {_percent_of_gva_sql("total_investment_low")} AS investment_share_gva_low,
           alpha_sector * {compensation_expr} AS total_investment_sector,
           {_percent_of_gva_sql("total_investment_sector")} AS investment_share_gva_sector
    FROM ({sector_allocation_sql(occupations_sql, STRICT_CENSUS_WEIGHTS)})
    JOIN ({BENCHMARK_ACCOUNTS}) USING (sic_code)
    """


def build_capitalised_valuation_sql(groups_sql: str) -> str:
    """Build SQL that estimates investment per industry group at Central capitalisation rates."""
    return f"""
    SELECT year, sic_code, gva_basic_prices, comp_emp, {_SHARE_COLUMNS},
           comp_emp * (0.25 * data_entry_share + 0.5 * database_share + 0.75 * data_analytics_share)
               / 100 AS total_data_investment,
           {_percent_of_gva_sql("total_data_investment", "NULL")} AS data_investment_share_of_gva
    FROM ({groups_sql}) JOIN ({BENCHMARK_ACCOUNTS}) USING (sic_code)
    """


def build_capitalisation_scenarios_sql(groups_sql: str) -> str:
    """Build SQL for economy-wide totals by year and capitalisation scenario."""
    return f"""
    SELECT year, alpha_scenario, row_number() OVER (ORDER BY year, rates)::INTEGER AS position,
           sum(comp_emp * (rates[1] * data_entry_share + rates[2] * database_share
                           + rates[3] * data_analytics_share) / 100) AS total_data_investment,
           sum(gva_basic_prices) AS total_gva,
           if(total_gva > 0, 100 * total_data_investment / total_gva, NULL)
               AS data_investment_share_of_gva,
           sum(total_jobs)::BIGINT AS total_jobs
    FROM (
        SELECT *, unnest(['Low', 'Central', 'High']) AS alpha_scenario,
               unnest([[0.15, 0.35, 0.55], [0.25, 0.50, 0.75], [0.35, 0.65, 0.95]]) AS rates
        FROM ({groups_sql}) JOIN ({BENCHMARK_ACCOUNTS}) USING (sic_code)
    ) GROUP BY year, alpha_scenario, rates
    """


TOTAL_SHARE_VALUATION = build_markup_valuation_sql(
    VOCABULARY_SECTORS, on_total_share=True, unit=1_000_000
)

TOTAL_SHARE_SERIES = f"""
SELECT year, scenario, sum(investment) AS total_investment, sum(gva_basic_prices) AS total_gva,
       if(total_gva > 0, 100 * total_investment / total_gva, NULL) AS share_of_gva
FROM (
    SELECT *, unnest(['low', 'sector']) AS scenario,
           unnest([inv_low_tot, total_investment_sector]) AS investment
    FROM ({TOTAL_SHARE_VALUATION})
) GROUP BY year, scenario
"""

YEARLY_ACCOUNTS_VALUATION = f"""
SELECT year, s.sic_code, accounts_year, gva_basic_prices, comp_emp, total_data_share,
       alpha * comp_emp * total_data_share / 100 AS total_investment_sector,
       100 * total_investment_sector / gva_basic_prices AS inv_share_gva_sector
FROM (SELECT *, {_MARKUP} AS alpha FROM ({VOCABULARY_SECTORS})) s
ASOF JOIN (FROM ({YEARLY_ACCOUNTS}) WHERE gva_basic_prices > 0 AND comp_emp > 0) a
    ON s.sic_code = a.sic_code AND year >= accounts_year
"""

SECTOR_YEAR_MATRIX = f"""
WITH sectors AS MATERIALIZED ({VOCABULARY_SECTORS})
SELECT measure, sic_code,
       {", ".join(f"max(value) FILTER (year = {year}) AS y{year}" for year in range(2020, 2026))}
FROM (
    SELECT year, sic_code,
           unnest(['total_data_share', 'any_data_intensive_jobs', 'inv_share_gva_sector'])
               AS measure,
           unnest([v.total_data_share, any_data_intensive_jobs, inv_share_gva_sector]) AS value
    FROM sectors JOIN ({build_markup_valuation_sql("FROM sectors", on_total_share=True)}) v USING (year, sic_code)
) GROUP BY measure, sic_code
"""

CATEGORY_VALUATION = build_category_valuation_sql(THRESHOLD_OCCUPATIONS)

ECONOMY_SERIES = f"""
SELECT year, scenario, sum(investment) AS total_investment, sum(gva_basic_prices) AS total_gva,
       if(total_gva > 0, 100 * total_investment / total_gva, 0) AS share_of_gva
FROM (
    SELECT *, unnest(['low', 'sector']) AS scenario,
           unnest([total_investment_low, total_investment_sector]) AS investment
    FROM ({CATEGORY_VALUATION})
) GROUP BY year, scenario
"""

MARKUP_SENSITIVITY = f"""
SELECT year, coalesce(code, 'ALL') AS sic_code, scenario,
       sum(alpha * comp_emp * total_data_share / 100) AS investment, sum(gva_basic_prices) AS gva,
       if(gva > 0, 100 * investment / gva, NULL) AS share_of_gva
FROM (
    SELECT *, sic_code AS code, unnest(['low', 'central', 'sector']) AS scenario,
           unnest([1.5, 3.62, alpha_sector]) AS alpha
    FROM ({CATEGORY_VALUATION})
) GROUP BY year, scenario, ROLLUP (code)
"""

CAPITALISED_VALUATION = build_capitalised_valuation_sql(RULE_GROUPS)

CAPITALISATION_SENSITIVITY = f"""
SELECT * EXCLUDE (total_jobs) FROM ({build_capitalisation_scenarios_sql(RULE_GROUPS)})
"""

MARKUP_BOUNDS = f"""
SELECT sic_code, unnest(['lower', 'upper']) AS bound, unnest([1.58, {_MARKUP}]) AS alpha,
       3.62::DOUBLE AS economy_average
FROM (SELECT DISTINCT sic_code FROM ({CENSUS_WEIGHTS}))
"""
