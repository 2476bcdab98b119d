"""Tests for occupation-to-sector allocation and valuation against hand-computed results."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, connect_duckdb, rows_of
from worklens.operators import sectors, valuation
from worklens.operators.attribution import (
    compute_sector_contributions,
    decompose_shift_share,
)
from worklens.operators.audit import AuditedTable, build_audit_rows
from worklens.operators.classification import COUNTS, with_shares
from worklens.operators.raking import rake_to_census
from worklens.queries import occupations_sql, sectors_sql, valuation_sql, vocabulary_sql
from worklens.queries.valuation import audit_snapshot
from worklens.settings import Markups
from worklens.sources.census import unpivot_census

SUMMARY_SCHEMA = "year int, soc4 string, " + ", ".join(
    f"{name} long" for name in COUNTS
)


@pytest.fixture(scope="module")
def occupations(table):
    rows = [
        (2024, "2433", 100, 0, 0, 40, 40),
        (2024, "1137", 300, 0, 0, 0, 30),
        (2024, "9999", 10, 0, 0, 0, 5),
    ]
    return with_shares(table(SUMMARY_SCHEMA, rows))


@pytest.fixture(scope="module")
def weights(table):
    industry_ddl = ", ".join(
        f"sic_{code} string" for code in ("01", "04", "62", "64", "99")
    )
    rows = [
        ("2433 Statisticians", None, "77", "1,500", "500", "0"),
        ("1137 Directors", "c", "", "100", "200", "100"),
        ("Total", "0", "77", "1,600", "700", "100"),
    ]
    return sectors.compute_occupation_weights(
        unpivot_census(table(f"label string, {industry_ddl}", rows))
    )


@pytest.fixture(scope="module")
def accounts(table):
    rows = [("J", 2000.0, 1000.0), ("K", 0.0, None)]
    return table("sic_code string, gva_basic_prices double, comp_emp double", rows)


@pytest.fixture(scope="module")
def priced(occupations, weights, accounts):
    return valuation.with_accounts(sectors.allocate(occupations, weights), accounts)


def test_weights_exclude_unmapped_industries(weights):
    assert_same_rows(
        weights.filter("soc4 = '2433'"),
        [("2433", "J", 1500, 2000, 0.75), ("2433", "K", 500, 2000, 0.25)],
    )


def test_weights_not_summing_to_one_are_rejected(weights):
    with pytest.raises(ValueError, match="1137"):
        sectors.validate_weight_sums(weights.filter("sic_code <> 'U'"))


def test_allocation_computes_shares_from_weighted_counts(occupations, weights):
    allocated_df = sectors.allocate(occupations, weights, keep_unmatched=True)
    assert_same_rows(
        allocated_df.select("sic_code", "total_jobs", "total_data_share"),
        [
            ("J", 150.0, 25.0),
            ("K", 175.0, 100 / 7),
            ("U", 75.0, 10.0),
            (None, 10.0, 50.0),
        ],
    )


def test_allocation_losses_report_all_unvalued_adverts(occupations, weights, accounts):
    assert_same_rows(
        sectors.find_allocation_losses(occupations, weights, accounts),
        [
            (2024, "no_census_weights", "9999", 10.0, 5.0),
            (2024, "no_accounts", "U", 75.0, 7.5),
        ],
    )


def test_contributions_sum_to_sector_share(occupations, weights):
    contributions_df = compute_sector_contributions(occupations, weights).filter(
        "sic_code = 'J'"
    )
    assert_same_rows(
        contributions_df.select("soc4", "share_points"), [("2433", 20.0), ("1137", 5.0)]
    )


@pytest.mark.parametrize(
    "basis, investment",
    [(valuation.TOTAL_SHARE, 742.5), (valuation.CATEGORY_SUM, 594.0)],
)
def test_basis_changes_sector_total_but_not_lower_bound(priced, basis, investment):
    valued_df = valuation.value_at_markups(priced, basis=basis)
    assert_same_rows(
        valued_df.select(
            "sic_code", "inv_low_tot", "total_investment_sector", "inv_share_gva_sector"
        ),
        [("J", 395.0, investment, investment / 20), ("K", None, None, 0.0)],
    )


def test_missing_group_markup_defaults_to_economy_average(priced):
    valued_df = valuation.value_categories(
        priced, Markups(low=1, economy=4, by_group={"K": 2})
    )
    assert_same_rows(
        valued_df.select(
            "alpha_sector", "total_investment_low", "total_investment_sector"
        ),
        [(4.0, 200.0, 800.0), (2.0, None, None)],
    )


def test_capitalisation_uses_fraction_of_employee_compensation(priced):
    assert_same_rows(
        valuation.compute_capitalisation_band(priced),
        [(2024, 325.0, 2000.0, 5.5, 7.5, 9.5)],
    )


def test_capitalisation_band_requires_all_three_scenarios(priced):
    with pytest.raises(ValueError, match="Low, High"):
        valuation.compute_capitalisation_band(priced, {"Central": (0.25, 0.5, 0.75)})


def test_as_of_join_uses_latest_valid_accounts(table):
    rows = [(2019, "J", 1.0, 1.0), (2021, "J", 0.0, 1.0), (2022, "J", 3.0, 1.0)]
    accounts_df = table(
        "year int, sic_code string, gva_basic_prices double, comp_emp double", rows
    )
    keys_df = table(
        "year int, sic_code string", [(year, "J") for year in (2018, 2021, 2022, 2025)]
    )
    joined_df = valuation.with_latest_accounts(keys_df, accounts_df).select(
        "year", "accounts_year"
    )
    assert_same_rows(joined_df, [(2021, 2019), (2022, 2022), (2025, 2022)])


def test_raking_matches_census_distribution_and_preserves_advert_total(
    occupations, weights
):
    raked_df = rake_to_census(occupations, weights).select("sic_code", "raked_jobs")
    workers = {"J": 1600, "K": 700, "U": 100}
    assert dict(rows_of(raked_df)) == pytest.approx(
        {code: n / 6 for code, n in workers.items()}
    )


def test_shift_share_separates_within_occupation_and_composition_effects(table):
    jobs = {
        2020: [(50, 50), (50, 0)],
        2021: [(75, 75), (25, 0)],
        2022: [(75, 75), (25, 10)],
    }
    rows = [
        (year, code, total, 0, 0, 0, intensive)
        for year, counts in jobs.items()
        for code, (total, intensive) in zip(("2433", None), counts)
    ]
    assert_same_rows(
        decompose_shift_share(with_shares(table(SUMMARY_SCHEMA, rows))),
        [(2021, 50.0, 75.0, 0.0, 25.0), (2022, 75.0, 85.0, 10.0, 0.0)],
    )


def test_audit_flags_missing_and_empty_tables(weights):
    tables = {
        "missing": AuditedTable(None, ["soc4"]),
        "empty": AuditedTable(weights.filter(F.lit(False)), ["soc4"]),
    }
    assert_same_rows(
        build_audit_rows(tables), [(name, 0, None, None, None) for name in tables]
    )


def test_audit_snapshot_contains_first_rows_of_each_dataset(spark, odd_tables):
    clauses_2024 = "WHERE year = 2024 ORDER BY"
    datasets = {
        "vocabulary": (
            vocabulary_sql.POLISHED_VOCABULARY,
            "noun_chunk",
            "ORDER BY round(relative_share, 9) DESC,",
        ),
        "weights": (sectors_sql.CENSUS_WEIGHTS, "soc4, sic_code", "ORDER BY"),
        "occupations": (
            occupations_sql.VOCABULARY_OCCUPATIONS,
            "year, soc4",
            clauses_2024,
        ),
        "sectors": (sectors_sql.VOCABULARY_SECTORS, "year, sic_code", clauses_2024),
        "valuation": (
            valuation_sql.TOTAL_SHARE_VALUATION,
            "year, sic_code",
            "ORDER BY",
        ),
    }
    expected = []
    with connect_duckdb(odd_tables) as connection:
        for name, (sql, key, clauses) in datasets.items():
            result = connection.sql(
                f"SELECT concat_ws('|', {key}), * FROM ({sql}) {clauses} 1"
            )
            for position, (row_key, *row) in enumerate(result.fetchall()[:50], start=1):
                expected.append(
                    (name, position, row_key, ",".join(result.columns[1:]), row)
                )
    audit = rows_of(audit_snapshot(spark, odd_tables))
    assert_same_rows(
        [(*row[:4], list(json.loads(row[4]).values())) for row in audit], expected
    )
