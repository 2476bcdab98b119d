"""Tests on small synthetic datasets with hand-calculated expected results."""

from dataclasses import replace
from datetime import date

import pytest

from tests.compare import assert_same_rows
from worklens.operators import calibration, intensity, quality, sweeps, uncertainty
from worklens.operators.classification import flag_by_threshold, flag_by_vocabulary
from worklens.operators.extraction import PhraseExtractor
from worklens.operators.reshaping import pivot_by_year
from worklens.operators.valuation import compute_markup_scenarios
from worklens.operators.variants import measure_grouping_effect
from worklens.operators.word_model import WordModel
from worklens.plans.comparison import compare_all_methods
from worklens.settings import ThresholdRules, VocabularyRules
from worklens.sources.adverts import filter_by_years
from worklens.sources.schema import CHUNK_SCHEMA, PACKED_SCHEMA

MAY = date(2024, 5, 1)
STATISTICIAN, CARER = "2433", "6135"
ADVERTS_SCHEMA = "job_id string, soc_2020 string, date date, full_text string"
ACCOUNTS_SCHEMA = "sic_code string, gva_basic_prices double, comp_emp double"

# A term is learned if it is twice as common among anchors, and one term makes an advert intensive.
LENIENT_RULES = VocabularyRules(min_adverts=1, min_relative_frequency=2, min_terms=1)


@pytest.fixture(scope="module")
def extractor(table):
    """Score "data", "sql"/"etl" and "care" as 1, 0.6, 0 against "data"; 0, 0.8, 1 against "care"."""
    vectors = [
        ("data", [1.0, 0.0]),
        ("sql", [3.0, 4.0]),
        ("etl", [3.0, 4.0]),
        ("care", [0.0, 1.0]),
    ]
    return PhraseExtractor(
        (), WordModel(table("word string, vector array<float>", vectors))
    )


@pytest.fixture(scope="module")
def packed(table):
    """Return a builder of packed rows from (id, code, year, terms); every term scores 0.45."""

    def build(*rows):
        packed_rows = [
            (*row, 1, terms.split(), [0.45] * len(terms.split()))
            for *row, terms in rows
        ]
        return table(PACKED_SCHEMA, packed_rows)

    return build


def test_rolling_12_month_window_counts_empty_months(table):
    rows = [(2023, 1, 3), (2023, 1, 1), (2023, 12, 1), (2024, 1, 3), (2025, 1, 1)]
    adverts = table("year int, month int, n_chunks_data int", rows).selectExpr(
        "*", "'1' soc_2020"
    )
    assert_same_rows(
        intensity.compute_monthly_series(
            flag_by_threshold(adverts, ThresholdRules())
        ).drop("soc4"),
        [
            (2023, 1, 2, 1, 50.0, 50.0),
            (2023, 12, 1, 0, 0.0, 100 / 3),
            (2024, 1, 1, 1, 100.0, 50.0),
            (2025, 1, 1, 0, 0.0, 0.0),
        ],
    )


def test_area_intensity_is_relative_to_national_share(table, extractor):
    rows = [("a", "N", "data, sql, sql"), ("b", "N", "data, data"), (None, "S", None)]
    rows += [("c", "S", "")]
    adverts = table("region_lad_value string, region string, full_text string", rows)
    areas = intensity.compute_intensity_by_area(
        adverts.selectExpr("*", "2024 AS year"), extractor, ThresholdRules()
    )
    assert_same_rows(
        areas.drop("year"),
        [("all", None, 4, 1, 25.0, 1.0), ("district", "a", 1, 1, 100.0, 4.0)]
        + [("region", "N", 2, 1, 50.0, 2.0), ("region", "S", 2, 0, 0.0, 0.0)]
        + [("district", district, 1, 0, 0.0, 0.0) for district in ("b", "c", None)],
    )


def test_advert_can_be_intensive_in_multiple_concepts(table, extractor):
    texts = ["sql, sql, etl", "data, data, sql", "care, care", None]
    adverts = table("year int, full_text string", [(2024, text) for text in texts])
    assert_same_rows(
        intensity.compute_intensity_by_concept(
            adverts, extractor, ["data", "care", "unknown"], ThresholdRules()
        ),
        [
            ("data", 2024, 4, 2, 50.0),
            ("care", 2024, 4, 1, 25.0),
            ("unknown", 2024, 4, 0, 0.0),
        ],
    )


def test_denominators_diverge_as_threshold_increases(table):
    scores = [("1", 0.5), ("1", 0.5), ("2", 0.35), ("3", 0.1), (None, float("nan"))]
    chunks = table(
        CHUNK_SCHEMA, [(job_id, None, MAY, "x", score) for job_id, score in scores]
    )
    assert_same_rows(
        sweeps.sweep_thresholds(chunks, (0.35, 0.5, 0.9), (2,)).drop(
            "year", "min_chunks"
        ),
        [("0.35", 4, 2, 1, 25.0, 50.0), ("0.50", 4, 1, 1, 25.0, 100.0)]
        + [("0.90", 4, 0, 0, 0.0, 0.0)],
    )


def test_sweep_retains_row_for_empty_vocabulary(packed):
    rows = [("1", STATISTICIAN, 2024, "sql team"), ("2", CARER, 2024, "sql team")]
    rows += [
        ("3", CARER, 2024, "team"),
        ("4", CARER, 2024, "team"),
        ("5", CARER, 2024, ""),
    ]
    anchors = {"strict": LENIENT_RULES.anchors}
    result = sweeps.sweep_vocabularies(
        packed(*rows), anchors, (0.35, 0.5), (2, 3), LENIENT_RULES
    )
    empty_vocabulary_rows = [
        (*case, 0, 5, 0, 0.0) for case in (("0.35", 3), ("0.50", 2), ("0.50", 3))
    ]
    assert_same_rows(
        result.drop("anchors"), [("0.35", 2, 1, 5, 2, 40.0), *empty_vocabulary_rows]
    )


def test_adding_a_year_reclassifies_earlier_adverts(packed):
    # "sql" falls from (1/1)/(2/4) = 2 to (1/3)/(4/9) = 0.75, and "etl" rises to (2/3)/(3/9) = 2.
    rows = [("1", STATISTICIAN, 2024, "sql"), ("2", CARER, 2024, "sql")]
    rows += [("3", CARER, 2024, "etl"), ("4", CARER, 2024, "tea")]
    rows += [("5", STATISTICIAN, 2025, "etl"), ("6", STATISTICIAN, 2025, "etl")]
    rows += [
        ("7", CARER, 2025, "sql"),
        ("8", CARER, 2025, "sql"),
        ("9", CARER, 2025, "tea"),
    ]
    revisions = sweeps.compute_revisions_after(packed(*rows), 2024, LENIENT_RULES)
    assert_same_rows(revisions, [(2024, 4, 2, 1, 1, 2), (2025, 5, 2, 2, 2, 2)])


def test_term_diffusion_counts_non_anchor_usage(packed, table):
    rows = [("1", STATISTICIAN, 2024, "sql sql"), ("2", CARER, 2024, "")]
    rows += [
        ("1", STATISTICIAN, 2025, "sql"),
        ("3", CARER, 2025, "sql"),
        ("3", CARER, 2025, "sql"),
    ]
    rows += [
        (None, CARER, 2025, "sql"),
        ("4", CARER, 2025, "tea"),
        ("5", "n/a", 2025, "sql"),
    ]
    diffusion = intensity.compute_term_diffusion(
        packed(*rows), table("noun_chunk string", [("sql",)]), LENIENT_RULES
    )
    assert_same_rows(
        diffusion, [("sql", 2024, 1, 0, 1, 500.0), ("sql", 2025, 3, 2, 2, 750.0)]
    )


def test_id_counts_as_resent_only_after_first_delivery(table):
    june, july = "run-2024-06", "run-2024-07"
    rows = [("1", CARER, MAY, "x", june), ("1", "243", MAY, "", june)]
    rows += [(None, CARER, None, " ", june), (None, CARER, MAY, "x", july)]
    rows += [("1", CARER, MAY, "x", july)] * 2
    rows += [("2", CARER, date(2019, 1, 1), None, july), ("2", CARER, MAY, "x", None)]
    assert_same_rows(
        quality.profile_delivery_quality(
            table(f"{ADVERTS_SCHEMA}, run_id string", rows)
        ),
        [
            (june, 3, 1, 1, 1, 1, 0, 1, 0),
            (july, 4, 1, 1, 0, 1, 3, 1, 1),
            (None, 1, *[0] * 7),
        ],
    )


def test_overall_count_deduplicates_ids_across_years(table, extractor):
    rows = [("1", CARER, MAY, "data, sql, care"), ("1", CARER, MAY, "etl")]
    rows += [("2", CARER, MAY, "care")]
    rows += [
        ("1", CARER, date(2025, 1, 1), "data"),
        ("3", CARER, date(2025, 1, 1), "unknown"),
    ]
    assert_same_rows(
        quality.compute_text_stage_counts(
            filter_by_years(table(ADVERTS_SCHEMA, rows)), extractor, 0.45
        ),
        [(2024, 3, 5, 2, 1, 3.0), (2025, 2, 1, 1, 1, 1.0), (None, 5, 6, 2, 2, 2.0)],
    )


def test_markup_scenario_totals_skip_null_compensation(table):
    rows = [("J", 1000.0, 500.0, 2024, 20.0), ("K", 3000.0, None, 2024, 50.0)]
    sectors = table(f"{ACCOUNTS_SCHEMA}, year int, total_data_share double", rows)
    amounts = {"low": 150.0, "central": 362.0, "sector": 297.0}.items()
    assert_same_rows(
        compute_markup_scenarios(sectors).drop("year"),
        [("J", name, amount, 1000.0, amount / 10) for name, amount in amounts]
        + [("K", name, None, 3000.0, None) for name, _ in amounts]
        + [("ALL", name, amount, 4000.0, amount / 40) for name, amount in amounts],
    )


def test_pivot_returns_null_for_missing_year_and_preserves_zero(table):
    sectors = table(
        "year int, sic_code string, share double", [(2020, "J", 0.0), (2019, "J", 5.0)]
    )
    assert_same_rows(
        pivot_by_year(sectors, ["share"], [2020, 2021]), [("share", "J", 0.0, None)]
    )


def test_comparison_applies_method_specific_valuation_rules(table, extractor):
    # 3133 is a strict anchor and 2136 a broad one. Of the 20 adverts, only these two have three
    # data-like chunks. The census maps every occupation to J; the heuristic maps 2136 to M-N.
    rows = [("a", "3133", MAY, "data, sql, etl"), ("b", "2136", MAY, "data, sql, etl")]
    rows += [(str(n), CARER, MAY, "sql care sql") for n in range(18)]
    census_rows = [(soc4, "62", 10) for soc4 in ("3133", "2136", CARER)]
    comparison = compare_all_methods(
        filter_by_years(table(ADVERTS_SCHEMA, rows)),
        extractor,
        extractor.model,
        table("soc4 string, sic2 string, workers long", census_rows),
        table(ACCOUNTS_SCHEMA, [("J", 2000.0, 1000.0), ("M-N", 500.0, 100.0)]),
        min_adverts=2,
    )
    # One advert in 20 is valued at 2.97 * 1000 / 20. Strict weights keep a row for the empty M-N.
    assert_same_rows(
        comparison.drop("year"),
        [(method, 148.5, 2000.0, 7.425) for method in ("strict", "broad", "threshold")]
        + [("census", 148.5, 2500.0, 5.94)]
        + [("polished", 297.0, 2000.0, 14.85), ("capitalised", 50.0, 2500.0, 2.0)],
    )


def test_equivalent_thresholds_have_same_pass_rate(table):
    reference_scores = table("sim_data double", [(0.1,), (0.2,), (0.35,), (0.6,)])
    new_scores = table("sim_data double", [(0.5,), (0.625,), (0.75,), (0.875,)])
    thresholds = calibration.find_equivalent_thresholds(
        reference_scores, new_scores, (0.35, 0.5)
    )
    assert_same_rows(
        thresholds, [("0.35", 50.0, 0.75, 50.0), ("0.50", 25.0, 0.875, 25.0)]
    )


def test_kappa_corrects_for_chance_agreement(packed, table):
    # Observed agreement is 7/10 and chance agreement is 5/10: kappa = (0.7 - 0.5) / (1 - 0.5).
    texts = ["sql x x"] * 4 + ["sql"] + ["x x x"] * 2 + [""] * 3
    rows = [(str(n), CARER, 2024, text) for n, text in enumerate(texts)]
    rows = packed(*rows, ("0", CARER, 2025, ""))
    vocabulary_flags = flag_by_vocabulary(
        rows, table("noun_chunk string", [("sql",)]), LENIENT_RULES
    )
    agreement = uncertainty.compute_classifier_agreement(
        rows, vocabulary_flags, ThresholdRules()
    )
    assert_same_rows(agreement, [(2024, 4, 1, 2, 3, 0.4), (2025, 0, 0, 0, 1, None)])


def test_single_occupation_sampling_error_is_binomial_regardless_of_weight(table):
    counts_schema = (
        "year int, soc4 string, total_jobs long, any_data_intensive_jobs long"
    )
    errors = uncertainty.estimate_sampling_errors(
        table(counts_schema, [(2024, CARER, 100, 20)]),
        table("soc4 string, sic_code string, weight double", [(CARER, "J", 0.5)]),
        table(ACCOUNTS_SCHEMA, [("J", 2000.0, 1000.0)]),
    )
    assert_same_rows(errors, [(2024, "J", 20.0, 4.0, 594.0, 118.8)])


def test_grouped_variants_count_as_one_term(packed, table):
    groups = table(
        "noun_chunk string, head_term string", [("a", "a"), ("aa", "a"), ("b", "b")]
    )
    rows = packed(
        ("1", CARER, 2024, "a aa"),
        ("2", CARER, 2024, "aa b"),
        ("3", CARER, 2024, "b b"),
    )
    effect = measure_grouping_effect(rows, groups, replace(LENIENT_RULES, min_terms=2))
    assert_same_rows(effect, [(2024, 3, 2, 1)])
