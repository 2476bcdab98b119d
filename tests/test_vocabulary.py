"""Tests for vocabulary learning and classification against hand-computed or brute-force results."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.compare import assert_same_rows, rows_of, run_duckdb_query
from worklens.operators.anchors import grow_anchors
from worklens.operators.classification import flag_by_threshold, flag_by_vocabulary
from worklens.operators.features import chunk_counts, chunk_features
from worklens.operators.quality import compute_coverage, with_row_counts
from worklens.operators.sketches import estimate_term_counts, build_yearly_term_sketches
from worklens.operators.vocabulary import (
    compute_advert_totals,
    learn_terms,
    filter_by_gold_similarity,
)
from worklens.operators.word_model import WordModel
from worklens.queries import vocabulary as queries
from worklens.queries.vocabulary_sql import (
    TERM_FREQUENCY,
    build_learned_vocabulary_sql,
    build_terms_per_advert_sql,
)
from worklens.settings import SMALL_INPUT_RULES, STRICT_ANCHORS, ThresholdRules
from worklens.sources.schema import CHUNK_SCHEMA, PACKED_SCHEMA


def make_advert_row(job_id, code, terms, year=2024, score=0.5):
    return (
        None if job_id is None else str(job_id),
        code,
        year,
        1,
        terms,
        [score] * len(terms),
    )


def test_count_and_relative_share_thresholds_are_inclusive(table):
    # Adverts 0 to 4 of 100 are in an anchor group.
    job_ids = {
        "sql": range(1, 6),
        "etl": range(10),
        "python": range(4),
        "reporting": range(50),
    }
    rows = [
        make_advert_row(
            n,
            "2433" if n < 5 else "7111",
            ["work", *(t for t in job_ids if n in job_ids[t])],
        )
        for n in range(100)
    ]
    vocabulary_df = learn_terms(table(PACKED_SCHEMA, rows), SMALL_INPUT_RULES)
    assert_same_rows(vocabulary_df, [("sql", 16.0, 0.5, 5), ("etl", 10.0, 0.5, 10)])


def test_ratio_at_threshold_is_kept_despite_floating_point_error(table):
    assert (5 / 9) / (5 / 90) != 10
    rows = [
        make_advert_row(n, "4152" if n < 9 else "7111", ["etl" if n < 5 else "work"])
        for n in range(90)
    ]
    vocabulary_df = learn_terms(table(PACKED_SCHEMA, rows), SMALL_INPUT_RULES)
    assert_same_rows(vocabulary_df, [("etl", 10.0, 0.5, 5)])


def test_similarity_filter_keeps_terms_close_to_any_gold_term(either_route, table):
    vectors = [
        ("data", [1.0, 0.0]),
        ("cloud", [0.0, 1.0]),
        ("sky", [3.0, 4.0]),
        ("tea", [-1, -1]),
    ]
    model = WordModel(table("word string, vector array<float>", vectors))
    terms_df = table(
        "noun_chunk string", [("the SKY!",), ("tea",), ("unknown",), ("",)]
    )
    assert_same_rows(filter_by_gold_similarity(terms_df, model), [("the SKY!", 0.8)])


def test_flag_by_vocabulary_counts_distinct_terms_across_advert_rows(
    either_route, table
):
    rows = [
        make_advert_row(1, "4152", ["a", "a", "a"]),
        make_advert_row(None, "SOC 4152", ["a", "b"]),
        make_advert_row(None, "SOC 4152", ["c"]),
        make_advert_row(2, "7111", ["a", "b", "c", "other"]),
        make_advert_row(3, "2134", ["a", "b", "c"], score=0.34),
        make_advert_row(4, "2134", []),
        make_advert_row(5, "n/a", ["a", "b", "c"]),
    ]
    vocabulary_df = table("noun_chunk string", [("a",), ("b",), ("c",)])
    flagged_df = flag_by_vocabulary(
        table(PACKED_SCHEMA, rows), vocabulary_df, SMALL_INPUT_RULES
    )
    assert_same_rows(
        flagged_df.select(
            "job_id", "unique_data_terms", "data_entry", "any_data_intensive"
        ),
        [
            ("1", 1, 0, 0),
            (None, 3, 1, 1),
            ("2", 3, 0, 1),
            ("3", 0, 0, 0),
            ("4", 0, 0, 0),
        ],
    )


def test_threshold_counts_duplicate_chunks_and_drops_adverts_without_matches(table):
    rows = [("1", "41129", None, "a", 0.45)] * 3 + [("2", "4112", None, "a", 0.44)] * 3
    flagged_df = flag_by_threshold(
        chunk_counts(table(CHUNK_SCHEMA, rows), 0.45), ThresholdRules()
    )
    assert_same_rows(
        flagged_df.select("job_id", "soc4", "data_entry"), [("1", "4112", 1)]
    )


def test_keep_silent_retains_adverts_without_matching_chunks(table):
    scores = {"1": [0.5, 0.1, 0.5, 0.8], "2": [0.44, float("nan"), None]}
    rows = [
        (job_id, None, None, "a", score)
        for job_id in scores
        for score in scores[job_id]
    ]
    chunks_df = table(CHUNK_SCHEMA, rows)
    features_df = chunk_features(chunks_df, 0.45, keep_silent=True)
    assert_same_rows(
        features_df.select("job_id", "n_chunks_data", "avg_sim_data", "top_sims"),
        [("1", 3, 0.6, [0.8, 0.5, 0.5]), ("2", 0, None, [])],
    )
    counts_df = chunk_counts(chunks_df, 0.45, keep_silent=True)
    assert_same_rows(counts_df, features_df.select(*counts_df.columns))


def test_coverage_rounds_half_up(table):
    rows = [make_advert_row(0, "4152", ["a"])] + [make_advert_row(1, None, ["a"])] * 799
    packed_df = table(PACKED_SCHEMA, rows)
    counted = with_row_counts(packed_df)
    coverage_df = compute_coverage(
        counted, compute_advert_totals(counted.rows, SMALL_INPUT_RULES)
    )
    assert rows_of(coverage_df) == [(800, 799, 1, 1, 0.13)]


def find_anchors_brute_force(rows):
    groups = [set(codes) for codes in STRICT_ANCHORS.values()]
    anchor_steps = dict.fromkeys(set.union(*groups), 0)
    adverts = defaultdict(set)
    for job_id, code, year, _, terms, _ in rows:
        adverts[year, job_id, code].update(terms)

    def count_ids(term=None, codes=None):
        matching_keys = (
            key for key, terms in adverts.items() if (term in terms if term else terms)
        )
        return len(
            {job_id for _, job_id, code in matching_keys if not codes or code in codes}
        )

    def is_specific(term, codes):
        group_count = count_ids(term, codes)
        return group_count and Fraction(
            group_count, count_ids(None, codes)
        ) >= 10 * Fraction(count_ids(term), count_ids())

    frequent_terms = {
        term for term in set.union(*adverts.values()) if count_ids(term) >= 5
    }
    jobs = Counter(code for _, _, code in adverts)
    while True:
        vocabulary = {
            term
            for term in frequent_terms
            if any(is_specific(term, codes) for codes in groups)
        }
        intensive = Counter(
            key[2] for key, terms in adverts.items() if len(terms & vocabulary) >= 3
        )
        new_anchors = {
            code for code, n in jobs.items() if 10 <= n <= 2 * intensive[code]
        } - anchor_steps.keys()
        if not new_anchors:
            return [
                (code, step, jobs[code], intensive[code])
                for code, step in anchor_steps.items()
            ]
        anchor_steps |= dict.fromkeys(new_anchors, max(anchor_steps.values()) + 1)
        groups += [{code} for code in new_anchors]


def test_anchors_expand_transitively_until_convergence(either_route, table):
    rng = random.Random(2)
    # Each occupation in the chain shares terms with the next; the last has too few adverts.
    advert_counts = {"4152": 12, "1001": 12, "1002": 10, "1003": 14, "1004": 9}
    rows = [
        make_advert_row(n, "7111", rng.sample(["x", "y", "z"], n % 3))
        for n in range(900)
    ]
    for index, (code, advert_count) in enumerate(advert_counts.items()):
        terms = [
            f"term {step} {letter}" for step in (index, index + 1) for letter in "abcd"
        ]
        ids = [None, *(f"{code}-{n}" for n in range(1, advert_count))]
        rows += [make_advert_row(job_id, code, rng.sample(terms, 7)) for job_id in ids]
    rows += rows[::7]
    expected = find_anchors_brute_force(rows)
    assert max(step for _, step, _, _ in expected) == 3
    assert_same_rows(
        grow_anchors(table(PACKED_SCHEMA, rows), SMALL_INPUT_RULES), expected
    )


def test_anchor_expansion_matches_relearning_vocabulary_each_iteration(
    spark, odd_tables
):
    groups = dict(STRICT_ANCHORS)
    anchor_steps = {code: 0 for codes in groups.values() for code in codes}
    for step in itertools.count(1):
        sql = f"""
        SELECT soc4, count(*), count(*) FILTER (unique_data_terms >= 3)
        FROM ({build_terms_per_advert_sql(build_learned_vocabulary_sql(anchors=groups))}) GROUP BY soc4
        """
        counts = {
            code: (jobs, intensive)
            for code, jobs, intensive in run_duckdb_query(sql, odd_tables)
        }
        new_anchors = {
            code for code, (jobs, n) in counts.items() if 10 <= jobs <= 2 * n
        } - anchor_steps.keys()
        if not new_anchors:
            break
        anchor_steps |= dict.fromkeys(new_anchors, step)
        groups |= {code: [code] for code in new_anchors}
    expected = [(code, step, *counts[code]) for code, step in anchor_steps.items()]
    assert_same_rows(queries.expand_anchors(spark, odd_tables), expected)


def test_anchor_expansion_returns_seed_anchors_for_empty_input(spark, empty_tables):
    expected = [(code, 0, 0, 0) for codes in STRICT_ANCHORS.values() for code in codes]
    assert_same_rows(queries.expand_anchors(spark, empty_tables), expected)


def test_sketches_count_distinct_ids_across_years(table):
    rows = [
        make_advert_row(n, "7111", ["common"], year)
        for year in (2020, 2021)
        for n in range(30_000)
    ]
    rows += [
        make_advert_row(job_id, "7111", ["rare", "rare"])
        for job_id in (None, None, "", "x")
    ]
    sketches_df = build_yearly_term_sketches(table(PACKED_SCHEMA, rows), 0.35)
    assert max(len(sketch) for _, _, sketch in rows_of(sketches_df)) < 9000
    estimates = dict(rows_of(estimate_term_counts(sketches_df)))
    assert estimates == {"common": pytest.approx(30_000, rel=0.05), "rare": 3}


def test_approx_term_frequency_is_within_tolerance_for_every_term(spark, odd_tables):
    exact = {
        term: count for term, count, *_ in run_duckdb_query(TERM_FREQUENCY, odd_tables)
    }
    estimates = dict(rows_of(queries.approx_term_frequency(spark, odd_tables)))
    assert estimates == pytest.approx(exact, rel=0.05)
