"""Test tokenization, n-grams, alignment, row numbering and joins against simple references."""

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows_of
from tests.llm.prose import edit_distance, generate_text
from worklens.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    banded_edit_distances,
    smith_waterman,
)
from worklens.llm.arrays import Lists, sizes_to_offsets
from worklens.llm.frames import join_results_by_key, with_row_numbers
from worklens.llm.words import HashingTokenizer, hash_ngrams
from worklens.operators.joins import BROADCAST_LIMIT_SETTING
from worklens.session import session_defaults

WORD_READER = HashingTokenizer()
SEQUENCES = st.lists(st.integers(1, 3), max_size=14)


def hash_words(texts: list[str]) -> list[list[int]]:
    return [
        hashes.tolist() for hashes in WORD_READER(pa.array(texts, pa.string())).each()
    ]


def as_lists(sequences: list[list[int]]) -> Lists:
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint64
    )
    return Lists(
        values, sizes_to_offsets(np.array([len(sequence) for sequence in sequences]))
    )


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_token in item:
        prev_row, row = row, [0]
        for j, passage_token in enumerate(passage):
            match_score = MATCH if item_token == passage_token else MISMATCH
            row.append(
                max(0, prev_row[j] + match_score, prev_row[j + 1] + GAP, row[-1] + GAP)
            )
        best_score = max(best_score, *row)
    return best_score


@settings(deadline=None)
@given(st.lists(st.text("abAB1é É́ж,\n_😀\x00", max_size=20), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    actual = hash_words(texts)
    assert list(map(len, actual)) == list(map(len, expected))
    pairs = {
        pair for words, hashes in zip(expected, actual) for pair in zip(words, hashes)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_tokenization_is_consistent_across_blocks():
    chunk = generate_text(1000, "part")
    assert (
        hash_words(["a", " ".join([chunk] * 300), "b"])[1]
        == hash_words([chunk])[0] * 300
    )


def test_each_chinese_character_is_a_word():
    assert hash_words(["数据sql库"]) == hash_words(["数 据 sql 库"])


def test_ngrams_do_not_cross_document_boundaries():
    ngrams = hash_ngrams(WORD_READER(pa.array(["a b c d", "", "a b", "b c d"])), 3)
    assert ngrams.sizes.tolist() == [2, 0, 0, 1]
    assert ngrams.values[0] != ngrams.values[1] == ngrams.values[2]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(SEQUENCES, SEQUENCES, st.integers(0, 15)), min_size=1, max_size=8
    )
)
def test_banded_edit_distances_are_exact_within_limit(pairs):
    left, right, limits = zip(*pairs)
    actual = banded_edit_distances(as_lists(left), as_lists(right), np.array(limits))
    exact_distances = [edit_distance(a, b) for a, b in zip(left, right)]
    assert actual.tolist() == [
        dist if dist <= limit else -1 for dist, limit in zip(exact_distances, limits)
    ]


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_skewed_group_has_sequential_row_numbers_across_partitions(spark, either_route):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 10 < 8, 0, id % 7) AS kind")
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = sorted(rows_of(with_row_numbers(skewed_df, "kind", ["id"], "place")))
    assert len(actual) == 3000
    for kind in range(7):
        row_numbers = [
            row_number for _, row_kind, row_number in actual if row_kind == kind
        ]
        assert row_numbers == list(range(len(row_numbers)))


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1000, 2**20])
def test_join_results_by_key_matches_plain_join_at_any_broadcast_limit(
    spark, how, limit
):
    docs_df = spark.range(600).selectExpr(
        "if(id < 200, 0, id) AS key", "string(id) AS text"
    )
    results_df = spark.range(0, 900, 15).selectExpr("id AS key", "array(id) AS spans")
    with session_defaults(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        joined_df = join_results_by_key(docs_df, results_df, how)
    assert_same_rows(joined_df, rows_of(docs_df.join(results_df, "key", how)))
