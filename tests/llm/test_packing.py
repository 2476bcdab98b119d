"""Test bin completion against exhaustive search and check that packed sequences round-trip."""

import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows_of
from tests.llm.prose import generate_text
from worklens.llm.bin_completion import (
    best_fit,
    bin_count_lower_bound,
    is_dominated,
    plan_bins,
)
from worklens.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_sequences,
)
from worklens.llm.queries import packed_sequences, read


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_bins_and_last_load(remaining: tuple[int, ...]) -> tuple[int, int]:
        candidates = []
        for i, length in enumerate(remaining):
            num_bins, load = min_bins_and_last_load(remaining[:i] + remaining[i + 1 :])
            fits = load + length <= capacity
            candidates.append(
                (num_bins, load + length) if fits else (num_bins + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return min_bins_and_last_load(tuple(sorted(lengths)))[0]


def best_fit_bin_count(lengths: list[int], capacity: int) -> int:
    loads = []
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + length)
    return len(loads)


def build_expected_pieces(
    token_ids: list[int], capacity: int
) -> list[tuple[int, int, int, bytes]]:
    end_offsets = list(range(len(token_ids), 0, -capacity))[::-1]
    return [
        (piece, start, end - start, np.array(token_ids[start:end], "<u4").tobytes())
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets))
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 50), max_size=11)
    | st.lists(st.integers(9, 24), max_size=11)
)
def test_small_cases_are_solved_optimally(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=51)
    plan = plan_bins(counts)
    assert Counter(
        length for pattern in plan.elements() for length in pattern
    ) == Counter(lengths)
    assert all(sum(pattern) <= 50 for pattern in plan)
    assert (
        bin_count_lower_bound(counts) <= plan.total() == optimal_bin_count(lengths, 50)
    )
    assert best_fit(counts).total() == best_fit_bin_count(lengths, 50)


def test_plan_beats_best_fit_worst_case_at_scale_and_falls_back_with_zero_steps():
    counts = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6 * 10**9
    assert plan_bins(counts, steps=0).total() == best_fit(counts).total() == 11 * 10**9
    assert plan_bins(counts).total() == 9 * 10**9


@pytest.mark.parametrize(
    "waste, outside, dominated",
    [
        (0, 30, True),
        (0, 20, False),
        (2, 22, True),
        (2, 23, False),
        (2, 2, True),
        (2, 3, False),
    ],
)
def test_pattern_is_dominated_if_excluded_item_can_be_swapped_in(
    waste, outside, dominated
):
    assert is_dominated((20, 10), waste, 1 << outside) == dominated


def test_edge_case_documents_round_trip_through_packing(
    documents, vocabulary, library_ids
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(3000, 4)),
    ]
    rows += [(10 + size, " the" * size) for size in range(1, 70)]
    expected = [
        (doc_id, *fields)
        for doc_id, text in rows
        for fields in build_expected_pieces([*library_ids(text), 2], 32)
    ]
    assigned_df = assign_sequences(
        tokenize_into_pieces(documents(rows), vocabulary, 32, end_id=2), 32
    )
    assert_same_rows(assigned_df.drop("sequence_id", "offset"), expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(assigned_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 32
    for piece in assigned_df.collect():
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
    assert (
        assign_sequences(
            tokenize_into_pieces(documents([]), vocabulary, 32, end_id=2), 32
        ).count()
        == 0
    )


def test_rejects_oversized_and_null_length_pieces(table):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_sequences(
            table("doc_id long, piece int, length long", [(1, 0, 33), (2, 0, None)]), 32
        )


def test_query_packs_all_documents_at_least_as_well_as_best_fit(
    spark, tiny_tables, library_ids
):
    expected = [
        (doc_id, *piece_fields, zlib.crc32(token_bytes))
        for doc_id, text in rows_of(
            read(spark, tiny_tables, "documents").select("doc_id", "text")
        )
        for *piece_fields, token_bytes in build_expected_pieces(
            [*library_ids(text), 2], 1024
        )
    ]
    assigned_df = packed_sequences(spark, tiny_tables)
    assert_same_rows(assigned_df.drop("sequence_id", "offset"), expected)
    pieces_pdf = assigned_df.orderBy("offset").toPandas()
    end_offsets = pieces_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces_pdf.offset + pieces_pdf.length
    ).all() and end_offsets.max() == 1024
    assert pieces_pdf.sequence_id.nunique() <= best_fit_bin_count(
        list(pieces_pdf.length), 1024
    )
