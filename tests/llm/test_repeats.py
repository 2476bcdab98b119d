"""Test external suffix sorting and repeated substring removal against brute force."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows_of
from tests.llm.prose import apply_random_edits, generate_text
from worklens.llm.induced_sort import build_suffix_array
from worklens.llm.queries import read, repeated_passages
from worklens.llm.repeats import RepeatRules, find_repeated_spans, remove_repeats
from worklens.llm.spill import SpillablePriorityQueue, Workspace

REPEATED_SEQUENCES = st.tuples(
    st.lists(st.integers(1, 4), max_size=12), st.integers(1, 8)
)


def remove_repeats_brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if substring_counts[text[pos : pos + length]] > 1:
                repeat_mask[pos : pos + length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        retained = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        result.append((doc_id, len(text), boundaries[::2], boundaries[1::2], retained))
    return result


def assert_matches_brute_force(docs_df, rows: list[tuple], rules: RepeatRules) -> None:
    spans_df = find_repeated_spans(docs_df, rules).select(
        "doc_id", "n_bytes", "spans.start", "spans.end", "kept"
    )
    assert_same_rows(spans_df, remove_repeats_brute_force(rows, rules.length))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(REPEATED_SEQUENCES, max_size=5),
    st.sampled_from([1, 4, 999]),
    st.sampled_from([2, 7, 999]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(runs, max_lcp, batch_size):
    text = [symbol for pattern, repeats in runs for symbol in pattern * repeats] + [0]
    suffixes, lcp = build_suffix_array(
        np.array(text, np.uint16), 5, max_lcp, Workspace(None, batch_size)
    )
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    adjacent_pairs = zip(expected, expected[1:])
    prefix_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
    ]
    assert suffixes.tolist() == expected
    assert lcp.tolist() == [0, *(min(length, max_lcp) for length in prefix_lengths)]


def test_suffix_sort_peak_memory_is_under_half_of_output_size(tmp_path):
    half = np.random.default_rng(1).integers(1, 5, 500_000, np.uint16)
    text = np.concatenate([half, half, np.zeros(1, np.uint16)])
    tracemalloc.start()
    suffixes, lcp = build_suffix_array(
        text, 5, 400, Workspace(str(tmp_path), batch=2048)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < (suffixes.nbytes + lcp.nbytes) / 2
    assert np.array_equal(np.sort(suffixes), np.arange(len(text)))
    assert (lcp == 400).sum() == len(half) - 399
    assert not list(tmp_path.iterdir())


def test_spilled_queue_preserves_priority_and_insertion_order(tmp_path):
    priorities = np.random.default_rng(2).integers(0, 9, 500)
    popped = []
    with Workspace(str(tmp_path)).new_file() as spill_file:
        queue = SpillablePriorityQueue(spill_file, np.dtype(np.int64), batch=8)
        for chunk in np.array_split(np.arange(500), 40):
            queue.push(priorities[chunk], chunk)
        while (priority := queue.lowest()) is not None:
            popped += queue.pop(priority).tolist()
    assert queue.spilled_bytes > 3000
    assert popped == np.argsort(priorities, kind="stable").tolist()


def test_finds_repeats_across_shards(documents, either_route):
    texts = [
        apply_random_edits(generate_text(300, n % 7), n % 9, n).replace("a", "ä")
        for n in range(40)
    ]
    passage = generate_text(100, "passage")
    texts += [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"({passage[200:599]})",
        passage[200:],
    ]
    texts += [passage[::-1][:250], passage[::-1][250:500], passage[::-1][:500]]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        documents(rows), rows, RepeatRules(shard_bytes=9000, batch=512)
    )


@pytest.mark.parametrize("length, crowd", [(12, 9999), (40, 3)])
def test_handles_periodic_texts_and_hot_anchors(documents, length, crowd):
    rng = random.Random(length)
    heading = generate_text(6, "heading")
    texts = [
        "".join(rng.choices(["a", "b", "ab" * 9], k=rng.randrange(40)))
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(4, n % 50)}{heading[n % 5 :]}{generate_text(4, -n)}"
        for n in range(60)
    ]
    texts += [
        "x" * length,
        "y" * (length + 1),
        ("pqr" * length)[: length + 3],
        "z" * 5000,
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(rows), rows, RepeatRules(length, crowd=crowd))


def test_handles_edge_case_rows(documents):
    passage = generate_text(70, "passage")
    duplicate_text = generate_text(70, "twice")
    rows = [
        (1, None),
        (2, ""),
        (None, passage),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, "short"),
        (4, "short"),
    ]
    rows += [(5, f"{generate_text(37_420, 5)} {passage} {generate_text(5000, 6)}")]
    assert_matches_brute_force(documents(rows), rows, RepeatRules())
    assert find_repeated_spans(documents([])).count() == 0


def test_removal_preserves_valid_utf8_other_columns_and_short_repeats(documents):
    passage = generate_text(12, "passage")
    line = generate_text(6, "line")
    rows = [
        (1, f"xä{passage}ä."),
        (2, f"yĤ{passage}ö!"),
        (3, f"{passage}\n"),
        (4, None),
    ]
    rows += [(5, f"a {line}"), (6, f"b {line}")]
    docs_df = documents(rows).selectExpr("*", "-1L AS n_chars")
    deduplicated_df = remove_repeats(docs_df, RepeatRules(length=30, min_words=10))
    assert deduplicated_df.dtypes == docs_df.dtypes
    unchanged_rows = [(*row, -1, "spans") for row in rows[3:]]
    expected = [(1, "x.", 2, "spans"), (2, "y!", 2, "spans"), *unchanged_rows]
    assert_same_rows(deduplicated_df["doc_id", "text", "n_chars", "spans"], expected)


def test_query_matches_brute_force(spark, tiny_tables):
    rows = rows_of(read(spark, tiny_tables, "documents").select("doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(starts),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, starts, _, retained in remove_repeats_brute_force(rows, 400)
    ]
    assert_same_rows(repeated_passages(spark, tiny_tables), expected)
