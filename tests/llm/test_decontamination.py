"""Test decontamination with injected benchmark items and brute-force all-pairs alignment."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, rows_of
from tests.llm.conftest import with_conflicting_columns
from tests.llm.prose import apply_random_edits, generate_text
from worklens.llm.alignment import MATCH, smith_waterman
from worklens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    mark_contaminated,
)
from worklens.llm.queries import benchmark_contamination, read
from worklens.llm.words import HashingTokenizer

BENCHMARK_ITEMS = {
    item_id: generate_text(size, ("item", item_id))
    for item_id, size in enumerate((15, 30, 60, 200))
}


@pytest.fixture(scope="module")
def items(table):
    return lambda rows: with_conflicting_columns(
        table("item_id long, text string", list(rows))
    )


def find_contamination_brute_force(
    texts: list[str], items: dict[int, str]
) -> list[tuple]:
    tokenizer, expected = HashingTokenizer(), []
    for doc_id, doc_tokens in enumerate(tokenizer(pa.array(texts)).each()):
        for item_id, item_tokens in zip(
            items, tokenizer(pa.array(items.values())).each()
        ):
            score, start, end = smith_waterman(item_tokens, doc_tokens)
            if score >= MATCH * min(len(item_tokens) / 2, 20):
                expected.append(
                    (doc_id, item_id, score / MATCH / len(item_tokens), start, end)
                )
    return expected


def test_edited_copy_scores_match_brute_force(documents, items, either_route):
    texts = [
        f"{generate_text(37 * n, n)} {apply_random_edits(BENCHMARK_ITEMS[n % 4], n // 2, n)} {generate_text(50, -n)}"
        for n in range(40)
    ]
    expected = find_contamination_brute_force(texts, BENCHMARK_ITEMS)
    assert 25 < len(expected) < 40
    assert_same_rows(
        find_contamination(documents(enumerate(texts)), items(BENCHMARK_ITEMS.items())),
        expected,
    )


def test_detects_item_present_in_most_documents(documents, items):
    docs_df = documents(
        (n, f"{generate_text(5, n)} {BENCHMARK_ITEMS[1] if n % 5 else ''}")
        for n in range(400)
    )
    clean_df = drop_contaminated(docs_df, items(BENCHMARK_ITEMS.items()))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 400, 5))


@pytest.mark.parametrize("sharing", [17, 30])
def test_shared_passage_matches_every_item_containing_it(documents, items, sharing):
    passage = generate_text(25, "template")
    questions = {
        n: f"{passage} {generate_text(40, ('question', n))}" for n in range(sharing)
    }
    texts = [f"{passage} {generate_text(40, 1)}", questions[7]]
    texts += [" ".join(passage.split()[:num_words]) for num_words in (20, 19)]
    expected = find_contamination_brute_force(texts, questions)
    assert len(expected) == 3 * sharing and (1, 7, 1.0, 0, 65) in expected
    assert_same_rows(
        find_contamination(documents(enumerate(texts)), items(questions.items())),
        expected,
    )


def test_handles_edge_case_documents_and_items(documents, items):
    reformatted = BENCHMARK_ITEMS[0].upper().replace(" ", ",\n")
    short_phrase = " ".join(BENCHMARK_ITEMS[2].split()[:6])
    doc_rows = [
        (1, None),
        (2, ""),
        (None, reformatted),
        (3, short_phrase),
        (4, "two words"),
    ]
    doc_rows += [(5, f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[0]}")] * 2 + [
        (6, f"{'filler ' * 300_000}{BENCHMARK_ITEMS[2]}")
    ]
    item_rows = [
        (None, BENCHMARK_ITEMS[2]),
        (0, BENCHMARK_ITEMS[0]),
        (9, BENCHMARK_ITEMS[0]),
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
    ]
    item_rows += [(7, None), (8, ""), (10, "two words")]
    no_match = (False, 0, None, None, None, None)
    assert_same_rows(
        mark_contaminated(documents(doc_rows), items(item_rows)),
        [(doc_id, *no_match) for doc_id in (1, 2, 3, 4)]
        + [(None, True, 1, 0, 1.0, 0, 15), (6, True, 1, None, 1.0, 300_000, 300_060)]
        + [(5, True, 2, 0, 1.0, 30, 45)] * 2,
    )


def test_handles_empty_tables(documents, items):
    assert mark_contaminated(documents([]), items(BENCHMARK_ITEMS.items())).count() == 0
    assert (
        drop_contaminated(documents([(1, BENCHMARK_ITEMS[0])]), items([])).count() == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, tiny_tables):
    doc_rows = rows_of(read(spark, tiny_tables, "documents").select("doc_id", "text"))
    item_texts = [text for _, text in rows_of(read(spark, tiny_tables, "benchmark"))]
    expected = [
        (doc_id, any(item in text for item in item_texts)) for doc_id, text in doc_rows
    ]
    assert any(contaminated for _, contaminated in expected)
    flagged_df = benchmark_contamination(spark, tiny_tables)
    assert_same_rows(flagged_df["doc_id", "contaminated"], expected)
