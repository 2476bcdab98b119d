"""Test the whole-token fast path against the tokenizers library."""

import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tests.compare import assert_same_rows, get_physical_plan, rows_of
from tests.llm.prose import generate_text
from worklens.llm import tokens
from worklens.llm.queries import read, token_counts
from worklens.llm.tokens import Encoder, count_tokens, load_tokenizer_vocabulary

TEXT_FRAGMENTS = [
    *" \n\t\r'stmdS1!é٣½😀\x00\x1c\x85\xa0́ 　",
    *("  ", "re", "ve", "ll", " the", "<|endoftext|>", "<|endof", "text|>"),
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary.definition, vocabulary.whole)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    column = pa.array(texts, pa.string())
    ids = [
        text_ids.tolist()
        for _, block in encoder.encode(column)
        for text_ids in block.each()
    ]
    assert encoder.count(column).tolist() == list(map(len, ids))
    return ids


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, max_size=5))
def test_ids_and_counts_match_library(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_special_tokens_do_not_span_texts(encoder, library_ids):
    texts = ["a<|endof", "text|>b", "it'", "s"]
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_tokenization_matches_library_across_unicode_range(encoder, library_ids):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 61) if not 0xD800 <= cp < 0xE000
    ]
    texts = [f"a{chr(cp)}'s 1{chr(cp)} {chr(cp)}!" for cp in code_points]
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_small_block_and_memory_limits_do_not_change_ids(
    encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_BLOCK_BYTES", 16)
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 5000)
    texts = [
        generate_text(200, 1).replace("a", "  é's <|endoftext|> \n"),
        "",
        "x" * 500,
    ]
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_fast_path_excludes_tokens_unreachable_by_bpe_merges(tmp_path):
    token_to_id = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(BPE(token_to_id, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocab = load_tokenizer_vocabulary(str(tmp_path / "tiny.json"))
    assert set(vocab.whole) == {b"a", b"b", b"c", b"ab", b"bc"}
    assert encode_texts(Encoder(vocab.definition, vocab.whole), ["abc", "bc"]) == [
        [3, 2],
        [4],
    ]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="not byte-level"):
        load_tokenizer_vocabulary(str(tokenizer_dir / "word_bpe_49k.json"))


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    documents, vocabulary, library_ids
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(30_000, 4)),
    ]
    counts = count_tokens(documents(rows), vocabulary)
    expected = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in rows
    ]
    assert_same_rows(counts, expected)
    assert "Exchange" not in get_physical_plan(counts)
    assert count_tokens(documents([]), vocabulary).count() == 0


def test_token_counts_query_covers_every_document(spark, tiny_tables, library_ids):
    docs = rows_of(read(spark, tiny_tables, "documents").select("doc_id", "text"))
    counts = [(i, len(text.encode()), len(library_ids(text))) for i, text in docs]
    assert_same_rows(
        token_counts(spark, tiny_tables), [(*row, row[2] > 512) for row in counts]
    )
