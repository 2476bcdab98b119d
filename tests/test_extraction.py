"""Test phrase splitting and scoring against a character-by-character reference implementation."""

import os
import random
import sys
import types
import unicodedata
import uuid
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException

from tests.compare import assert_same_rows, get_physical_plan, rows_of
from worklens.operators import extraction
from worklens.operators.chunks import long_chunks, packed_chunks, unpack_chunks
from worklens.operators.extraction import PhraseExtractor, collect_stop_words
from worklens.operators.features import text_features
from worklens.operators.joins import BROADCAST_LIMIT_SETTING
from worklens.operators.language_model import LanguageModelExtractor, make_spacy_loader
from worklens.operators.phrase_batches import split_phrases
from worklens.operators.word_model import WordModel
from worklens.session import session_defaults
from worklens.sources.adverts import filter_by_years

VECTORS = {
    "data": [10.0, 0.0, 0.0],
    "sql": [3.0, 4.0, 0.0],
    "team": [0.0, 0.0, 2.0],
    "paper": [-10.0, 0.0, 0.0],
    "2019": [1.0, 0.0, 1.0],
    "nothing": [0.0, 0.0, 0.0],
    "Data": [0.0, 7.0, 0.0],
    "": [0.0, 5.0, 5.0],
}
STOP_WORDS = ("and", "of", "the", "with")
TEXT_FRAGMENTS = [
    *VECTORS,
    *STOP_WORDS,
    *" " * 12,
    *".;,-_'\n\t\u00a0\u0301²٣İΣ資🙂",
    "SQL",
    "unknown",
]


def extract_phrases_reference(text):
    tokens = [""]
    for character in (text or "").lower():
        category = unicodedata.category(character)
        if category[0] in "LM" or category == "Nd":
            tokens[-1] += character
        else:
            tokens += [""] if character == " " else [None, ""]
    phrases = [[]]
    for token in tokens:
        if token is None or token in STOP_WORDS:
            phrases.append([])
        elif token:
            phrases[-1].append(token)
    return [" ".join(words) for words in phrases if words]


def extract_chunks_reference(text):
    for phrase in extract_phrases_reference(text):
        vector = np.sum(
            [VECTORS.get(word, [0, 0, 0]) for word in phrase.split(" ")], axis=0
        )
        label = "".join(char for char in phrase if not char.isdecimal()).strip(" ")
        if vector.any() and label:
            yield label, float(vector[0] / np.linalg.norm(vector))


@pytest.fixture
def vectors(table):
    return table("word string, vector array<float>", list(VECTORS.items()))


@pytest.fixture
def adverts(table):
    def make_adverts(*texts):
        rows = [
            (str(index), "2433", date(2024, 5, 1), text)
            for index, text in enumerate(texts)
        ]
        return filter_by_years(
            table("job_id string, soc_2020 string, date date, full_text string", rows)
        )

    return make_adverts


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.none()
        | strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_batch_phrase_splitting_matches_reference(texts):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    actual = split_phrases(batch, pa.array(STOP_WORDS)).to_pylist()
    assert actual == [extract_phrases_reference(text) for text in texts]


def test_chunks_match_reference_on_random_texts(either_route, vectors, adverts):
    rng = random.Random(1)
    texts = [
        None,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40)))
            for _ in range(400)
        ),
    ]
    expected = []
    for index, text in enumerate(texts):
        labels, scores = tuple(zip(*extract_chunks_reference(text))) or ((), ())
        expected.append(
            (str(index), len(extract_phrases_reference(text)), labels, scores)
        )
    extractor = PhraseExtractor(STOP_WORDS, WordModel(vectors))
    assert_same_rows(extractor.extract(adverts(*texts), ["job_id"]), expected)


def test_long_texts_are_processed_in_size_limited_slices(
    either_route, vectors, adverts, monkeypatch
):
    def split_with_size_limit(texts, stop_words):
        if texts[:-1].nbytes > 2 * 2**20:
            raise MemoryError(f"{texts.nbytes} bytes of text at once")
        return split_phrases(texts, stop_words)

    monkeypatch.setattr(extraction, "split_phrases", split_with_size_limit)
    # Synthetic adverts padded with dots. The last one exceeds the slice size.
    texts = [f"data{'.' * size}sql" for size in [200_000] * 20 + [3_000_000]]
    adverts_df = adverts(None, *texts).repartition(1)
    actual = PhraseExtractor(STOP_WORDS, WordModel(vectors)).extract(
        adverts_df, ["job_id"]
    )
    expected = [(str(index), 2, ("data", "sql"), (1.0, 0.6)) for index in range(1, 22)]
    assert_same_rows(actual, [("0", 0, (), ()), *expected])


def test_broadcast_and_join_paths_match_for_every_code_point(spark, vectors, adverts):
    characters = [
        chr(cp) for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000
    ]
    adverts_df = adverts(
        *("data" + " sql".join(characters[offset::4000]) for offset in range(4000))
    )

    def extract_rows():
        chunks_df = PhraseExtractor(STOP_WORDS, WordModel(vectors)).extract(
            adverts_df, ["job_id"]
        )
        score_sum = "aggregate(sim_scores, 0D, (total, score) -> total + score)"
        return rows_of(
            chunks_df.selectExpr(
                "job_id", "n_chunks_total", "hash(noun_chunks)", score_sum
            )
        )

    with session_defaults(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        join_rows = extract_rows()
    assert_same_rows(extract_rows(), join_rows)


def test_large_model_with_mostly_unused_words_avoids_shuffle(spark, vectors, adverts):
    unused_vectors = spark.range(5000).selectExpr(
        "concat('w', id)", "array(1F, 2F, float(id))"
    )
    adverts_df = adverts("SQL team and paper, w7", None)
    baseline_model = WordModel(vectors.union(unused_vectors))
    expected = rows_of(
        PhraseExtractor(STOP_WORDS, baseline_model).extract(adverts_df, [])
    )
    with session_defaults(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        model = WordModel(vectors.union(unused_vectors))
        actual = PhraseExtractor(STOP_WORDS, model).extract(adverts_df, [])
    assert not model.fits_in_tasks and "Exchange" not in get_physical_plan(actual)
    assert_same_rows(actual, expected)


def test_stop_words_are_limited_by_byte_size_not_count(spark):
    assert (
        len(collect_stop_words(spark.range(150_000).selectExpr("string(id) AS word")))
        == 150_000
    )


def test_long_text_is_not_truncated(either_route, vectors, adverts):
    text = "team " * 50_000 + ". " + "team, " * 50_000 + "sql"
    actual = PhraseExtractor(STOP_WORDS, WordModel(vectors)).extract(
        adverts(text), [], min_sim=0.5
    )
    assert_same_rows(actual, [(50_002, ["sql"], [0.6])])


def test_invalid_utf8_bytes_delimit_phrases(either_route, vectors, table):
    # The text is corrupted on purpose.
    texts = table("raw binary", [(b"SQL\xff\xfedata",)]).selectExpr(
        "string(raw) AS full_text"
    )
    model = WordModel(vectors)
    actual = PhraseExtractor(STOP_WORDS, model).extract(texts, [])
    assert_same_rows(actual, [(2, ["sql", "data"], [0.6, 1.0])])
    scored = model.with_cosines(texts, "full_text", ["data sql"])
    assert_same_rows(scored.select("cosines"), [([1.0],)])


@pytest.mark.parametrize("target", ["unknown", "nothing"])
def test_missing_or_zero_target_vector_yields_no_scores(
    either_route, vectors, adverts, target
):
    extractor = PhraseExtractor(STOP_WORDS, WordModel(vectors), target)
    assert_same_rows(extractor.extract(adverts("sql and data"), []), [(2, [], [])])


def test_handles_empty_model_and_stop_words(vectors, adverts):
    extractor = PhraseExtractor((), WordModel(vectors.limit(0)))
    assert_same_rows(extractor.extract(adverts("sql and data"), []), [(1, [], [])])


def test_rejects_mismatched_vector_dimensions(table):
    with pytest.raises(ValueError, match="from 1 to 2"):
        WordModel(
            table("word string, vector array<float>", [("a", [1.0]), ("b", [1.0, 2.0])])
        )


def test_packed_format_unpacks_to_long_format(vectors, adverts):
    extractor = PhraseExtractor(STOP_WORDS, WordModel(vectors))
    adverts_df = adverts("sql, sql and data team", None)
    adverts_df = adverts_df.union(adverts_df)
    columns = ["job_id", "noun_chunk", "sim_data"]
    packed = packed_chunks(adverts_df, extractor)
    assert packed.count() == 4
    assert_same_rows(
        unpack_chunks(packed).select(columns),
        long_chunks(adverts_df, extractor).select(columns),
    )


def test_features_average_all_chunks_and_list_top_k_in_text_order(vectors, adverts):
    adverts_df = adverts(
        "sql, data unknown, paper, data, 2019, data data, unknown", "team"
    )
    features = text_features(
        adverts_df, PhraseExtractor(STOP_WORDS, WordModel(vectors)), top=2
    )
    assert_same_rows(
        features.drop(*adverts_df.columns),
        [(7, 4, 0.9, ["data unknown", "data"], [1.0, 1.0]), (1, 0, None, [], [])],
    )


def test_custom_model_chunks_are_normalized_and_filtered(adverts):
    def load_model():
        def parse(texts):
            for text in texts:
                yield [
                    (chunk, None if "?" in chunk else len(chunk) / 100)
                    for chunk in text.split("|")
                ]

        return parse

    adverts_df = adverts("The 3 Reports\n|no vector?|42|SQL", None)
    assert_same_rows(
        LanguageModelExtractor(load_model, "bars").extract(adverts_df, ["job_id"]),
        [("0", 4, ["the  reports", "sql"], [0.14, 0.03]), ("1", 1, [], [])],
    )


def test_job_fails_when_model_skips_a_text(adverts):
    with pytest.raises(PythonException, match="parsed 0 of 1 texts"):
        LanguageModelExtractor(lambda: lambda texts: [], "lazy").extract(
            adverts("sql"), []
        ).count()


def test_model_is_loaded_once_per_worker(spark):
    def load_model():
        # Emit a unique load ID as the chunk and the worker PID as its score.
        marker = uuid.uuid4().hex, float(os.getpid())
        return lambda texts: [[marker] for _ in texts]

    extractor = LanguageModelExtractor(load_model, "stamps", compact=True)
    num_tasks = 100
    texts = spark.range(0, num_tasks, numPartitions=num_tasks).selectExpr(
        "'x' AS full_text"
    )
    rows = [row for _ in range(2) for row in rows_of(extractor.extract(texts, []))]
    load_ids, worker_pids = ({row[column][0] for row in rows} for column in (1, 2))
    assert len(load_ids) == len(worker_pids) < num_tasks


def test_spacy_loader_parses_full_texts_into_scored_spans(monkeypatch):
    class FakeSpan(str):
        text = property(str)
        has_vector = property(lambda self: self in VECTORS)

        def similarity(self, other):
            return float(self == other)

    class FakePipeline:
        """Fake spaCy pipeline, so the tests can run without spaCy installed."""

        max_length = 5
        __call__ = staticmethod(FakeSpan)

        def pipe(self, texts, batch_size):
            assert all(len(text) <= self.max_length for text in texts)
            return [
                types.SimpleNamespace(noun_chunks=map(FakeSpan, text.split()))
                for text in texts
            ]

    spacy = types.SimpleNamespace(load=lambda name, exclude: FakePipeline())
    monkeypatch.setitem(sys.modules, "spacy", spacy)
    parsed = make_spacy_loader("any")()(["data sql unknown", ""])
    assert list(parsed) == [[("data", 1.0), ("sql", 0.0), ("unknown", None)], []]
