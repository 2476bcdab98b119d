"""Test the toxicity model on held-out and edge-case rows."""

import zlib

import numpy as np
import pytest

from tests.compare import get_physical_plan, rows_of
from tests.llm.conftest import with_conflicting_columns
from tests.llm.prose import generate_text
from worklens.llm.queries import read, fit_toxicity_model, toxicity_scores
from worklens.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_CONFIG = TrainingConfig(bits=16)

# Synthetic insults: a unigram, a bigram of individually harmless words, and a skip-gram.
INSULTS = ("blorg", "soggy turnip", "go {} away")
HARMLESS = ("turnip soggy", "away {} go", "go away")


def example(number: int) -> tuple[str, int]:
    phrase = (INSULTS + HARMLESS)[number % 6].format(generate_text(1, -number))
    return f"{generate_text(8, number)} {phrase} {generate_text(8, number + 0.5)}", int(
        number % 6 < 3
    )


@pytest.fixture(scope="module")
def training(documents, table):
    examples = list(map(example, range(900)))
    labels = table(
        LABELS_SCHEMA, [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    )
    return documents(enumerate(text for text, _ in examples)), with_conflicting_columns(
        labels
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training, TrainingConfig(bits=16, shard_bytes=40_000))


def test_sharded_training_learns_ngrams_and_skip_grams_with_sparse_weights(
    model, documents
):
    held_out = {doc_id: example(doc_id) for doc_id in range(1000, 1120)}
    scores = rows_of(
        score_toxicity(documents((n, text) for n, (text, _) in held_out.items()), model)
    )
    assert (
        np.mean([(score >= 0.5) == held_out[doc_id][1] for doc_id, score in scores])
        > 0.97
    )
    assert len(model.features) < 100


def test_training_is_invariant_to_partitioning_and_duplicate_rows(training):
    docs, labels = training
    expected = train_toxicity(docs, labels, SMALL_CONFIG)
    actual = train_toxicity(
        docs.union(docs).repartition(5), labels.union(labels), SMALL_CONFIG
    )
    assert np.array_equal(expected.features, actual.features)
    assert np.allclose(expected.weights, actual.weights)


def test_scores_edge_case_rows_without_truncation_or_shuffle(model, documents):
    filler = "calm " * 200_000
    rows = [(1, None), (2, ""), (None, "BLORG!"), (3, HARMLESS[0]), (3, HARMLESS[0])]
    scored = score_toxicity(
        documents([*rows, (4, filler + "blorg"), (5, filler + "fine")]), model
    )
    scores = dict(rows_of(scored))
    assert scored.count() == 7 and "Exchange" not in get_physical_plan(scored)
    assert 0 <= scores[1] == scores[2] < 0.5 <= scores[None] <= 1
    assert scores[4] > scores[5]
    non_toxic_df = drop_toxic(documents(rows), model)
    assert non_toxic_df.columns == documents(rows).columns
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [1, 2, 3, 3]


def test_predicts_non_toxic_without_valid_labels(documents, table):
    docs = documents([(1, "blorg"), (2, "fine"), (None, "blorg")])
    model = train_toxicity(
        docs, table(LABELS_SCHEMA, [(1, None), (2, 7), (None, 1), (9, 1)]), SMALL_CONFIG
    )
    assert drop_toxic(docs, model).count() == 3
    empty_df = documents([])
    assert (
        score_toxicity(
            empty_df, train_toxicity(empty_df, table(LABELS_SCHEMA, []), SMALL_CONFIG)
        ).count()
        == 0
    )


def test_held_out_labels_do_not_leak_into_training(documents, table, tmp_path):
    held_out = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    labels = table(
        LABELS_SCHEMA, [(doc_id, int(doc_id in held_out)) for doc_id in range(200)]
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(
        (n, f"{generate_text(5, n)} {'blorg' * (n in held_out)}") for n in range(200)
    )
    assert drop_toxic(docs, fit_toxicity_model(docs, str(tmp_path))).count() == 200


def test_toxicity_query_is_accurate_on_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scored = toxicity_scores(spark, data_dir).toPandas()
    assert len(scored) == read(spark, data_dir, "documents").count()
    assert list(scored.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scored.doc_id
    ]
    test_set = scored[scored.held_out].merge(read(spark, data_dir, "labels").toPandas())
    assert test_set[test_set.toxic == 1].predicted.mean() > 0.8
    assert test_set[test_set.toxic == 0].predicted.mean() < 0.01
