"""Tests for model training and evaluation on held-out data."""

import random
import statistics
from collections import Counter
from datetime import date

import pytest
import regex

from tests.compare import assert_same_rows, rows_of, run_duckdb_query
from worklens.learning.imputation import impute_occupations
from worklens.learning.votes import CONSTANT_FEATURE
from worklens.learning.word_counts import count_cooccurrences, count_word_features
from worklens.learning.word_vectors import train_vectors
from worklens.operators.word_model import WordModel
from worklens.queries import models
from worklens.queries.adverts_sql import SOC4_DIGITS
from worklens.queries.occupations_sql import VOCABULARY_FLAGS
from worklens.queries.text_sql import WORD, lower_case_sql
from worklens.queries.valuation_sql import TOTAL_SHARE_VALUATION
from worklens.session import session_defaults
from worklens.sources.tables import read_table

ADVERTS_SCHEMA = (
    "job_id string, date date, soc_2020 string, job_title string, full_text string"
)
EARLY = date(2024, 12, 31)
HELD_OUT = date(2025, 1, 1)

TEXTS = [
    "SQL, the sql and DATA.",
    None,
    "",
    "the",
    " ; ",
    "one",
    "ΟΔΟΣ\ndata  sql2 data",
    "data",
]
TEXTS *= 3


@pytest.fixture
def small_batches(spark):
    with session_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield


def tokenize(text):
    return regex.findall(WORD, (text or "").lower())


@pytest.mark.parametrize("texts", [TEXTS, [None, "the"]])
def test_counts_cooccurrences_within_each_text(table, small_batches, texts):
    expected = Counter()
    for text in texts:
        words = [word for word in tokenize(text) if word != "the"]
        for position, word in enumerate(words, start=1):
            expected.update(
                (word, neighbour)
                for neighbour in [None, *words[position : position + 3]]
            )
    adverts_df = table("full_text string", [(text,) for text in texts]).coalesce(1)
    counts_df = count_cooccurrences(adverts_df, ["the"], window=3)
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_counts_word_features_once_per_row_and_column(table, small_batches):
    rows = [("ab"[i % 3 :] or None, TEXTS[i - 1], text) for i, text in enumerate(TEXTS)]
    expected = Counter()
    for label, title, text in rows:
        features = {f"title:{w}" for w in tokenize(title)} | {
            f"text:{w}" for w in tokenize(text)
        }
        expected.update((label, feature) for feature in {CONSTANT_FEATURE, *features})
    examples_df = table("label string, title string, text string", rows).coalesce(1)
    counts_df = (
        count_word_features(examples_df, "label", ["title", "text"])
        .groupBy("label", "feature")
        .sum()
    )
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_predicts_occupations_from_text_features_only(either_route, table):
    train_rows = [("t", EARLY, "6135", "Carer", "the care home")] * 3
    train_rows += [("t", EARLY, "SOC 2433", "Analyst", "the data")] * 2
    test_rows = [
        ("wrong code", HELD_OUT, "6135", None, "THE DATA"),
        ("no code", EARLY, "n/a", "analyst", None),
        ("no date", None, "9999", "", "care"),
        (None, HELD_OUT, None, None, None),
        (None, HELD_OUT, None, None, None),
    ]
    predictions_df = impute_occupations(
        table(ADVERTS_SCHEMA, train_rows + test_rows), 2025
    )
    assert_same_rows(
        predictions_df.select("job_id", "predicted_soc4"),
        [
            ("wrong code", "2433"),
            ("no code", "2433"),
            ("no date", "6135"),
            *[(None, "6135")] * 2,
        ],
    )


def test_prediction_is_null_without_training_data(table):
    predictions_df = impute_occupations(
        table(ADVERTS_SCHEMA, [("1", HELD_OUT, "2433", "a", "b")]), 2025
    )
    assert rows_of(predictions_df) == [("1", HELD_OUT, "2433", "2433", None)]


def test_occupation_accuracy_on_held_out_data(spark, odd_tables):
    predictions = rows_of(models.impute_occupation(spark, odd_tables))
    expected_sql = f"""
    SELECT job_id, date, soc_2020, {SOC4_DIGITS} AS soc4 FROM adverts
    WHERE soc4 IS NULL OR date IS NULL OR year(date) >= 2025
    """
    assert_same_rows(
        [row[:4] for row in predictions], run_duckdb_query(expected_sql, odd_tables)
    )
    assert (
        statistics.mean(
            label == prediction for *_, label, prediction in predictions if label
        )
        > 0.7
    )


def test_category_accuracy_on_held_out_data(spark, odd_tables):
    predictions = rows_of(models.learn_work_category(spark, odd_tables))
    expected_sql = f"""
    SELECT year, job_id, soc_2020,
           CASE 1 WHEN data_entry THEN 'data_entry' WHEN database THEN 'database'
                  WHEN data_analytics THEN 'data_analytics' END AS category
    FROM ({VOCABULARY_FLAGS}) WHERE any_data_intensive = 1 AND (category IS NULL OR year >= 2025)
    """
    assert_same_rows(
        [row[:4] for row in predictions], run_duckdb_query(expected_sql, odd_tables)
    )
    assert (
        statistics.mean(
            label == prediction for *_, label, prediction in predictions if label
        )
        > 0.9
    )


def test_learned_category_investments_sum_to_total(spark, odd_tables):
    valuation_df = models.value_learned_categories(spark, odd_tables)
    expected_sql = f"SELECT year, sic_code, total_investment_sector / 1e6 FROM ({TOTAL_SHARE_VALUATION})"
    category_sum_df = valuation_df.selectExpr(
        "year", "sic_code", "inv_entry + inv_db + inv_ana"
    )
    assert_same_rows(category_sum_df, run_duckdb_query(expected_sql, odd_tables))


def test_same_topic_words_have_higher_cosine_similarity(table):
    rng = random.Random(7)
    topics = [[f"{topic}{i}" for i in range(12)] for topic in ("data", "care", "cook")]
    texts = [(" the ".join(rng.choices(topics[i % 3], k=20)),) for i in range(150)]
    texts += [(None,), ("rare",), *[("alone",)] * 5]
    vectors_df = train_vectors(table("full_text string", texts), ["the"], dimensions=4)
    scored_df = WordModel(vectors_df).with_cosines(
        vectors_df.select("word"), "word", ["data0"]
    )
    cosines = {word: cosine for word, (cosine,) in rows_of(scored_df)}
    assert cosines.pop("alone") is None
    assert cosines.keys() == {word for topic in topics for word in topic}
    assert min(map(cosines.get, topics[0])) > max(
        map(cosines.get, topics[1] + topics[2])
    )


def test_trained_vectors_rank_related_terms_close_to_data(spark, odd_tables, tmp_path):
    word_rows = rows_of(models.train_word_vectors(spark, odd_tables, str(tmp_path)))
    words_sql = f"""
    FROM (SELECT unnest(regexp_extract_all({lower_case_sql("full_text")}, '{WORD}')) AS word FROM adverts)
    ANTI JOIN stop_words USING (word)
    """
    word_counts = Counter(word for (word,) in run_duckdb_query(words_sql, odd_tables))
    assert_same_rows(
        [row[:2] for row in word_rows],
        [row for row in word_counts.items() if row[1] >= 5],
    )

    cosines = {word: cosine for word, _, cosine in word_rows if cosine is not None}
    related_cosines = [
        cosines[word] for word in ("database", "analytics", "sql", "spreadsheet", "etl")
    ]
    assert cosines["data"] == max(cosines.values()) == 1
    assert (
        statistics.mean(related_cosines)
        > statistics.quantiles(cosines.values(), n=4)[2]
    )
    assert read_table(spark, tmp_path).dtypes == [
        ("word", "string"),
        ("vector", "array<float>"),
    ]


@pytest.mark.parametrize(
    "query",
    [models.train_word_vectors, models.impute_occupation, models.learn_work_category],
)
def test_empty_input_returns_empty_result(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
