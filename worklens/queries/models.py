"""Queries that train and apply models on the job adverts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.learning.imputation import (
    impute_categories,
    impute_occupations,
    with_imputed_categories,
)
from worklens.learning.votes import MIN_SHARE, compute_accuracy
from worklens.learning.word_vectors import train_vectors
from worklens.operators.classification import summarise
from worklens.operators.sectors import allocate
from worklens.operators.valuation import CATEGORY_SUM, value_at_markups, with_accounts
from worklens.operators.word_model import WordModel
from worklens.queries.tables import Tables
from worklens.reporting import report
from worklens.settings import (
    AVAILABLE_YEARS,
    SMALL_INPUT_RULES,
    TARGET_WORD,
    VocabularyRules,
)
from worklens.sources.layout import repartition_for_extraction
from worklens.sources.scratch import materialise, new_output_path
from worklens.sources.versions import publish_table

HELD_OUT_YEAR = AVAILABLE_YEARS[-1]


def train_word_vectors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and publish word vectors, then return each word's count and similarity to "data"."""
    tables = Tables(spark, folder)
    trained_vectors = materialise(
        train_vectors(repartition_for_extraction(tables.all_adverts), tables.stop_words)
    )
    vectors = publish_table(
        trained_vectors.select("word", "vector"),
        output or new_output_path(spark, "vectors"),
    )
    scored_words = WordModel(vectors).with_cosines(
        trained_vectors.drop("vector"), "word", [TARGET_WORD]
    )
    # Rounding to 12 decimals preserves the vectors' precision and makes the target's score exactly 1.
    return scored_words.select(
        "word", "occurrences", F.round(F.col("cosines")[0], 12).alias("sim_data")
    )


def impute_occupation(
    spark: SparkSession, folder: str, min_share: float = MIN_SHARE
) -> DataFrame:
    """Predict an occupation for each advert row that has no valid SOC code or is held out."""
    adverts = repartition_for_extraction(Tables(spark, folder).all_adverts)
    predictions = materialise(impute_occupations(adverts, HELD_OUT_YEAR, min_share))
    report(
        "occupation accuracy", compute_accuracy(predictions, "soc4", "predicted_soc4")
    )
    return predictions


def learn_work_category(
    spark: SparkSession,
    folder: str,
    rules: VocabularyRules = SMALL_INPUT_RULES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Predict a category for data-intensive adverts that are held out or in non-anchor occupations."""
    tables = Tables(spark, folder)
    flagged_adverts = tables.vocabulary_flags(rules)
    predictions = materialise(
        impute_categories(tables.packed, flagged_adverts, HELD_OUT_YEAR, min_share)
    )
    report(
        "category accuracy",
        compute_accuracy(predictions, "category", "predicted_category"),
    )
    return predictions


def value_learned_categories(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Value all data work by category, in millions, imputing categories for non-anchor occupations."""
    tables = Tables(spark, folder)
    flagged_adverts = with_imputed_categories(
        tables.packed, materialise(tables.vocabulary_flags(rules))
    )
    sectors = allocate(summarise(flagged_adverts), tables.weights())
    return value_at_markups(
        with_accounts(sectors, tables.accounts()), basis=CATEGORY_SUM
    )
