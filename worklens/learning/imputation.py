"""Impute missing advert labels. The latest years can be held out to evaluate accuracy."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.codes import soc4_digits
from worklens.learning.votes import MIN_SHARE, VoteModel, explode_features
from worklens.learning.word_counts import count_word_features
from worklens.operators.classification import FLAGS, YEARLY_ADVERT_KEY
from worklens.operators.joins import join_lookup
from worklens.operators.vocabulary import with_soc4
from worklens.settings import CATEGORIES
from worklens.sources.scratch import materialise, with_row_ids

_TEXT_COLUMNS = ("job_title", "full_text")


def impute_occupations(
    adverts: DataFrame, first_held_out_year: int, min_share: float = MIN_SHARE
) -> DataFrame:
    """Learn ``soc4`` from titles and text, and return ``predicted_soc4`` for non-training rows.

    The training set is the rows with a valid code that are dated before the held-out years.
    """
    adverts = adverts.withColumn("soc4", soc4_digits(F.col("soc_2020")))
    is_before_holdout = F.col("date") < datetime.date(first_held_out_year, 1, 1)
    is_training = (
        F.col("date").isNotNull() & is_before_holdout & F.col("soc4").isNotNull()
    )
    feature_counts = count_word_features(
        adverts.filter(is_training), "soc4", _TEXT_COLUMNS
    )
    model = VoteModel.train(feature_counts, "soc4", min_share)

    output_cols = ["job_id", "date", "soc_2020", "soc4"]
    inference_adverts = with_row_ids(
        adverts.filter(~is_training).select(*output_cols, *_TEXT_COLUMNS)
    )
    features = count_word_features(inference_adverts, "row_id", _TEXT_COLUMNS)
    predictions = model.predict(features, ["row_id"], "predicted_soc4")
    return inference_adverts.join(predictions, "row_id").select(
        *output_cols, "predicted_soc4"
    )


def _category() -> Column:
    """Return a flagged advert's category name, or null if it has none."""
    return F.coalesce(*(F.when(F.col(name) == 1, name) for name in CATEGORIES))


def impute_categories(
    packed: DataFrame,
    flagged: DataFrame,
    first_held_out_year: int | None = None,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Learn ``category`` from chunks, and predict it for non-training data-intensive adverts.

    The training set is the data-intensive adverts in anchor occupations before the held-out years.
    """
    key_cols = ["year", "job_id", "soc_2020"]
    # Wrap the join key in a struct so that adverts with a null ID still match.
    advert_key = F.struct(*key_cols).alias("advert")
    intensive = flagged.filter(F.col("any_data_intensive") == 1)
    intensive = materialise(intensive.select(advert_key, _category().alias("category")))
    examples = materialise(
        join_lookup(packed.select(advert_key, "noun_chunks"), intensive, ["advert"])
        .select(
            "advert.*",
            "category",
            explode_features(F.coalesce("noun_chunks", F.array())),
        )
        .distinct()
    )
    is_training = F.col("category").isNotNull()
    if first_held_out_year is not None:
        is_training &= F.col("year") < first_held_out_year
    feature_counts = examples.filter(is_training).withColumn("count", F.lit(1))
    model = VoteModel.train(feature_counts, "category", min_share)
    return model.predict(
        examples.filter(~is_training), [*key_cols, "category"], "predicted_category"
    )


def with_imputed_categories(packed: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return the stored advert flags, imputing missing categories for data-intensive adverts."""
    flags = {
        name: F.col("predicted_category").eqNullSafe(name).cast("int")
        for name in CATEGORIES
    }
    imputed = with_soc4(impute_categories(packed, flagged)).withColumns(
        {**flags, "any_data_intensive": F.lit(1)}
    )
    unchanged = flagged.filter(
        (F.col("any_data_intensive") == 0) | _category().isNotNull()
    )
    output_cols = [*YEARLY_ADVERT_KEY, *FLAGS]
    return unchanged.select(*output_cols).unionByName(imputed.select(*output_cols))
