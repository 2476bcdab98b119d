"""A linear classifier that trains and predicts with a few aggregations and one join.

A feature votes for a label with weight ``p * ln(p / prior)``, where ``p`` is the label's share of
the examples with that feature. This is the label's term in the KL divergence from the prior. The
model is sparse by construction, since a feature only votes for labels with a share of at least
``min_share``. This prunes common words and bounds the join fan-out per feature. MLlib's
classifiers would instead hold a dense label-by-feature matrix on one machine.

Examples are expected in long format, with one row per example and feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.numbers import percent
from worklens.operators.joins import join_lookup
from worklens.sources.scratch import materialise

# Every example has this feature, so its counts equal the label counts.
CONSTANT_FEATURE = ""

# Weights are scaled to integers so that their sum does not depend on summation order.
_WEIGHT_SCALE = 1e9

# Limits each feature to at most 20 labels, which keeps prediction cheap.
MIN_SHARE = 0.05


def explode_features(features: Column) -> Column:
    """Explode a string array, plus the constant feature, into distinct ``feature`` rows."""
    return F.explode(F.array_union(features, F.array(F.lit(CONSTANT_FEATURE)))).alias(
        "feature"
    )


@dataclass(frozen=True)
class VoteModel:
    """A classifier backed by a materialised table of ``feature``, ``label`` and ``weight``."""

    votes: DataFrame

    @classmethod
    def train(
        cls, feature_counts: DataFrame, label_col: str, min_share: float = MIN_SHARE
    ) -> "VoteModel":
        """Train on the ``count`` of examples per ``feature`` and ``label_col`` value.

        A feature only votes for labels with at least ``min_share`` of its examples; 0 disables this.
        Label cardinality must be low, as with codes: each window partition holds one row per label.
        """
        count = F.col("count")
        is_constant = F.col("feature") == CONSTANT_FEATURE
        support = F.sum(count).over(Window.partitionBy("feature"))
        counts = materialise(
            feature_counts.groupBy("feature", F.col(label_col).alias("label"))
            .agg(F.sum(count).alias("count"))
            .withColumn("share", count / support)
        )
        priors = counts.filter(is_constant).withColumnRenamed("share", "prior")
        weight = F.col("share") * F.log(F.col("share") / F.col("prior"))
        votes = (
            counts.filter(~is_constant & (F.col("share") >= min_share))
            .join(priors.select("label", "prior"), "label")
            .select(
                "feature",
                "label",
                (weight * _WEIGHT_SCALE).cast("long").alias("weight"),
            )
            .filter(F.col("weight") > 0)
        )
        # Add a zero-weight vote so examples with no other votes get the most frequent label.
        fallback_vote = (
            priors.orderBy(-count, "label")
            .limit(1)
            .select("feature", "label", F.lit(0))
        )
        return cls(materialise(votes.union(fallback_vote)))

    def predict(
        self, examples: DataFrame, key_cols: Sequence[str], prediction_col: str
    ) -> DataFrame:
        """Return each example's key and highest-scoring label, breaking ties by smallest label.

        The label is null if the training set was empty.
        """
        return (
            join_lookup(examples, self.votes, ["feature"], "left")
            .filter(F.col("label").isNotNull() | (F.col("feature") == CONSTANT_FEATURE))
            .groupBy(*key_cols, "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy(*key_cols)
            .agg(
                F.min(F.struct(-F.col("weight"), "label"))["label"].alias(
                    prediction_col
                )
            )
        )


def compute_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the number of labelled examples and the percentage predicted correctly."""
    labelled_count = F.count(label_col)
    correct_count = F.count_if(F.col(label_col) == F.col(prediction_col))
    return predictions.agg(
        labelled_count.alias("checked"),
        percent(correct_count, labelled_count).alias("accuracy"),
    )
