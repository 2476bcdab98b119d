"""Toxicity scoring with logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-feature learning rates let it learn a rare insult from a few examples, and L1
regularisation keeps nearly all weights at exactly zero. Each task trains on a random shard of the
labelled texts, and the weights are averaged (Mann et al., 2009). Scores depend only on the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.arrays import (
    Lists,
    sizes_to_offsets,
    split_batches,
    slice_by_bytes,
    is_run_start,
)
from worklens.llm.frames import (
    doc_id,
    materialise_with_metrics,
    small_arrow_batches,
    text_hash_key,
    sanitise_text,
)
from worklens.llm.words import HashingTokenizer, hash_skipgrams
from worklens.operators.joins import join_lookup
from worklens.sources.scratch import materialise, temporary_tables
from worklens.workers import WorkerSingleton

THRESHOLD = 0.5

# Word offsets for bigrams and for skip-grams that skip one word.
_PAIR_PATTERNS = ((0, 1), (0, 2))

# Long texts match more features by chance, so feature values are damped above this word count.
_SHORT_TEXT_WORDS = 100
_LENGTH_DAMPING = 0.25

# Pruning threshold: averaging leaves tiny weights for features that are non-zero in only one shard.
_NEGLIGIBLE_WEIGHT = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Unigrams and word pairs each hash into ``2**bits`` features, with values of 1 and ``pair_value``
    respectively. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared
    gradients))``. Each task makes ``epochs`` passes over about ``shard_bytes`` of text.
    """

    bits: int = 22
    pair_value: float = 0.25
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 4
    shard_bytes: int = 48 * 2**20

    @property
    def intercept(self) -> int:
        """Index of the intercept, which is the last feature."""
        return 2 << self.bits


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of ``features`` with non-zero ``weights``, bounded by the hash space size."""

    features: np.ndarray
    weights: np.ndarray
    learning: TrainingConfig

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that each row's ``text`` is toxic."""
        config = self.learning
        dense_weights = WorkerSingleton(
            spark, _to_dense_weights, self.features, self.weights, config.intercept + 1
        )

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = HashingTokenizer()
            for texts in batches:
                scores = np.zeros(len(texts))
                for row_slice in slice_by_bytes(texts):
                    scores[row_slice] = _predict_scores(
                        tokenizer(texts[row_slice]), dense_weights.get(), config
                    )
                yield pa.array(scores)

        return toxicity(sanitise_text())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on all texts whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Other labels and null ids are ignored. Duplicate texts are merged into one example with their
    mean label. If there are no examples, the model scores every text near 0.
    """
    spark = docs.sparkSession
    with temporary_tables(spark), small_arrow_batches(spark):
        valid_labels = labels.filter(F.col("toxic").cast("double").isin(0, 1)).groupBy(
            doc_id()
        )
        valid_labels = materialise(
            valid_labels.agg(F.avg(F.col("toxic").cast("double")).alias("label"))
        )
        labelled_docs = join_lookup(
            docs.select(doc_id(), sanitise_text()), valid_labels, ["doc_id"]
        )
        labelled_docs = materialise(
            labelled_docs.select(
                "*",
                text_hash_key(),
                F.octet_length("text").alias("size"),
                F.monotonically_increasing_id().alias("row_id"),
            )
        )
        examples, metrics = materialise_with_metrics(
            labelled_docs.groupBy("key", "size").agg(
                F.min("row_id").alias("row_id"), F.avg("label").alias("label")
            ),
            size=F.sum(F.col("size") + 1),
        )
        if metrics.size is None:
            return ToxicityModel(
                np.array([config.intercept]), np.array([-10.0]), config
            )

        num_shards = math.ceil(metrics.size / config.shard_bytes)
        examples = examples.select("row_id", "label", F.xxhash64("key").alias("draw"))
        shard_weights = (
            join_lookup(labelled_docs.select("row_id", "text"), examples, ["row_id"])
            .repartitionById(num_shards, F.pmod("draw", F.lit(num_shards)).cast("int"))
            .mapInArrow(
                lambda batches: _fit_shard(batches, config),
                "feature long, weight double",
            )
        )
        mean_weights = shard_weights.groupBy("feature").agg(
            (F.sum("weight") / num_shards).alias("weight")
        )
        table = (
            mean_weights.filter(F.abs("weight") >= _NEGLIGIBLE_WEIGHT)
            .toArrow()
            .sort_by("feature")
        )
    return ToxicityModel(
        table["feature"].to_numpy(), table["weight"].to_numpy(), config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, without a shuffle.

    Texts are not truncated. Null texts and texts with no words score 0. Null ids and duplicate rows
    are preserved, and other columns are ignored.
    """
    return docs.select(doc_id(), model.score(docs.sparkSession).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def _extract_features(words: Lists, config: TrainingConfig) -> Iterator[Lists]:
    """For each n-gram pattern, yield the feature index at every position of each text."""
    for pattern in ((0,), *_PAIR_PATTERNS):
        hashes, offsets = hash_skipgrams(words, pattern)
        features = (hashes >> np.uint64(64 - config.bits)).view(np.int64)
        yield Lists(features + (len(pattern) > 1) * 2**config.bits, offsets)


def _deduplicate_features(
    text_indices: list[np.ndarray], features: list[np.ndarray], num_texts: int
) -> Lists:
    """Return the distinct features of each text, so that repeated features count only once."""
    pairs = np.sort(np.concatenate(text_indices) << 32 | np.concatenate(features))
    pairs = pairs[is_run_start(pairs)]
    return Lists(
        pairs.astype(np.int32),
        sizes_to_offsets(np.bincount(pairs >> 32, minlength=num_texts)),
    )


def _feature_values(features: np.ndarray, config: TrainingConfig) -> np.ndarray:
    return np.where(features >> config.bits, config.pair_value, 1.0)


def _length_damping(words: Lists) -> np.ndarray:
    return (
        _SHORT_TEXT_WORDS / np.maximum(words.sizes, _SHORT_TEXT_WORDS)
    ) ** _LENGTH_DAMPING


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _to_dense_weights(
    features: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    dense_weights = np.zeros(size, np.float32)
    dense_weights[features] = weights
    return dense_weights


def _predict_scores(
    words: Lists, weights: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    text_indices = []
    features = []
    num_texts = len(words.sizes)
    for ngrams in _extract_features(words, config):
        nonzero_indices = np.flatnonzero(weights.take(ngrams.values) != 0)
        text_indices.append(
            np.searchsorted(ngrams.offsets, nonzero_indices, "right") - 1
        )
        features.append(ngrams.values[nonzero_indices])
    unique_features = _deduplicate_features(text_indices, features, num_texts)
    contributions = weights[unique_features.values] * _feature_values(
        unique_features.values, config
    )
    margins = np.bincount(
        unique_features.owners(), contributions, num_texts
    ) * _length_damping(words)
    return _sigmoid(margins + weights[config.intercept]) * (words.sizes > 0)


def _fit_shard(
    batches: Iterator[pa.RecordBatch], config: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Train on one shard in pseudo-random ``draw`` order and yield the non-zero weights."""
    tokenizer, examples = HashingTokenizer(), []
    for batch in split_batches(batches):
        words = tokenizer(batch["text"])
        ngrams = list(_extract_features(words, config))
        unique_features = _deduplicate_features(
            [x.owners() for x in ngrams], [x.values for x in ngrams], len(batch)
        )
        sort_keys = batch["draw"].to_pylist()
        labels = batch["label"].to_pylist()
        examples += zip(
            sort_keys, labels, unique_features.each(), _length_damping(words)
        )
    examples.sort(key=lambda example: example[0])

    optimiser = _FtrlState(config)
    for _ in range(config.epochs):
        for _, label, features, damping in examples:
            values = np.append(_feature_values(features, config) * damping, 1.0)
            optimiser.learn(np.append(features, config.intercept), values, label)
    features, weights = optimiser.sparse_weights()
    yield pa.record_batch({"feature": features, "weight": weights})


class _FtrlState:
    """Per-feature FTRL state: adjusted gradient sum (z) and root sum of squared gradients (sqrt n)."""

    def __init__(self, config: TrainingConfig):
        self._learning = config
        self._sums, self._roots = np.zeros((config.intercept + 1, 2), np.float32).T

    def learn(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        z = self._sums[features]
        sqrt_n = self._roots[features]
        weights = self._weights(z, sqrt_n)
        gradients = (_sigmoid(weights @ values) - label) * values
        new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradients * gradients)
        self._sums[features] = (
            z + gradients - (new_sqrt_n - sqrt_n) / self._learning.alpha * weights
        )
        self._roots[features] = new_sqrt_n

    def sparse_weights(self) -> tuple[np.ndarray, np.ndarray]:
        active_features = np.flatnonzero(np.abs(self._sums[:-1]) > self._learning.l1)
        features = np.append(active_features, self._learning.intercept)
        return features, self._weights(
            self._sums[features], self._roots[features]
        ).astype(float)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the weights. The last feature is the intercept, which has no L1 penalty."""
        config = self._learning
        thresholded_z = z - z.clip(-config.l1, config.l1)
        thresholded_z[-1] = z[-1]
        return -thresholded_z / ((config.beta + sqrt_n) / config.alpha + config.l2)
