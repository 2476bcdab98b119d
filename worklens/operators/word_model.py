"""Compute text similarity from a table of word vectors.

A text's vector is the sum of its in-vocabulary word vectors. A model within the broadcast limit is
broadcast, so scoring needs no shuffle. A larger model is pruned to the words in the input, and
falls back to a join only if it still exceeds the limit.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.operators.joins import get_broadcast_limit, join_lookup
from worklens.operators.phrase_batches import (
    CodedTexts,
    to_list_array,
    compute_cosine_similarities,
    slice_batches,
    split_words,
)
from worklens.sources.schema import require_columns
from worklens.sources.scratch import materialise, with_row_ids


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length arrays of doubles."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


class WordModel:
    """An embedding table with unique ``word`` keys and a fixed-length ``vector`` for each."""

    def __init__(self, vectors_df: DataFrame):
        require_columns(vectors_df, ("word", "vector"), "the word model")
        self.vectors = (
            vectors_df.select("word", "vector").dropna().where(F.col("word") != "")
        )
        element_bytes = (
            4 if dict(self.vectors.dtypes)["vector"] == "array<float>" else 8
        )
        length = F.array_size("vector")
        size_bytes = F.sum(length * element_bytes + F.octet_length("word") + 4)
        min_length, max_length, size_bytes, fingerprint = self.vectors.agg(
            F.min(length),
            F.max(length),
            size_bytes,
            F.bit_xor(F.xxhash64("word", "vector")),
        ).first()
        if min_length != max_length:
            raise ValueError(
                f"Word vectors differ in length, from {min_length} to {max_length}"
            )
        self.dimensions: int = max_length or 0
        self.fingerprint: int = fingerprint or 0
        self.fits_in_tasks: bool = (size_bytes or 0) <= get_broadcast_limit(
            vectors_df.sparkSession
        )

    @cached_property
    def broadcast(self) -> Broadcast:
        """The words and vectors for ``compute_cosine_similarities``, copied per Python worker."""
        if not self.fits_in_tasks:
            raise ValueError("This word model is over the broadcast limit")
        return self.vectors.sparkSession.sparkContext.broadcast(
            self._fetch(self.vectors)
        )

    def for_texts(self, texts_df: DataFrame, text_col: str) -> "WordModel":
        """Return this model if it can be broadcast, otherwise a copy pruned to the input words."""
        if self.fits_in_tasks:
            return self

        def extract_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                yield pa.record_batch({"word": CodedTexts.of(batch[0]).lexicon})

        texts_df = texts_df.select(F.make_valid_utf8(text_col).alias("text"))
        words_df = texts_df.mapInArrow(extract_words, "word string")
        return WordModel(
            materialise(self.vectors.join(words_df.distinct(), "word", "left_semi"))
        )

    def _fetch(self, vectors_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
        table = vectors_df.toArrow()
        flat_values = table["vector"].combine_chunks().flatten().to_numpy()
        embeddings = np.ascontiguousarray(
            flat_values.reshape(len(table), self.dimensions).T
        )
        return table["word"].combine_chunks().cast(pa.string()), embeddings

    def target_vectors(self, targets: Sequence[str]) -> np.ndarray:
        """Embed a small list of texts, one per row; texts with no known words get a zero vector."""
        tokenised = split_words(pa.array(targets, pa.string()))
        if self.fits_in_tasks:
            known_words, embeddings = self.broadcast.value
        else:
            is_target_word = F.col("word").isin(tokenised.flatten().to_pylist())
            known_words, embeddings = self._fetch(self.vectors.where(is_target_word))
        vectors = np.zeros((len(targets), self.dimensions))
        for vector, tokens in zip(vectors, tokenised):
            word_indices = (
                pc.index_in(tokens.values, known_words).drop_null().to_numpy()
            )
            vector += embeddings[:, word_indices].sum(axis=1, dtype=float)
        return vectors

    def with_vectors(
        self, texts_df: DataFrame, text_col: str, stop_words: Sequence[str] = ()
    ) -> DataFrame:
        """Add a ``vector`` for ``text_col`` using a join; null if no word is in the model."""
        # Key exploded words by row ID; copying the text for each word would take quadratic space.
        indexed_df = with_row_ids(texts_df, "text_id")
        tokenise_udf = F.arrow_udf(lambda batch: split_words(batch), "array<string>")
        tokens_df = indexed_df.select(
            "text_id",
            F.explode_outer(tokenise_udf(F.make_valid_utf8(text_col))).alias("word"),
        )
        filtered_df = tokens_df.where(~F.col("word").isin(list(stop_words)))
        sums_sql = ", ".join(
            f"sum(double(vector[{index}]))" for index in range(self.dimensions)
        )
        vector = F.expr(f"array({sums_sql})").cast("array<double>").alias("vector")
        summed_df = (
            join_lookup(filtered_df, self.vectors, ["word"])
            .groupBy("text_id")
            .agg(vector)
        )
        return indexed_df.join(summed_df, "text_id", "left").drop("text_id")

    def with_cosines(
        self, texts_df: DataFrame, text_col: str, targets: Sequence[str]
    ) -> DataFrame:
        """Add ``cosines``: one similarity per target, null if either vector is missing or zero."""
        target_vectors = self.target_vectors(targets)
        if not self.fits_in_tasks:
            return self.cosines_by_join(texts_df, text_col, target_vectors)
        model = self.broadcast

        @F.arrow_udf("array<double>")
        def cosine_similarity_udf(batch: pa.Array) -> pa.Array:
            scores = compute_cosine_similarities(
                split_words(batch), *model.value, target_vectors
            )
            offsets = np.arange(len(batch) + 1) * len(target_vectors)
            return to_list_array(pa.array(scores.ravel(), from_pandas=True), offsets)

        return texts_df.withColumn(
            "cosines", cosine_similarity_udf(F.make_valid_utf8(text_col))
        )

    def cosines_by_join(
        self, texts_df: DataFrame, text_col: str, targets: np.ndarray
    ) -> DataFrame:
        """Add ``cosines`` like ``with_cosines``, from target vectors and without a broadcast."""
        vector = F.col("vector")
        norm = F.col("vector_length")
        scores = [
            F.try_divide(
                dot(vector, F.lit(target)), norm * float(np.linalg.norm(target))
            )
            for target in targets
        ]
        return (
            self.with_vectors(texts_df, text_col)
            .withColumn("vector_length", F.sqrt(dot(vector, vector)))
            .select(
                *texts_df.columns,
                F.array(*scores).cast("array<double>").alias("cosines"),
            )
        )
