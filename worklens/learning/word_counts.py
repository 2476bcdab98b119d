"""Word counts over large text corpora.

Exploding every text into one row per word would produce about a hundred times as many rows as there
are adverts. Instead, each Arrow batch is pre-aggregated locally and Spark sums the partial counts.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worklens.learning.votes import CONSTANT_FEATURE
from worklens.operators.phrase_batches import CodedTexts


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs in two aligned arrays of 32-bit codes, with their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def count_cooccurrences(
    adverts: DataFrame, stop_words: Sequence[str], window: int
) -> DataFrame:
    """Return the ``count`` of each ``neighbour`` within ``window`` words after a ``word``.

    Stop words are excluded. The row with a null neighbour holds the word's unigram count.
    """
    stop_word_array = pa.array(stop_words, pa.string())
    names = ["word", "neighbour", "count"]

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = CodedTexts.of(batch.column(0))
            words, row_ids = texts.words(stop_word_array)
            unique_words, counts = np.unique(words, return_counts=True)
            nulls = pa.nulls(len(unique_words), pa.string())
            yield pa.record_batch(
                [texts.lexicon.take(unique_words), nulls, counts], names=names
            )
            for step in range(1, window + 1):
                same_text = row_ids[:-step] == row_ids[step:]
                *pair, counts = _count_pairs(
                    words[:-step][same_text], words[step:][same_text]
                )
                yield pa.record_batch(
                    [*map(texts.lexicon.take, pair), counts], names=names
                )

    return (
        adverts.select(F.make_valid_utf8("full_text").alias("text"))
        .mapInArrow(count_neighbours, "word string, neighbour string, count long")
        .groupBy("word", "neighbour")
        .agg(F.sum("count").alias("count"))
    )


def count_word_features(
    df: DataFrame, group_col: str, text_columns: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of rows with each ``feature``, grouped by ``group_col``.

    A feature is either a word in a text column, such as ``job_title:nurse``, or the constant
    feature present in every row. Counts are partial (per batch), so the caller must sum them
    unless ``group_col`` is a unique key.
    """
    schema = (
        StructType([df.schema[group_col]]).add("feature", "string").add("count", "long")
    )
    names = schema.names
    no_stop_words = pa.array([], pa.string())

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch.column(group_col).dictionary_encode(null_encoding="encode")
            groups = encoded.dictionary
            row_group_ids = encoded.indices.to_numpy()
            constant = pa.repeat(CONSTANT_FEATURE, len(groups))
            yield pa.record_batch(
                [groups, constant, np.bincount(row_group_ids)], names=names
            )
            for column in text_columns:
                texts = CodedTexts.of(batch.column(column))
                words, row_ids, _ = _count_pairs(*texts.words(no_stop_words))
                group_ids, word_ids, counts = _count_pairs(
                    row_group_ids[row_ids], words
                )
                features = pc.binary_join_element_wise(column, texts.lexicon, ":").take(
                    word_ids
                )
                yield pa.record_batch(
                    [groups.take(group_ids), features, counts], names=names
                )

    valid_texts = [F.make_valid_utf8(column).alias(column) for column in text_columns]
    return df.select(group_col, *valid_texts).mapInArrow(count_features, schema)
