"""Extract chunks from advert text: phrases scored by similarity to a target word."""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from worklens.operators.joins import (
    DEFAULT_BROADCAST_LIMIT,
    get_broadcast_limit,
    join_lookup,
)
from worklens.operators.phrase_batches import (
    to_list_array,
    to_numpy_mask,
    normalize_chunk_labels,
    compute_cosine_similarities,
    slice_batches,
    split_phrases,
    iter_text_slices,
)
from worklens.operators.word_model import WordModel
from worklens.settings import TARGET_WORD
from worklens.sources.scratch import materialise, with_row_ids


class Extractor(Protocol):
    """Interface for extracting and scoring chunks from advert text."""

    @property
    def settings(self) -> dict[str, object]:
        """Primitive config values that change whenever the chunks or their scores may change."""

    def extract(
        self, adverts: DataFrame, keep_cols: Sequence[str], min_sim: float = -math.inf
    ) -> DataFrame:
        """Return one row per input row, even if its ``full_text`` is null or duplicated.

        The output contains ``keep_cols``, ``n_chunks_total`` (all phrases, scored or not), and the
        parallel arrays ``noun_chunks`` and ``sim_scores``. The arrays hold, in text order, every
        phrase with a non-empty label and a score of at least ``min_sim``.
        """


def build_extraction_schema(
    passthrough_df: DataFrame, score_columns: Sequence[str]
) -> StructType:
    """Build an extractor's output schema from its passthrough and score columns."""
    schema = StructType(list(passthrough_df.schema))
    schema.add("n_chunks_total", IntegerType()).add(
        "noun_chunks", ArrayType(StringType())
    )
    for name in score_columns:
        schema.add(name, ArrayType(DoubleType()))
    return schema


def collect_stop_words(stop_words: DataFrame) -> tuple[str, ...]:
    """Collect the sorted, distinct values of a stop-word table's ``word`` column.

    Every task needs the full list, so it must fit within the configured or default broadcast
    limit, whichever is larger.
    """
    words = stop_words.select("word").dropna()
    limit = max(get_broadcast_limit(words.sparkSession), DEFAULT_BROADCAST_LIMIT)
    if words.agg(F.zeroifnull(F.sum(F.octet_length("word") + 4))).first()[0] > limit:
        raise ValueError(
            f"The stop words are over the broadcast limit of {limit} bytes"
        )
    return tuple(sorted(words.toArrow()["word"].unique().to_pylist()))


@dataclass(frozen=True)
class PhraseExtractor:
    """Splits texts at punctuation and stop words, and scores the phrases with a word model.

    If the model, or the subset that the texts use, can be broadcast, each task processes its
    partition in Arrow batches and no text is shuffled. Otherwise each distinct phrase is scored
    once using a join. Both paths share the splitting and labelling code. ``compact`` selects the
    label format; see ``worklens.operators.phrase_batches.normalize_chunk_labels``.
    """

    stop_words: Sequence[str]
    model: WordModel
    target: str = TARGET_WORD
    compact: bool = False

    @property
    def settings(self) -> dict[str, object]:
        """See ``Extractor.settings``."""
        return {
            "stop_words": hashlib.sha256(
                repr(sorted(self.stop_words)).encode()
            ).hexdigest()[:16],
            "model": self.model.fingerprint,
            "target": self.target,
            "compact": self.compact,
        }

    def extract(
        self, adverts: DataFrame, keep_cols: Sequence[str], min_sim: float = -math.inf
    ) -> DataFrame:
        """See ``Extractor.extract``."""
        return self.extract_for(
            adverts, keep_cols, {"sim_scores": self.target}, min_sim
        )

    def extract_for(
        self,
        adverts: DataFrame,
        keep_cols: Sequence[str],
        targets: Mapping[str, str],
        min_sim: float = -math.inf,
    ) -> DataFrame:
        """Extract chunks as in ``extract``, with one score array per target.

        ``targets`` maps output column names to target words. A chunk is kept if any of its scores
        meets ``min_sim``. A target without a vector has null scores.
        """
        vectors = dict(zip(targets, self.model.target_vectors(list(targets.values()))))
        extractor = replace(self, model=self.model.for_texts(adverts, "full_text"))
        score_fn = (
            extractor._score_in_tasks
            if extractor.model.fits_in_tasks
            else extractor._score_by_join
        )
        return score_fn(adverts, list(keep_cols), vectors, min_sim)

    def _score_in_tasks(
        self,
        adverts: DataFrame,
        keep_cols: list[str],
        targets: Mapping[str, np.ndarray],
        min_sim: float,
    ) -> DataFrame:
        model = self.model.broadcast
        compact = self.compact
        stop_words = pa.array(self.stop_words, pa.string())
        target_vectors = np.array(list(targets.values()))
        schema = build_extraction_schema(adverts.select(*keep_cols), list(targets))
        names = schema.names

        def extract_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text_to_split"):
                *passthrough, texts = batch.columns
                phrases = split_phrases(texts, stop_words)
                encoded = phrases.flatten().dictionary_encode()
                distinct_phrases, codes = encoded.dictionary, encoded.indices.to_numpy()
                scores = compute_cosine_similarities(
                    pc.split_pattern(distinct_phrases, " "),
                    *model.value,
                    target_vectors,
                )
                labels = normalize_chunk_labels(distinct_phrases, compact)

                is_chunk = (scores >= min_sim).any(axis=1) & to_numpy_mask(
                    pc.not_equal(labels, "")
                )
                chunk_indices = np.flatnonzero(is_chunk.take(codes))
                offsets = np.searchsorted(chunk_indices, phrases.offsets)
                columns = [
                    labels,
                    *(pa.array(column, from_pandas=True) for column in scores.T),
                ]
                list_arrays = [
                    to_list_array(column.take(codes[chunk_indices]), offsets)
                    for column in columns
                ]
                yield pa.record_batch(
                    [*passthrough, phrases.value_lengths(), *list_arrays], names=names
                )

        texts = adverts.select(
            *keep_cols, F.make_valid_utf8("full_text").alias("text_to_split")
        )
        return texts.mapInArrow(extract_chunks, schema)

    def _score_by_join(
        self,
        adverts: DataFrame,
        keep_cols: list[str],
        targets: Mapping[str, np.ndarray],
        min_sim: float,
    ) -> DataFrame:
        stop_words = pa.array(self.stop_words, pa.string())
        compact = self.compact
        label_udf = F.arrow_udf(
            lambda phrases: normalize_chunk_labels(phrases, compact), "string"
        )

        @F.arrow_udf("array<string>")
        def split_udf(texts: pa.Array) -> pa.Array:
            parts = [
                split_phrases(texts[row_slice], stop_words)
                for row_slice in iter_text_slices(texts)
            ]
            return pa.concat_arrays(parts)

        phrases_col = split_udf(F.make_valid_utf8("full_text")).alias("phrases")
        advert_phrases = with_row_ids(adverts.select(*keep_cols, phrases_col))
        occurrences = advert_phrases.select(
            "row_id", F.posexplode("phrases").alias("position", "phrase")
        )
        distinct_phrases = (
            occurrences.select("phrase")
            .distinct()
            .withColumn("label", label_udf("phrase"))
        )
        scored = self.model.cosines_by_join(
            distinct_phrases, "phrase", np.array(list(targets.values()))
        )
        chunks = materialise(
            scored.where((F.col("label") != "") & (F.array_max("cosines") >= min_sim))
        )
        chunk_struct = F.struct(
            "position",
            F.col("label").alias("noun_chunks"),
            *(
                F.col("cosines")[index].alias(name)
                for index, name in enumerate(targets)
            ),
        )
        # Each group holds the chunks of one input row, so its size is bounded by that row's text.
        ordered_chunks = (
            join_lookup(occurrences, chunks, ["phrase"])
            .groupBy("row_id")
            .agg(F.sort_array(F.collect_list(chunk_struct)).alias("entries"))
        )
        array_cols = [
            F.coalesce(F.col("entries")[name], F.array()).alias(name)
            for name in ("noun_chunks", *targets)
        ]
        return advert_phrases.join(ordered_chunks, "row_id", "left").select(
            *keep_cols, F.array_size("phrases").alias("n_chunks_total"), *array_cols
        )
