"""Extract chunks with a caller-supplied language model instead of rule-based phrase splitting."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.extraction import build_extraction_schema
from worklens.operators.phrase_batches import (
    to_list_array,
    to_numpy_mask,
    normalize_chunk_labels,
    lower_case,
)
from worklens.settings import TARGET_WORD
from worklens.workers import WorkerSingleton

ScoredChunks = Sequence[tuple[str, float | None]]
"""The noun chunks of one text in order, each with its similarity, or None if it has no vector."""

LanguageModel = Callable[[Sequence[str]], Iterable[ScoredChunks]]
"""Parses a batch of texts and gives one result for each."""


class LanguageModelExtractor:
    """An ``Extractor`` that runs a language model on the executors.

    ``load`` is called once per Python worker and the model is reused across tasks, so it need not
    be serialisable. Errors fail the task rather than silently dropping adverts. ``name`` matches
    stored results to the model, so it must change whenever the model or target word does.
    """

    def __init__(
        self, load: Callable[[], LanguageModel], name: str, compact: bool = False
    ):
        self.settings: dict[str, object] = {"model": name, "compact": compact}
        self._load, self._compact = load, compact
        self._models: WorkerSingleton[LanguageModel] | None = None

    def extract(
        self, adverts: DataFrame, keep_cols: Sequence[str], min_sim: float = -math.inf
    ) -> DataFrame:
        """See ``Extractor.extract``."""
        schema = build_extraction_schema(adverts.select(*keep_cols), ["sim_scores"])
        self._models = self._models or WorkerSingleton(adverts.sparkSession, self._load)
        models = self._models
        compact = self._compact
        names = schema.names

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *passthrough, texts = batch.columns
                parsed = list(models.get()(texts.fill_null("").to_pylist()))
                if len(parsed) != len(texts):
                    raise ValueError(
                        f"The model parsed {len(parsed)} of {len(texts)} texts"
                    )
                yield pa.record_batch(
                    [*passthrough, *_to_arrow_columns(parsed, compact, min_sim)],
                    names=names,
                )

        texts = adverts.select(
            *keep_cols, F.make_valid_utf8("full_text").alias("text_to_parse")
        )
        return texts.mapInArrow(parse_batches, schema)


def _to_arrow_columns(
    parsed: Sequence[ScoredChunks], compact: bool, min_sim: float
) -> list[pa.Array]:
    """Convert model output to ``n_chunks_total``, ``noun_chunks`` and ``sim_scores`` arrays."""
    totals = [len(chunks) for chunks in parsed]
    chunks = list(itertools.chain.from_iterable(parsed))
    encoded = pa.array([text for text, _ in chunks], pa.string()).dictionary_encode()
    labels = normalize_chunk_labels(lower_case(encoded.dictionary), compact).take(
        encoded.indices
    )
    scores = pa.array([score for _, score in chunks], pa.float64())
    is_chunk = pc.and_(pc.not_equal(labels, ""), pc.greater_equal(scores, min_sim))
    chunk_indices = np.flatnonzero(to_numpy_mask(is_chunk.fill_null(False)))
    offsets = np.searchsorted(chunk_indices, np.cumsum([0, *totals]))
    list_arrays = [
        to_list_array(column.take(chunk_indices), offsets)
        for column in (labels, scores)
    ]
    return [pa.array(totals, pa.int32()), *list_arrays]


def make_spacy_loader(
    name: str, target: str = TARGET_WORD
) -> Callable[[], LanguageModel]:
    """Create a loader for a spaCy pipeline with word vectors.

    The pipeline must be installed on the executors.
    """

    def load() -> LanguageModel:
        try:
            import spacy
        except ImportError as error:
            raise ImportError(
                f"The model {name} needs spaCy on every executor"
            ) from error
        nlp = spacy.load(name, exclude=["ner", "lemmatizer"])
        target_doc = nlp(target)

        def parse(texts: Sequence[str]) -> Iterator[ScoredChunks]:
            nlp.max_length = max([nlp.max_length, *map(len, texts)])
            for document in nlp.pipe(texts, batch_size=64):
                yield [
                    (
                        span.text,
                        float(span.similarity(target_doc)) if span.has_vector else None,
                    )
                    for span in document.noun_chunks
                ]

        return parse

    return load


def make_spacy_extractor(
    name: str, target: str = TARGET_WORD, compact: bool = False
) -> LanguageModelExtractor:
    """Create an extractor for the named spaCy pipeline."""
    return LanguageModelExtractor(
        make_spacy_loader(name, target), f"{name} for {target}", compact
    )
