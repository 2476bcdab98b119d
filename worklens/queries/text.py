"""Queries that extract scored chunks and per-advert features from advert text."""

from pyspark.sql import DataFrame, SparkSession

from worklens.operators.calibration import compute_score_percentiles
from worklens.operators.chunks import (
    count_chunks_per_year,
    long_chunks,
    packed_chunks,
    sampled_chunks,
    unpack_chunks,
)
from worklens.operators.extraction import Extractor
from worklens.operators.features import (
    chunk_features,
    summarise_features_by_year,
    text_features,
)
from worklens.operators.language_model import make_spacy_extractor
from worklens.operators.quality import compute_text_stage_counts
from worklens.queries.tables import Tables
from worklens.reporting import report
from worklens.settings import CHUNK_COUNT_RULES, ThresholdRules
from worklens.sources.schema import CHUNK_SCHEMA
from worklens.sources.scratch import new_output_path
from worklens.sources.stages import publish_by_year

DEBUG_FRACTION = 0.0001
PERCENTILES = (50, 75, 90, 95, 99)


def extract_chunks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract and publish one row per scored phrase occurrence, partitioned by year and date."""
    tables = Tables(spark, folder)
    chunks = long_chunks(tables.texts(["date"]), tables.extractor())
    published_chunks = publish_by_year(
        chunks, output or new_output_path(spark, "chunks"), ["date"]
    )
    report("chunks", count_chunks_per_year(published_chunks))
    return published_chunks.select(*CHUNK_SCHEMA.names)


def extract_chunks_packed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each advert row's chunks and scores as parallel arrays, partitioned by year and month."""
    tables = Tables(spark, folder)
    packed = packed_chunks(tables.texts(["month"]), tables.extractor())
    return publish_by_year(
        packed, output or new_output_path(spark, "packed"), ["month"]
    )


def job_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each advert row's phrase counts, mean score and top 10 chunks, partitioned by year."""
    tables = Tables(spark, folder)
    features = text_features(tables.texts(), tables.extractor())
    return publish_by_year(features, output or new_output_path(spark, "features"))


def job_features_compact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish ``job_features`` with compact chunk labels and a mean of 0 when no chunk qualifies."""
    tables = Tables(spark, folder)
    features = text_features(
        tables.texts(), tables.extractor(compact=True), empty_mean=0.0
    )
    return publish_by_year(features, output or new_output_path(spark, "features"))


def extract_with_language_model(
    spark: SparkSession, folder: str, language_model: str | Extractor | None = None
) -> DataFrame:
    """Extract syntactic noun chunks and their similarity to "data", one row per occurrence.

    ``language_model`` is required: either a spaCy pipeline name or a ``LanguageModelExtractor``.
    """
    if language_model is None:
        raise ValueError("This question needs a language model")
    if isinstance(language_model, str):
        language_model = make_spacy_extractor(language_model)
    return long_chunks(Tables(spark, folder).texts(), language_model).select(
        *CHUNK_SCHEMA.names
    )


def debug_chunks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    fraction: float = DEBUG_FRACTION,
) -> DataFrame:
    """Publish all chunks from a random sample of each year's adverts for manual inspection."""
    tables = Tables(spark, folder)
    chunks = sampled_chunks(tables.adverts, tables.extractor(), fraction)
    return publish_by_year(chunks, output or new_output_path(spark, "debug"))


def explode_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the packed archive into one row per chunk occurrence."""
    return unpack_chunks(Tables(spark, folder).packed)


def reduce_chunks(
    spark: SparkSession,
    folder: str,
    rules: ThresholdRules = CHUNK_COUNT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Publish one feature row per archived advert with a data-related chunk, partitioned by year."""
    features = chunk_features(Tables(spark, folder).chunks, rules.min_sim)
    published_features = publish_by_year(
        features, output or new_output_path(spark, "features")
    )
    report("features", summarise_features_by_year(published_features))
    return published_features


def stage_counts(
    spark: SparkSession, folder: str, rules: ThresholdRules = CHUNK_COUNT_RULES
) -> DataFrame:
    """Count the input and output rows of each text processing stage, per year and overall."""
    tables = Tables(spark, folder)
    return compute_text_stage_counts(tables.texts(), tables.extractor(), rules.min_sim)


def similarity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chunk score percentiles per year, for calibrating a word model's thresholds."""
    return compute_score_percentiles(Tables(spark, folder).chunks, PERCENTILES)
