"""Storage formats for scored chunks: packed (one row per advert) and long (one row per chunk)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.numbers import meets_threshold
from worklens.operators.extraction import Extractor
from worklens.operators.sampling import sample_ids_per_year
from worklens.settings import SEED
from worklens.sources.schema import PACKED_SCHEMA

# Composite key that identifies an advert in the long format. Nulls compare as equal.
ADVERT_KEY = ("date", "job_id", "soc_2020")

_ARRAY_COLUMNS = ("noun_chunks", "sim_scores")


def packed_chunks(adverts: DataFrame, extractor: Extractor) -> DataFrame:
    """Extract chunks in packed format. The adverts must have ``year`` and ``month`` columns."""
    passthrough_cols = [
        name for name in PACKED_SCHEMA.names if name not in _ARRAY_COLUMNS
    ]
    return extractor.extract(adverts, passthrough_cols).select(*PACKED_SCHEMA.names)


def long_chunks(adverts: DataFrame, extractor: Extractor) -> DataFrame:
    """Extract chunks in long format, including each advert's ``year``."""
    packed = extractor.extract(adverts, ["job_id", "soc_2020", "date", "year"])
    return unpack_chunks(packed.drop("n_chunks_total")).drop("position")


def sampled_chunks(
    adverts: DataFrame, extractor: Extractor, fraction: float, seed: int = SEED
) -> DataFrame:
    """Extract all chunks for a sample of each year's advert ids; adverts with none get a null chunk."""
    sample = sample_ids_per_year(adverts, fraction, seed)
    packed = extractor.extract(sample, ["job_id", "soc_2020", "date", "year", "month"])
    return unpack_chunks(packed, keep_empty=True).drop("n_chunks_total", "position")


def unpack_chunks(packed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the two arrays into rows of ``position`` (1-based), ``noun_chunk`` and ``sim_data``.

    The shorter array is padded with nulls. With ``keep_empty``, an advert without chunks produces
    one row with nulls in these columns instead of being dropped.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    passthrough_cols = [name for name in packed.columns if name not in _ARRAY_COLUMNS]
    return packed.select(
        *passthrough_cols,
        explode(F.arrays_zip(*_ARRAY_COLUMNS)).alias("index", "entry"),
    ).select(
        *passthrough_cols,
        (F.col("index") + 1).alias("position"),
        F.col("entry.noun_chunks").alias("noun_chunk"),
        F.col("entry.sim_scores").alias("sim_data"),
    )


def filter_by_similarity(chunks: DataFrame, min_sim: float) -> DataFrame:
    """Return the chunk rows with a similarity score of at least ``min_sim``."""
    return chunks.filter(meets_threshold(F.col("sim_data"), min_sim))


def count_scores_at_least(scores: Column | str, min_sim: float) -> Column:
    """Count the elements of a score array that are at least ``min_sim``."""
    return F.array_size(F.filter(scores, lambda score: meets_threshold(score, min_sim)))


def count_chunks_per_year(chunks: DataFrame) -> DataFrame:
    """Count the chunks and distinct advert ids in each year."""
    counts_per_advert = chunks.groupBy("year", "job_id").count()
    return counts_per_advert.groupBy("year").agg(
        F.sum("count").alias("chunks"), F.count("*").alias("adverts")
    )
