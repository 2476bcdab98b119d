"""Per-advert features: data-like chunk count, mean similarity and top-scoring chunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.dates import calendar_columns
from worklens.functions.numbers import round_for_sorting, meets_threshold
from worklens.operators.chunks import ADVERT_KEY, filter_by_similarity
from worklens.operators.extraction import Extractor
from worklens.settings import ANY_SIGNAL_RULES

TOP_CHUNKS = 10

# Exceeds the maximum array length.
_INDEXES = 2**31


def text_features(
    adverts: DataFrame,
    extractor: Extractor,
    min_sim: float = ANY_SIGNAL_RULES.min_sim,
    top: int = TOP_CHUNKS,
    empty_mean: float | None = None,
) -> DataFrame:
    """Compute features for each advert row directly from its text, without a shuffle.

    ``n_chunks_data`` and ``avg_sim_data`` cover all chunks that meet ``min_sim``; the mean is
    ``empty_mean`` if there are none. ``top_chunks`` and ``top_sims`` list the highest-scoring
    chunks, with ties in text order.
    """
    keep_cols = ["job_id", "soc_2020", "date", "year", "month"]
    count = F.array_size("sim_scores")
    total = F.aggregate("sim_scores", F.lit(0.0), lambda acc, score: acc + score)
    # Pack each chunk's rank and index into one integer, which Spark sorts faster than a struct.
    sort_keys = F.transform(
        "sim_scores",
        lambda score, index: index - round_for_sorting(score).cast("long") * _INDEXES,
    )

    def get_top_values(array_col: str) -> Column:
        return F.transform(
            "best", lambda key: F.get(array_col, F.pmod(key, _INDEXES).cast("int"))
        )

    return (
        extractor.extract(adverts, keep_cols, min_sim)
        .withColumn("best", F.slice(F.sort_array(sort_keys), 1, top))
        .select(
            *keep_cols,
            "n_chunks_total",
            count.alias("n_chunks_data"),
            F.coalesce(F.try_divide(total, count), F.lit(empty_mean)).alias(
                "avg_sim_data"
            ),
            get_top_values("noun_chunks").alias("top_chunks"),
            get_top_values("sim_scores").alias("top_sims"),
        )
    )


def _filter_or_mask_chunks(
    chunks: DataFrame, min_sim: float, keep_silent: bool
) -> DataFrame:
    """Drop rows that fail ``min_sim``, or null their chunk and score if ``keep_silent`` is set."""
    if not keep_silent:
        return filter_by_similarity(chunks, min_sim)
    is_similar = meets_threshold(F.col("sim_data"), min_sim)
    masked_cols = {
        name: F.when(is_similar, F.col(name)) for name in ("noun_chunk", "sim_data")
    }
    return chunks.withColumns(masked_cols)


def chunk_counts(
    chunks: DataFrame, min_sim: float, keep_silent: bool = False
) -> DataFrame:
    """Compute the count and mean score of each advert's data-like chunk rows.

    Adverts with no data-like chunks are included only if ``keep_silent`` is set. Both metrics are
    partially aggregated before the shuffle, so a skewed id adds no extra cost.
    """
    return (
        _filter_or_mask_chunks(chunks, min_sim, keep_silent)
        .groupBy(*ADVERT_KEY)
        .agg(
            F.count("sim_data").alias("n_chunks_data"),
            F.avg("sim_data").alias("avg_sim_data"),
        )
        .withColumns(calendar_columns())
        .select(*ADVERT_KEY, "year", "month", "n_chunks_data", "avg_sim_data")
    )


def chunk_features(
    chunks: DataFrame, min_sim: float, keep_silent: bool = False
) -> DataFrame:
    """Return ``chunk_counts`` plus chunk and score arrays, sorted by descending score, then chunk.

    Duplicate chunks are run-length encoded for the shuffle and expanded only in the output row.
    That row still grows with the advert's chunk count, so classification uses ``chunk_counts``.
    """
    score, count = F.col("sim_data"), F.col("count")
    run_struct = F.struct(
        (-score).alias("rank"), "noun_chunk", score, count.cast("int").alias("times")
    )

    def expand_runs(field: str) -> Column:
        return F.flatten(
            F.transform("runs", lambda run: F.array_repeat(run[field], run.times))
        )

    return (
        _filter_or_mask_chunks(chunks, min_sim, keep_silent)
        .groupBy(*ADVERT_KEY, "noun_chunk", "sim_data")
        .agg(F.count(score).alias("count"))
        .groupBy(*ADVERT_KEY)
        .agg(
            F.sum(count).alias("n_chunks_data"),
            F.try_divide(F.sum(score * count), F.sum(count)).alias("avg_sim_data"),
            F.sort_array(F.collect_list(run_struct)).alias("runs"),
        )
        .withColumns(calendar_columns())
        .select(
            *ADVERT_KEY,
            "year",
            "month",
            "n_chunks_data",
            "avg_sim_data",
            expand_runs("noun_chunk").alias("top_chunks"),
            expand_runs("sim_data").alias("top_sims"),
        )
    )


def summarise_features_by_year(features: DataFrame) -> DataFrame:
    """Compute the feature row count and mean data-like chunk count, per year and overall."""
    return features.rollup("year").agg(
        F.count("*").alias("feature_rows"),
        F.avg("n_chunks_data").alias("mean_data_chunks"),
    )


def summarise_features_by_month(features: DataFrame) -> DataFrame:
    """Count feature rows and their data-like chunks per month."""
    return features.groupBy("year", "month").agg(
        F.count("*").alias("stored_adverts"),
        F.sum("n_chunks_data").alias("data_chunks"),
    )
