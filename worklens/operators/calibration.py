"""Calibrate similarity thresholds. Word models have different scales, so thresholds do not transfer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.numbers import round_for_sorting, percent, format_threshold
from worklens.operators.reshaping import explode_cases

_STEPS_PER_UNIT = 1000


def build_chunk_lexicon(chunks: DataFrame) -> DataFrame:
    """Return each distinct chunk with its occurrence count and mean similarity score."""
    return chunks.groupBy("noun_chunk").agg(
        F.count("*").alias("n_uses"), F.avg("sim_data").alias("avg_sim")
    )


def compute_score_percentiles(
    chunks: DataFrame, percentiles: Sequence[int], relative_error: float = 0.0002
) -> DataFrame:
    """Compute approximate score percentiles per year, within ``relative_error`` of the true rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        "sim_data", probabilities, round(1 / relative_error)
    )
    return (
        chunks.dropna(subset="sim_data")
        .groupBy(F.year("date").alias("year"))
        .agg(F.count("*").alias("n_chunks"), quantiles.alias("sim_data"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select("year", "n_chunks", F.inline(F.arrays_zip("percentile", "sim_data")))
        .select("year", "percentile", "n_chunks", "sim_data")
    )


def find_equivalent_thresholds(
    baseline: DataFrame, candidate: DataFrame, min_sims: Sequence[float]
) -> DataFrame:
    """Map each threshold on ``baseline`` chunks to one with the same pass rate on ``candidate``.

    Picks the closest match in steps of 0.001, breaking ties by the higher threshold. Candidate
    scores are bucketed by step first, so a window partition has at most 2,001 rows.
    """
    score = F.col("sim_data")
    pass_rate_exprs = [
        percent(F.count_if(score >= min_sim), F.count("*"), 0) for min_sim in min_sims
    ]
    baseline_rates = baseline.dropna(subset="sim_data").agg(*pass_rate_exprs).first()
    cases = {
        format_threshold(min_sim): {"known_share": F.lit(rate)}
        for min_sim, rate in zip(min_sims, baseline_rates)
    }
    window = Window.partitionBy("min_sim")
    pass_rate = percent(
        F.sum("count").over(window.orderBy(F.desc("step"))), F.sum("count").over(window)
    )
    distance = round_for_sorting(F.abs(F.col("matching_share") - F.col("known_share")))
    return (
        candidate.groupBy(F.floor(score * _STEPS_PER_UNIT).alias("step"))
        .count()
        .select("step", "count", explode_cases("min_sim", cases))
        .withColumns(
            {
                "matching_min_sim": F.col("step") / _STEPS_PER_UNIT,
                "matching_share": pass_rate,
            }
        )
        .withColumn(
            "rank", F.row_number().over(window.orderBy(distance, F.desc("step")))
        )
        .filter(F.col("rank") == 1)
        .select("min_sim", "known_share", "matching_min_sim", "matching_share")
    )
