"""Top-ranked occupations, terms and adverts of a run, for manual review and charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.text import replace_line_breaks
from worklens.operators.chunks import ADVERT_KEY
from worklens.operators.features import chunk_counts, chunk_features
from worklens.operators.ranking import desc_rounded, nulls_last, top_k, top_k_per_group
from worklens.operators.reshaping import explode_cases, union_with_label
from worklens.operators.sectors import sum_weights_by_occupation
from worklens.sources.scratch import materialise


def leading_occupations(occupations: DataFrame, k: int = 20) -> DataFrame:
    """Return each year's top ``k`` occupations by share and by volume, labelled by ``ranking``."""
    rankings = {
        "share": {"sort_key": desc_rounded("total_data_share")},
        "volume": {"sort_key": -F.col("any_data_intensive_jobs").cast("double")},
    }
    exploded = occupations.select(explode_cases("ranking", rankings), "*")
    sort_keys = [F.col("sort_key"), nulls_last("soc4")]
    return top_k_per_group(exploded, ["ranking", "year"], sort_keys, k).drop("sort_key")


def leading_terms(
    vocabulary: DataFrame, volume_k: int = 30, specificity_k: int = 50
) -> DataFrame:
    """Return the most frequent and most specific terms, labelled by ``ranking``."""
    term = F.col("noun_chunk")
    rankings = {
        "volume": top_k(vocabulary, [-F.col("global_count"), term], volume_k),
        "specificity": top_k(
            vocabulary, [desc_rounded("relative_share"), term], specificity_k
        ),
    }
    return union_with_label("ranking", rankings)


def compute_word_cloud_weights(vocabulary: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most specific terms, deduplicated after replacing line breaks."""
    terms = vocabulary.groupBy(replace_line_breaks(F.col("noun_chunk")).alias("term"))
    weights = terms.agg(F.max("relative_share").alias("weight"))
    return top_k(weights, [desc_rounded("weight"), F.col("term")], k)


def leading_adverts(chunks: DataFrame, min_sim: float, k: int = 10) -> DataFrame:
    """Return the top ``k`` adverts by mean data-like chunk score, along with those chunks.

    Ranking uses only aggregates, so chunk lists are collected only for the top ``k`` adverts.
    """
    sort_keys = [
        desc_rounded("avg_sim_data"),
        *map(nulls_last, ("job_id", "date", "soc_2020")),
    ]
    advert_key = F.struct(*ADVERT_KEY)
    top_adverts = top_k(chunk_counts(chunks, min_sim), sort_keys, k)
    top_keys = F.broadcast(
        materialise(top_adverts.select("position", advert_key.alias("winner")))
    )
    matched_chunks = chunks.join(top_keys, advert_key == F.col("winner"), "left_semi")
    features = chunk_features(matched_chunks, min_sim)
    return features.join(top_keys, advert_key == F.col("winner")).drop("winner")


def get_extreme_weight_sums(weights: DataFrame, k: int = 20) -> DataFrame:
    """Return the top and bottom ``k`` occupations by total weight, labelled by ``side``."""
    sums = sum_weights_by_occupation(weights)
    total = F.col("sum_weight")
    code = F.col("soc4")
    rankings = {
        "highest": top_k(sums, [-total, code], k),
        "lowest": top_k(sums, [total, code], k),
    }
    return union_with_label("side", rankings)
