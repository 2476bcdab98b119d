"""Share of data-intensive adverts over time and by area, and the equivalent for other concepts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.codes import anchor_codes
from worklens.functions.dates import month_number
from worklens.functions.numbers import percent
from worklens.operators.chunks import count_scores_at_least
from worklens.operators.classification import (
    YEARLY_ADVERT_KEY,
    summarise,
    match_vocabulary_terms,
)
from worklens.operators.extraction import Extractor, PhraseExtractor
from worklens.operators.reshaping import explode_cases
from worklens.operators.sampling import sample_rows
from worklens.operators.vocabulary import with_soc4
from worklens.settings import SEED, ThresholdRules, VocabularyRules
from worklens.sources.years import union_all

_JOBS = "total_jobs"
_INTENSIVE = "any_data_intensive_jobs"


def _is_intensive(rules: ThresholdRules, scores_col: str = "sim_scores") -> Column:
    return count_scores_at_least(scores_col, rules.min_sim) >= rules.min_chunks


def compute_yearly_trend(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the yearly data-intensive share for each ``basis`` summary, as a ratio of sums."""
    sums = [F.sum(name).cast("double").alias(name) for name in (_JOBS, _INTENSIVE)]
    totals = union_all(
        summary.groupBy(F.lit(basis).alias("basis"), "year").agg(*sums)
        for basis, summary in summaries.items()
    )
    return totals.withColumn("data_intensive_share", percent(_INTENSIVE, _JOBS))


def compute_monthly_series(flagged: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute each occupation's share per month and over a trailing window of calendar months."""
    trailing_window = (
        Window.partitionBy("soc4")
        .orderBy(month_number(F.col("year"), F.col("month")))
        .rangeBetween(1 - trailing_months, 0)
    )
    trailing_share = percent(
        F.sum(_INTENSIVE).over(trailing_window), F.sum(_JOBS).over(trailing_window)
    )
    group_cols = ("soc4", "year", "month")
    return summarise(flagged, group_cols).select(
        *group_cols,
        _JOBS,
        _INTENSIVE,
        "total_data_share",
        trailing_share.alias("trailing_share"),
    )


def compute_intensity_by_area(
    adverts: DataFrame, extractor: Extractor, rules: ThresholdRules
) -> DataFrame:
    """Compute the yearly data-intensive share by district, by region and overall in one pass."""
    levels = {
        "district": {"area": F.col("region_lad_value")},
        "region": {"area": F.col("region")},
        "all": {"area": F.lit(None).cast("string")},
    }
    share = F.col("total_data_share")
    national_share = F.max(F.when(F.col("area_level") == "all", share)).over(
        Window.partitionBy("year")
    )
    return (
        extractor.extract(
            adverts, ["year", "region_lad_value", "region"], rules.min_sim
        )
        .withColumn("intensive", _is_intensive(rules))
        .select("year", "intensive", explode_cases("area_level", levels))
        .groupBy("year", "area_level", "area")
        .agg(F.count("*").alias(_JOBS), F.count_if("intensive").alias(_INTENSIVE))
        .withColumn("total_data_share", percent(_INTENSIVE, _JOBS))
        .withColumn("relative_to_all", F.try_divide(share, national_share))
    )


def compute_intensity_by_concept(
    adverts: DataFrame,
    extractor: PhraseExtractor,
    targets: Sequence[str],
    rules: ThresholdRules,
) -> DataFrame:
    """Compute the yearly share of intensive advert rows for each target word in one pass."""
    targets_by_col = {f"scores_{index}": target for index, target in enumerate(targets)}
    cases = {
        target: {"intensive": _is_intensive(rules, name)}
        for name, target in targets_by_col.items()
    }
    return (
        extractor.extract_for(adverts, ["year"], targets_by_col, rules.min_sim)
        .select("year", explode_cases("target", cases))
        .groupBy("target", "year")
        .agg(F.count("*").alias(_JOBS), F.count_if("intensive").alias("intensive_jobs"))
        .withColumn("intensive_share", percent("intensive_jobs", _JOBS))
    )


def estimate_from_sample(
    adverts: DataFrame,
    extractor: Extractor,
    rules: ThresholdRules,
    fraction: float,
    seed: int = SEED,
) -> DataFrame:
    """Return each year's exact row count and its data-intensive share estimated from a sample."""
    sample = extractor.extract(
        sample_rows(adverts, fraction, seed), ["year"], rules.min_sim
    )
    flagged_sample = sample.select("year", _is_intensive(rules).alias("intensive"))
    is_intensive = F.col("intensive")
    return (
        adverts.select("year")
        .unionByName(flagged_sample, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            F.count_if(is_intensive.isNull()).alias(_JOBS),
            F.count(is_intensive).alias("sampled_jobs"),
            percent(F.count_if(is_intensive), F.count(is_intensive)).alias(
                "estimated_share"
            ),
        )
    )


def compute_term_diffusion(
    packed: DataFrame, vocabulary: DataFrame, rules: VocabularyRules
) -> DataFrame:
    """Count the adverts, non-anchor adverts and occupations that use each term per year."""
    adverts = with_soc4(packed).select(*YEARLY_ADVERT_KEY).distinct()
    yearly_totals = adverts.groupBy("year").agg(F.count("*").alias("all_adverts"))
    is_non_anchor = ~F.col("soc4").isin(anchor_codes(rules.anchors))
    return (
        match_vocabulary_terms(packed, vocabulary, rules.min_sim)
        .select("noun_chunk", *YEARLY_ADVERT_KEY)
        .distinct()
        .groupBy("noun_chunk", "year", "soc4")
        .count()
        .groupBy("noun_chunk", "year")
        .agg(
            F.sum("count").alias("n_adverts"),
            F.sum(F.when(is_non_anchor, F.col("count")).otherwise(0)).alias(
                "outside_anchors"
            ),
            F.count("*").alias("n_occupations"),
        )
        .join(F.broadcast(yearly_totals), "year")
        .select(
            "noun_chunk",
            "year",
            "n_adverts",
            "outside_anchors",
            "n_occupations",
            (F.col("n_adverts") * 1000.0 / F.col("all_adverts")).alias("per_thousand"),
        )
    )
