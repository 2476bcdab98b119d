"""Classify adverts as data-intensive and aggregate the resulting flags.

An advert's text determines whether it is data-intensive. Its category depends only on its
occupation, so a data-intensive advert outside the anchor groups has no category.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.codes import soc4_prefix
from worklens.functions.numbers import percent, meets_threshold
from worklens.operators.joins import fits_broadcast, join_lookup
from worklens.operators.vocabulary import explode_term_occurrences, with_soc4
from worklens.settings import CATEGORIES, Anchors, ThresholdRules, VocabularyRules

# Composite key of an advert in vocabulary-based classification. Nulls compare as equal.
YEARLY_ADVERT_KEY = ("year", "job_id", "soc_2020", "soc4")

FLAGS = (*CATEGORIES, "any_data_intensive")
COUNTS = ("total_jobs", *(f"{flag}_jobs" for flag in FLAGS))
CATEGORY_SHARES = tuple(f"{category}_share" for category in CATEGORIES)
SHARES = (*CATEGORY_SHARES, "total_data_share")


def build_flag_columns(is_intensive: Column, anchors: Anchors) -> dict[str, Column]:
    """Build the four 0/1 flag expressions for adverts with a ``soc4`` column."""
    flags = {
        category: is_intensive & F.col("soc4").isin(list(anchors.get(category, ())))
        for category in CATEGORIES
    }
    flags["any_data_intensive"] = is_intensive
    return {name: F.when(flag, 1).otherwise(0) for name, flag in flags.items()}


def with_flags(adverts: DataFrame, is_intensive: Column, anchors: Anchors) -> DataFrame:
    """Add the columns from ``build_flag_columns`` to adverts."""
    return adverts.withColumns(build_flag_columns(is_intensive, anchors))


def flag_by_threshold(features: DataFrame, rules: ThresholdRules) -> DataFrame:
    """Add ``soc4`` and the flag columns, classifying adverts by ``n_chunks_data``."""
    adverts = features.withColumn("soc4", soc4_prefix(F.col("soc_2020")))
    return with_flags(
        adverts, F.col("n_chunks_data") >= rules.min_chunks, rules.anchors
    )


def match_vocabulary_terms(
    packed: DataFrame, vocabulary: DataFrame, min_sim: float
) -> DataFrame:
    """Join term occurrences that meet ``min_sim`` to a materialised vocabulary."""
    return join_lookup(
        explode_term_occurrences(packed, min_sim), vocabulary, ["noun_chunk"]
    )


def count_advert_term_occurrences(
    packed: DataFrame, vocabulary: DataFrame, min_sim: float
) -> DataFrame:
    """Count occurrences per advert and matched vocabulary term."""
    occurrences = match_vocabulary_terms(
        packed, vocabulary.select("noun_chunk"), min_sim
    )
    return occurrences.groupBy(*YEARLY_ADVERT_KEY, "noun_chunk").agg(
        F.count("*").alias("n_uses")
    )


def count_terms(
    packed: DataFrame,
    vocabulary: DataFrame,
    min_sim: float,
    subsets: Mapping[str, Column],
) -> DataFrame:
    """Count distinct vocabulary terms per advert, with one count column per subset.

    Each subset is a predicate on the output of ``match_vocabulary_terms``, so several vocabularies
    or thresholds can be evaluated in one pass. Adverts with no matches are kept with zero counts.
    """
    predicates = {
        name: F.isnotnull("noun_chunk") & condition
        for name, condition in subsets.items()
    }
    return (
        _match_terms_keeping_all_adverts(packed, vocabulary, min_sim)
        .groupBy(*YEARLY_ADVERT_KEY, "noun_chunk")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in predicates.items()
            )
        )
        .groupBy(*YEARLY_ADVERT_KEY)
        .agg(*(F.count_if(name).alias(name) for name in subsets))
    )


def _match_terms_keeping_all_adverts(
    packed: DataFrame, vocabulary: DataFrame, min_sim: float
) -> DataFrame:
    """Match vocabulary terms, adding null-term rows so every advert has at least one row.

    A broadcast vocabulary needs one scan. A shuffle join uses a second scan to add the null-term
    rows, which keeps them out of the join's shuffle.
    """
    adverts = with_soc4(packed)
    if not fits_broadcast(vocabulary):
        occurrences = match_vocabulary_terms(packed, vocabulary, min_sim)
        return occurrences.unionByName(
            adverts.select(*YEARLY_ADVERT_KEY), allowMissingColumns=True
        )
    scores = adverts.select(
        "*", F.posexplode_outer("sim_scores").alias("index", "sim_data")
    )
    is_first = F.zeroifnull("index") == 0
    is_similar = meets_threshold(F.col("sim_data"), min_sim)
    join_condition = F.when(is_similar, F.get("noun_chunks", "index")) == F.col(
        "noun_chunk"
    )
    matched = scores.filter(is_first | is_similar).join(
        F.broadcast(vocabulary), join_condition, "left"
    )
    return matched.filter(is_first | F.isnotnull("noun_chunk"))


def count_terms_per_vocabulary(
    packed: DataFrame, vocabularies: DataFrame, cases: Mapping[str, VocabularyRules]
) -> DataFrame:
    """Apply ``count_terms`` to the output of ``learn_vocabularies``, with one count per case."""
    subsets = {
        name: F.col(name) & (F.col("sim_data") >= rules.min_sim)
        for name, rules in cases.items()
    }
    lowest_min_sim = min(rules.min_sim for rules in cases.values())
    return count_terms(packed, vocabularies, lowest_min_sim, subsets)


def flag_by_vocabulary(
    packed: DataFrame, vocabulary: DataFrame, rules: VocabularyRules
) -> DataFrame:
    """Return ``unique_data_terms`` and the flags for each advert with a valid SOC code."""
    adverts = count_terms(
        packed, vocabulary, rules.min_sim, {"unique_data_terms": F.lit(True)}
    )
    return with_flags(
        adverts, F.col("unique_data_terms") >= rules.min_terms, rules.anchors
    )


def flag_by_min_adverts(
    packed: DataFrame,
    vocabulary: DataFrame,
    rules: VocabularyRules,
    thresholds: Sequence[int],
) -> DataFrame:
    """Flag adverts for each ``min_adverts`` threshold, using terms at least that frequent."""
    subsets = {
        f"terms_{threshold}": F.col("global_count") >= threshold
        for threshold in thresholds
    }
    cases = [
        F.struct(
            F.lit(threshold).alias("min_adverts"),
            F.col(name).alias("unique_data_terms"),
        )
        for threshold, name in zip(dict.fromkeys(thresholds), subsets)
    ]
    adverts = count_terms(packed, vocabulary, rules.min_sim, subsets)
    adverts = adverts.select(*YEARLY_ADVERT_KEY, F.inline(F.array(*cases)))
    return with_flags(
        adverts, F.col("unique_data_terms") >= rules.min_terms, rules.anchors
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add each flag's count as a percentage of ``total_jobs``, or 0 if there are no jobs."""
    shares = {
        share: percent(count, "total_jobs", 0)
        for share, count in zip(SHARES, COUNTS[1:])
    }
    return counts.withColumns(shares)


def summarise(flagged: DataFrame, by: Sequence[str] = ("year", "soc4")) -> DataFrame:
    """Aggregate flagged adverts into counts and shares, per year and occupation by default."""
    sums = [F.sum(flag).alias(f"{flag}_jobs") for flag in FLAGS]
    return with_shares(
        flagged.groupBy(*by).agg(F.count("*").alias("total_jobs"), *sums)
    )
