"""Discover more data occupations by iteratively expanding the anchors and their vocabulary."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.codes import anchor_codes, anchor_groups
from worklens.functions.numbers import ratio_meets_threshold
from worklens.operators.classification import YEARLY_ADVERT_KEY, match_vocabulary_terms
from worklens.operators.joins import join_lookup
from worklens.operators.vocabulary import (
    TermFrequencyComparison,
    explode_term_occurrences,
    add_rollup_rows,
    with_soc4,
)
from worklens.reporting import report
from worklens.settings import VocabularyRules
from worklens.sources.scratch import materialise


def grow_anchors(
    packed: DataFrame,
    rules: VocabularyRules,
    min_jobs: int = 10,
    min_fraction: float = 0.5,
) -> DataFrame:
    """Iteratively promote occupations to their own anchor groups until no more qualify.

    An occupation qualifies if it has at least ``min_jobs`` adverts and at least ``min_fraction`` of
    them are data-intensive under the current anchors' vocabulary. Returns each anchor's ``soc4``,
    the iteration that added it (``joined_round``, 0 for seed anchors) and its counts under the
    final vocabulary.

    A group's specific terms are independent of the other groups, so the chunks are counted once
    with every occupation as a candidate group. Each iteration then reads only the adverts' matches
    against the candidate terms.
    """
    soc4 = F.col("soc4")
    is_seed = soc4.isin(anchor_codes(rules.anchors))
    groups = F.when(is_seed, anchor_groups(soc4, rules.anchors)).otherwise(
        F.array(soc4)
    )
    group_terms = materialise(_find_group_specific_terms(packed, groups, rules))
    term_matches = match_vocabulary_terms(
        packed, group_terms.select("noun_chunk").distinct(), rules.min_sim
    )
    term_matches = materialise(
        term_matches.select(*YEARLY_ADVERT_KEY, "noun_chunk").distinct()
    )

    occupations = _count_adverts_per_occupation(packed, rules)
    occupations = materialise(
        occupations.withColumn("joined_round", F.when(is_seed, 0))
    )
    total_jobs = F.col("total_jobs")
    intensive_jobs = F.zeroifnull("count")
    qualifies = (total_jobs >= min_jobs) & ratio_meets_threshold(
        intensive_jobs, total_jobs, min_fraction
    )
    for iteration in itertools.count(1):
        # Safe to broadcast: there are no more anchor groups than four-digit SOC codes.
        anchors = occupations.dropna(subset="joined_round")
        current_groups = F.broadcast(
            anchors.select(F.explode(groups).alias("anchor_group"))
        )
        terms = group_terms.join(current_groups, "anchor_group", "left_semi").select(
            "noun_chunk"
        )
        intensive_adverts = (
            join_lookup(term_matches, terms, ["noun_chunk"], "left_semi")
            .groupBy(*YEARLY_ADVERT_KEY)
            .count()
            .filter(F.col("count") >= rules.min_terms)
        )
        occupations = materialise(
            occupations.join(
                intensive_adverts.groupBy("soc4").count(), "soc4", "left"
            ).select(
                "soc4",
                F.coalesce("joined_round", F.when(qualifies, iteration)).alias(
                    "joined_round"
                ),
                "total_jobs",
                intensive_jobs.alias("any_data_intensive_jobs"),
            )
        )
        num_promoted = occupations.filter(F.col("joined_round") == iteration).count()
        report(f"occupations promoted in iteration {iteration}", num_promoted)
        if not num_promoted:
            return occupations.dropna(subset="joined_round")


def _find_group_specific_terms(
    packed: DataFrame, groups: Column, rules: VocabularyRules
) -> DataFrame:
    """Return the (``noun_chunk``, ``anchor_group``) pairs where the term is specific to the group.

    There are too many groups to pivot into columns, so counts are kept per term and group, with a
    null group for all occupations. A window partition has at most one row per four-digit SOC code.
    """
    term = F.col("noun_chunk")
    group = F.col("anchor_group")
    count = F.col("count")
    group_with_rollup = F.explode(F.array_append(groups, F.lit(None).cast("string")))
    overall_count = F.max(F.when(group.isNull(), count)).over(Window.partitionBy(term))
    counts = materialise(
        add_rollup_rows(explode_term_occurrences(packed, rules.min_sim))
        .select(term, "job_id", group_with_rollup.alias("anchor_group"))
        .distinct()
        .groupBy(term, group)
        .count()
        .withColumn("overall", overall_count)
        .filter(group.isNotNull())
    )
    group_totals = counts.filter(term.isNull()).select(
        group, count.alias("group_size"), F.col("overall").alias("everyone")
    )
    comparison = TermFrequencyComparison(
        count, F.col("group_size"), F.col("overall"), F.col("everyone")
    )
    return (
        counts.join(F.broadcast(group_totals), "anchor_group")
        .filter(term.isNotNull() & comparison.meets(rules))
        .select(term, group)
    )


def _count_adverts_per_occupation(
    packed: DataFrame, rules: VocabularyRules
) -> DataFrame:
    """Count ``total_jobs`` per ``soc4``, including seed anchors that have no adverts."""
    seed_codes = F.explode(F.lit(anchor_codes(rules.anchors))).alias("soc4")
    adverts = with_soc4(packed).select(*YEARLY_ADVERT_KEY).distinct()
    return (
        adverts.withColumn("is_advert", F.lit(True))
        .unionByName(
            packed.sparkSession.range(1).select(seed_codes), allowMissingColumns=True
        )
        .groupBy("soc4")
        .agg(F.count("is_advert").alias("total_jobs"))
    )
