"""Queries that learn and analyse the data-work vocabulary from the packed archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators.anchors import grow_anchors
from worklens.operators.intensity import compute_term_diffusion
from worklens.operators.league_tables import leading_terms, compute_word_cloud_weights
from worklens.operators.quality import compute_coverage, with_row_counts
from worklens.operators.sweeps import compute_revisions_after, sweep_vocabularies
from worklens.operators.variants import group_variants
from worklens.operators.vocabulary import (
    TermCounts,
    compute_advert_totals,
    count_by_anchor,
    compute_overall_frequencies,
    filter_by_gold_similarity,
    compute_relative_frequencies,
    with_gold_score,
)
from worklens.plans.upkeep import store_term_sketches
from worklens.queries.tables import Tables
from worklens.reporting import report
from worklens.settings import (
    ANCHOR_SETS,
    AVAILABLE_YEARS,
    SMALL_INPUT_RULES,
    VocabularyRules,
)
from worklens.sources.scratch import materialise, new_output_path


def term_frequency(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Count the adverts containing each data-related term across all years."""
    counts = TermCounts.of(Tables(spark, folder).packed, rules.min_sim, scopes={})
    return compute_overall_frequencies(counts)


def anchor_term_frequency(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Compute each term's frequency per anchor group relative to its overall frequency."""
    counts = count_by_anchor(Tables(spark, folder).packed, rules)
    return compute_relative_frequencies(counts, rules.anchors)


def approx_term_frequency(
    spark: SparkSession,
    folder: str,
    rules: VocabularyRules = SMALL_INPUT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Estimate advert counts per term from sketches that are stored incrementally by year."""
    output = output or new_output_path(spark, "sketches")
    return store_term_sketches(Tables(spark, folder).packed, output, rules.min_sim)


def learn_vocabulary(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Return the terms over-represented in an anchor group (by default, at least tenfold)."""
    vocabulary_df = Tables(spark, folder).vocabulary(rules)
    report("vocabulary size", vocabulary_df.count())
    return vocabulary_df


def gold_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct noun chunk by its highest gold-term similarity in ``polish_model``."""
    tables = Tables(spark, folder)
    terms_df = (
        tables.packed.select(F.explode("noun_chunks").alias("noun_chunk"))
        .dropna()
        .distinct()
    )
    return with_gold_score(terms_df, tables.polish_model)


def polish_vocabulary(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Filter the learned vocabulary to terms that are similar to a gold term."""
    tables = Tables(spark, folder)
    learned_df = tables.vocabulary(rules)
    polished_df = materialise(
        filter_by_gold_similarity(learned_df, tables.polish_model)
    )
    report(
        "vocabulary size",
        {"learned": learned_df.count(), "polished": polished_df.count()},
    )
    return polished_df


def coverage_report(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Count rows with an unparseable occupation code and adverts with any data-related term."""
    observed = with_row_counts(Tables(spark, folder).packed)
    return compute_coverage(observed, compute_advert_totals(observed.rows, rules))


def top_terms(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Return the most frequent and the most specific terms in the polished vocabulary."""
    return leading_terms(Tables(spark, folder).polished_vocabulary(rules)).select(
        "ranking",
        "position",
        "noun_chunk",
        "global_count",
        "relative_share",
        "gold_sim_score",
    )


def term_weights(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Return word cloud weights for the 100 most specific terms."""
    return compute_word_cloud_weights(Tables(spark, folder).polished_vocabulary(rules))


def vocabulary_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How vocabulary size and the intensive share depend on anchors and thresholds."""
    return sweep_vocabularies(
        Tables(spark, folder).packed, ANCHOR_SETS, (0.35, 0.50), (5, 500)
    )


def vocabulary_revision(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Compare yearly results with and without the latest year in the vocabulary's training data."""
    return compute_revisions_after(
        Tables(spark, folder).packed, AVAILABLE_YEARS[-2], rules
    )


def term_diffusion(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Measure each vocabulary term's spread beyond the anchor occupations by year."""
    tables = Tables(spark, folder)
    return compute_term_diffusion(tables.packed, tables.vocabulary(rules), rules)


def expand_anchors(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Return the anchor occupations plus all occupations discovered through their vocabulary."""
    return grow_anchors(Tables(spark, folder).packed, rules)


def group_term_variants(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Cluster synonymous vocabulary terms so that each cluster can be counted once."""
    tables = Tables(spark, folder)
    return group_variants(
        tables.vocabulary(rules), tables.word_model, tables.stop_words
    )
