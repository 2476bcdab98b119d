"""Diagnostic queries that explain the estimates and assess their robustness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from worklens.operators.attribution import (
    compute_sector_contributions,
    decompose_shift_share,
)
from worklens.operators.calibration import (
    build_chunk_lexicon,
    find_equivalent_thresholds,
)
from worklens.operators.chunks import long_chunks
from worklens.operators.classification import count_advert_term_occurrences, summarise
from worklens.operators.uncertainty import (
    compute_classifier_agreement,
    estimate_sampling_errors,
)
from worklens.operators.variants import measure_grouping_effect, group_variants
from worklens.queries.tables import Tables
from worklens.settings import CHUNK_COUNT_RULES, SMALL_INPUT_RULES, VocabularyRules
from worklens.sources.scratch import materialise


def score_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct advert chunk to show what the word model treats as data-related."""
    tables = Tables(spark, folder)
    return build_chunk_lexicon(long_chunks(tables.texts(), tables.extractor()))


def calibrate_thresholds(
    spark: SparkSession, folder: str, min_sims: Sequence[float] = (0.35, 0.45, 0.50)
) -> DataFrame:
    """Find the thresholds at which the word model matches the archive model's selectivity."""
    tables = Tables(spark, folder)
    extracted_chunks = long_chunks(tables.texts(), tables.extractor())
    return find_equivalent_thresholds(tables.chunks, extracted_chunks, min_sims)


def tag_terms(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Count vocabulary term occurrences in each archived advert to explain its classification."""
    tables = Tables(spark, folder)
    return count_advert_term_occurrences(
        tables.packed, tables.polished_vocabulary(rules), rules.min_sim
    )


def term_group_effect(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Count adverts per year that remain data-intensive after deduplicating term variants."""
    tables = Tables(spark, folder)
    variant_groups = group_variants(
        tables.vocabulary(rules), tables.word_model, tables.stop_words
    )
    return measure_grouping_effect(tables.packed, materialise(variant_groups), rules)


def method_agreement(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Measure advert-level agreement between the vocabulary and chunk-count classifiers."""
    tables = Tables(spark, folder)
    return compute_classifier_agreement(
        tables.packed, tables.vocabulary_flags(rules), CHUNK_COUNT_RULES
    )


def sector_contributions(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Compute each occupation's contribution to each sector's data-intensive share."""
    tables = Tables(spark, folder)
    return compute_sector_contributions(
        summarise(tables.vocabulary_flags(rules)), tables.weights()
    )


def intensity_decomposition(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Decompose yearly changes in data-intensive share into within-occupation and mix effects."""
    return decompose_shift_share(
        summarise(Tables(spark, folder).vocabulary_flags(rules))
    )


def valuation_errors(
    spark: SparkSession, folder: str, rules: VocabularyRules = SMALL_INPUT_RULES
) -> DataFrame:
    """Estimate standard errors of each sector's data-intensive share and investment (millions)."""
    tables = Tables(spark, folder)
    occupations = summarise(tables.vocabulary_flags(rules))
    return estimate_sampling_errors(occupations, tables.weights(), tables.accounts())
