"""Compare the headline figures of all six methods on the same adverts, using one extraction."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.codes import soc4_prefix
from worklens.operators.chunks import ADVERT_KEY, count_scores_at_least
from worklens.operators.classification import (
    count_terms_per_vocabulary,
    flag_by_threshold,
    build_flag_columns,
    summarise,
)
from worklens.operators.extraction import Extractor
from worklens.operators.reshaping import explode_cases, union_with_label
from worklens.operators.sectors import (
    allocate,
    merge_sections,
    compute_occupation_weights,
    summarise_sections,
    with_section,
)
from worklens.operators.valuation import (
    sum_over_sectors,
    value_at_markups,
    value_at_rates,
    with_accounts,
)
from worklens.operators.vocabulary import learn_vocabularies, with_gold_score
from worklens.operators.word_model import WordModel
from worklens.plans.capitalised import CAPITALISED
from worklens.plans.dictionary import DICTIONARY_METHODS, DictionaryMethod
from worklens.plans.threshold import CENSUS, MIXED, ThresholdMethod
from worklens.sources.scratch import materialise

THRESHOLD_METHODS = {"census": CENSUS, "threshold": MIXED}

_METHOD_GROUP_KEYS = ("method", "year", "soc4")


def compare_all_methods(
    adverts_df: DataFrame,
    extractor: Extractor,
    gold_model: WordModel,
    census_cells_df: DataFrame,
    accounts_df: DataFrame,
    min_adverts: int,
) -> DataFrame:
    """Return investment and GVA (in the accounts' unit) and their ratio per ``method`` and year.

    Each method uses its own rules, except that ``min_adverts`` applies to all vocabularies.
    """
    census_methods = {**DICTIONARY_METHODS, **THRESHOLD_METHODS}
    packed_df = _materialize_shared_chunks(
        adverts_df, extractor, min(m.rules.min_sim for m in census_methods.values())
    )
    vocabulary_summary_df = _summarise_vocabulary_methods(
        packed_df, gold_model, DICTIONARY_METHODS, min_adverts
    )
    occupations_df = materialise(
        vocabulary_summary_df.unionByName(
            _summarise_threshold_methods(packed_df, THRESHOLD_METHODS)
        )
    )

    weights_df = materialise(compute_occupation_weights(census_cells_df))
    strict_weights_df = compute_occupation_weights(census_cells_df, strict=True)
    accounts_df = materialise(accounts_df)

    investment_by_method = {}
    for name, method in census_methods.items():
        summary_df = occupations_df.filter(F.col("method") == name)
        sectors_df = allocate(
            summary_df, strict_weights_df if method is CENSUS else weights_df
        )
        sector_accounts_df = with_accounts(sectors_df, accounts_df)
        pricing = method.pricing
        valuation_df = value_at_markups(
            sector_accounts_df, pricing.markups, pricing.basis
        )
        investment_by_method[name] = _select_investment(
            valuation_df, "total_investment_sector"
        )

    sections_df = summarise_sections(
        with_section(flag_by_threshold(packed_df, CAPITALISED.rules))
    )
    valuation_df = value_at_rates(
        with_accounts(merge_sections(sections_df), accounts_df)
    )
    investment_by_method["capitalised"] = _select_investment(
        valuation_df, "total_data_investment"
    )
    return sum_over_sectors(
        union_with_label("method", investment_by_method), ("method", "year")
    )


def _select_investment(valuation_df: DataFrame, column: str) -> DataFrame:
    return valuation_df.select(
        "year", "gva_basic_prices", F.col(column).alias("investment")
    )


def _materialize_shared_chunks(
    adverts_df: DataFrame, extractor: Extractor, min_sim: float
) -> DataFrame:
    """Materialise packed chunks scoring at least ``min_sim`` and the capitalised method's count."""
    key_cols = [*ADVERT_KEY, "year"]
    entries = F.arrays_zip("noun_chunks", "sim_scores")
    return materialise(
        extractor.extract(adverts_df, key_cols, CAPITALISED.rules.min_sim)
        .withColumn(
            "strong", F.filter(entries, lambda entry: entry.sim_scores >= min_sim)
        )
        .withColumn("n_chunks_data", F.array_size("sim_scores"))
        .select(*key_cols, "n_chunks_data", "strong.noun_chunks", "strong.sim_scores")
    )


def _summarise_vocabulary_methods(
    packed_df: DataFrame,
    gold_model: WordModel,
    methods: Mapping[str, DictionaryMethod],
    min_adverts: int,
) -> DataFrame:
    cases = {
        name: replace(m.rules, min_adverts=min_adverts) for name, m in methods.items()
    }
    gold_filters = {
        name: F.col(name) & (F.col("gold_sim_score") >= method.min_gold)
        for name, method in methods.items()
        if method.min_gold is not None
    }
    vocabularies_df = with_gold_score(learn_vocabularies(packed_df, cases), gold_model)
    adverts_df = count_terms_per_vocabulary(
        packed_df, materialise(vocabularies_df.withColumns(gold_filters)), cases
    )
    flags = {
        name: build_flag_columns(F.col(name) >= rules.min_terms, rules.anchors)
        for name, rules in cases.items()
    }
    return summarise(
        adverts_df.select("year", "soc4", explode_cases("method", flags)),
        _METHOD_GROUP_KEYS,
    )


def _summarise_threshold_methods(
    packed_df: DataFrame, methods: Mapping[str, ThresholdMethod]
) -> DataFrame:
    cases = {name: method.rules for name, method in methods.items()}
    hit_counts = [
        F.sum(count_scores_at_least("sim_scores", r.min_sim)).alias(name)
        for name, r in cases.items()
    ]
    flags = {
        name: {
            "hits": F.col(name),
            **build_flag_columns(F.col(name) >= rules.min_chunks, rules.anchors),
        }
        for name, rules in cases.items()
    }
    flagged_df = (
        packed_df.groupBy(*ADVERT_KEY, "year")
        .agg(*hit_counts)
        .withColumn("soc4", soc4_prefix(F.col("soc_2020")))
        .select("year", "soc4", explode_cases("method", flags))
    )
    return summarise(flagged_df.filter(F.col("hits") > 0), _METHOD_GROUP_KEYS)
