"""The dictionary job: learn a data work vocabulary from adverts, then estimate investment."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators.chunks import packed_chunks
from worklens.operators.classification import flag_by_min_adverts, summarise
from worklens.operators.league_tables import leading_terms, compute_word_cloud_weights
from worklens.operators.quality import compute_coverage, with_row_counts
from worklens.operators.sectors import allocate
from worklens.operators.valuation import (
    TOTAL_SHARE,
    markup_bounds,
    markup_scenario_columns,
    value_at_markups,
    with_accounts,
)
from worklens.operators.vocabulary import (
    count_by_anchor,
    filter_by_gold_similarity,
    select_vocabulary,
)
from worklens.operators.word_model import WordModel
from worklens.plans.options import Inputs, JobResult, Pricing, RunOptions
from worklens.plans.review import publish_charts, write_audit
from worklens.plans.run import JobRun
from worklens.settings import BROAD_ANCHORS, GOLD_TERMS, MIN_GOLD_SCORE, VocabularyRules
from worklens.sources.files import join
from worklens.sources.schema import require_columns
from worklens.sources.stages import YearlyStage
from worklens.sources.tables import read_table

PACKED_STAGE = "packed_chunks"

_GROUP_KEYS = ("min_adverts", "year")


@dataclass(frozen=True)
class DictionaryMethod:
    """Configuration for vocabulary learning and valuation.

    The gold similarity filter ("polish") keeps terms whose cosine similarity to any of
    ``gold_terms`` is at least ``min_gold``, and is skipped if that is None. ``other_minimums`` are
    extra ``rules.min_adverts`` thresholds, evaluated in the same passes over the chunks.
    """

    rules: VocabularyRules = field(default_factory=VocabularyRules)
    min_gold: float | None = None
    gold_terms: Sequence[str] = GOLD_TERMS
    pricing: Pricing = field(default_factory=Pricing)
    other_minimums: Sequence[int] = ()

    @property
    def minimums(self) -> list[int]:
        """The distinct ``min_adverts`` thresholds to evaluate, in ascending order."""
        return sorted({self.rules.min_adverts, *self.other_minimums})


POLISHED = DictionaryMethod(
    min_gold=MIN_GOLD_SCORE, pricing=Pricing(TOTAL_SHARE, unit="units")
)
STRICT = DictionaryMethod(pricing=Pricing(unit="units"))
BROAD = DictionaryMethod(VocabularyRules(BROAD_ANCHORS, min_sim=0.50, min_adverts=5))

DICTIONARY_METHODS = {"polished": POLISHED, "strict": STRICT, "broad": BROAD}


def run_packed_extraction(
    spark: SparkSession, inputs: Inputs, output: str, options: RunOptions = RunOptions()
) -> JobResult:
    """Run only the expensive extraction stage, writing packed chunks for any missing years."""
    run = JobRun(spark, inputs, output, options)
    return run.finish(_build_packed_stage(run).read(run.years))


def run_dictionary_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    method: DictionaryMethod = POLISHED,
    options: RunOptions = RunOptions(),
) -> JobResult:
    """Estimate investment from advert text per ``min_adverts``, year and industry group.

    Extraction is skipped for years already persisted. All downstream steps are recomputed because
    the vocabulary is learned across all years in the run: adding a year can change the results for
    other years, unless ``inputs.vocabulary`` supplies a fixed vocabulary.
    """
    run = JobRun(spark, inputs, output, options)
    pricing = method.pricing
    # Load the small inputs first to fail fast, before the extraction.
    accounts_df = run.accounts(pricing.benchmark_year, pricing.unit)
    weights_df = run.weights()

    packed_df = run.stored_chunks(_build_packed_stage(run))
    if inputs.vocabulary is None:
        vocabulary_df = _learn_and_publish_vocabulary(run, packed_df, method)
    else:
        vocabulary_df = read_table(spark, inputs.vocabulary)
        require_columns(vocabulary_df, ("noun_chunk", "global_count"), "the vocabulary")
    flagged_df = flag_by_min_adverts(
        packed_df, vocabulary_df, method.rules, method.minimums
    )
    occupations_df = run.publish(
        "occupations", summarise(flagged_df, (*_GROUP_KEYS, "soc4"))
    )
    sectors_df = run.publish(
        "sectors", allocate(occupations_df, weights_df, _GROUP_KEYS)
    )
    if sectors_df.isEmpty():
        raise ValueError(
            "No year has sector rows: none of the adverts' occupations has weights"
        )
    investment_df = value_at_markups(
        with_accounts(sectors_df, accounts_df),
        pricing.markups,
        pricing.basis,
        _GROUP_KEYS,
    )
    valuation_df = run.publish("valuation", investment_df)

    write_audit(
        join(run.output, "audit"),
        vocabulary=vocabulary_df,
        weights=weights_df,
        occupations=occupations_df,
        sectors=sectors_df,
        valuation=valuation_df,
        minimums=method.minimums,
        year=options.audit_year,
    )
    if options.charts:
        min_adverts = method.rules.min_adverts
        terms_df = vocabulary_df.filter(F.col("global_count") >= min_adverts)
        publish_charts(
            run,
            occupations_df.filter(F.col("min_adverts") == min_adverts),
            valuation_df.filter(F.col("min_adverts") == min_adverts),
            markup_scenario_columns(),
            markup_bounds=markup_bounds(weights_df, pricing.markups),
            leading_terms=leading_terms(terms_df),
            word_cloud=compute_word_cloud_weights(terms_df),
        )
    return run.finish(valuation_df)


def _build_packed_stage(run: JobRun) -> YearlyStage:
    return run.text_stage(PACKED_STAGE, packed_chunks, below_year=["month"])


def _learn_and_publish_vocabulary(
    run: JobRun, packed_df: DataFrame, method: DictionaryMethod
) -> DataFrame:
    """Learn and publish the vocabulary at the lowest ``min_adverts``, a superset of the others."""
    rules = replace(method.rules, min_adverts=method.minimums[0])
    size_aggs = [
        F.count_if(F.col("global_count") >= min_adverts).alias(
            f"terms_in_{min_adverts}_adverts"
        )
        for min_adverts in method.minimums
    ]
    scanned = with_row_counts(packed_df)
    counts = count_by_anchor(scanned.rows, rules)
    run.report("coverage", compute_coverage(scanned, counts.totals))
    vocabulary_df = run.publish("vocabulary", select_vocabulary(counts, rules))
    run.report("vocabulary size", vocabulary_df.agg(*size_aggs))
    if method.min_gold is None:
        return vocabulary_df

    model = WordModel(read_table(run.spark, run.inputs.path("polish_vectors")))
    filtered_df = filter_by_gold_similarity(
        vocabulary_df, model, method.min_gold, method.gold_terms
    )
    filtered_df = run.publish("polished_vocabulary", filtered_df)
    run.report("vocabulary size after the polish", filtered_df.agg(*size_aggs))
    return filtered_df
