"""Threshold jobs: count data-related chunks per advert, allocate by census weights, apply markups.

By default, adverts with no data-related chunks are excluded from the denominator, so these jobs
report higher shares than the other methods.
"""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import SparkSession

from worklens.operators.chunks import long_chunks
from worklens.operators.classification import (
    COUNTS,
    SHARES,
    flag_by_threshold,
    summarise,
)
from worklens.operators.features import chunk_counts, chunk_features
from worklens.operators.league_tables import leading_adverts
from worklens.operators.sectors import (
    allocate,
    validate_weight_sums,
    find_sectors_without_accounts,
    fingerprint_weights,
)
from worklens.operators.valuation import (
    category_scenario_columns,
    compute_markup_scenarios,
    compute_markup_series,
    markup_scenario_columns,
    value_at_markups,
    value_categories,
    with_accounts,
)
from worklens.plans.options import Inputs, JobResult, Pricing, RunOptions
from worklens.plans.review import publish_charts, write_audit
from worklens.plans.run import JobRun
from worklens.settings import ThresholdRules
from worklens.sources.files import join
from worklens.sources.schema import require_columns
from worklens.sources.stages import YearlyStage

CHUNK_STAGE = "chunks"


@dataclass(frozen=True)
class ThresholdMethod:
    """Configuration for classifying adverts by chunk similarity and valuing the result.

    With ``keep_silent``, the denominator of each share includes every advert with at least one
    chunk, data-related or not.

    With ``list_chunks``, the stored features also list each advert's data-related chunks. No metric
    depends on these lists, and a heavily skewed id would produce one very large row.
    """

    rules: ThresholdRules = field(default_factory=ThresholdRules)
    pricing: Pricing = field(default_factory=Pricing)
    keep_silent: bool = False
    list_chunks: bool = False


CENSUS = ThresholdMethod()
MIXED = ThresholdMethod(ThresholdRules(min_sim=0.50))


def run_census_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    method: ThresholdMethod = CENSUS,
    options: RunOptions = RunOptions(),
) -> JobResult:
    """Value the three categories from advert text, at both the low and the sector markup.

    Every stage is partitioned by year. A rerun recomputes only the years and stages that are
    missing, or whose settings or upstream stage have changed.
    """
    run = JobRun(spark, inputs, output, options)
    rules = method.rules
    pricing = method.pricing
    accounts = run.accounts(pricing.benchmark_year, pricing.unit)
    weights = run.weights(strict=True)
    validate_weight_sums(weights)
    weights_hash = fingerprint_weights(weights)

    aggregate = partial(
        chunk_features if method.list_chunks else chunk_counts,
        min_sim=rules.min_sim,
        keep_silent=method.keep_silent,
    )
    chunks = _build_chunk_stage(run)
    features = run.stage(
        "features", chunks, aggregate, (aggregate.keywords, method.list_chunks)
    )
    categories = run.stage(
        "categories", features, partial(flag_by_threshold, rules=rules), rules
    )
    occupations = run.stage("occupations", categories, summarise)
    allocated = run.stage(
        "sectors", occupations, partial(allocate, weights=weights), weights_hash
    )
    sectors = allocated.read(run.years)
    require_columns(
        sectors, ("year", "sic_code", *COUNTS, *SHARES), "the sector summary"
    )

    run.report(
        "sectors without accounts", find_sectors_without_accounts(sectors, accounts)
    )
    sector_accounts = with_accounts(sectors, accounts)
    valuation = run.publish(
        "valuation", value_categories(sector_accounts, pricing.markups)
    )
    run.report("economy totals", compute_markup_series(valuation))
    if options.charts:
        publish_charts(
            run,
            occupations.read(run.years),
            valuation,
            category_scenario_columns(),
            sensitivity=compute_markup_scenarios(valuation, pricing.markups),
            leading_adverts=leading_adverts(
                chunks.read([options.audit_year]), rules.min_sim
            ),
        )
    return run.finish(valuation)


def run_extraction_phase(
    spark: SparkSession, inputs: Inputs, output: str, options: RunOptions = RunOptions()
) -> JobResult:
    """Phase one of two: write scored chunks for missing years, partitioned by year and date."""
    run = JobRun(spark, inputs, output, options)
    return run.finish(_build_chunk_stage(run).read(run.years))


def run_valuation_phase(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    method: ThresholdMethod = MIXED,
    options: RunOptions = RunOptions(),
) -> JobResult:
    """Phase two: classify, allocate and value the chunks that phase one stored in ``output``.

    This phase does not read advert text, so it is cheap to rerun with different thresholds.
    """
    run = JobRun(spark, inputs, output, options)
    rules = method.rules
    pricing = method.pricing
    chunks = run.stored_chunks(YearlyStage(spark, join(run.output, CHUNK_STAGE)))
    accounts = run.accounts(pricing.benchmark_year, pricing.unit)
    weights = run.weights()

    flagged = flag_by_threshold(
        chunk_counts(chunks, rules.min_sim, method.keep_silent), rules
    )
    occupations = run.publish("occupations", summarise(flagged))
    sectors = run.publish("sectors", allocate(occupations, weights))
    sector_accounts = with_accounts(sectors, accounts)
    valuation = run.publish(
        "valuation", value_at_markups(sector_accounts, pricing.markups, pricing.basis)
    )

    write_audit(
        join(run.output, "audit"),
        vocabulary=None,
        weights=weights,
        occupations=occupations,
        sectors=sectors,
        valuation=valuation,
        year=options.audit_year,
    )
    if options.charts:
        publish_charts(run, occupations, valuation, markup_scenario_columns())
    return run.finish(valuation)


def _build_chunk_stage(run: JobRun) -> YearlyStage:
    return run.text_stage(CHUNK_STAGE, long_chunks, below_year=["date"])
