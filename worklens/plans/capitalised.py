"""The capitalised job: per-advert features, heuristic sector mapping and capitalisation rates.

It needs no census data and persists no chunk table, so it is the cheapest but least precise job.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from worklens.operators.chunks import sampled_chunks
from worklens.operators.classification import flag_by_threshold, summarise
from worklens.operators.features import TOP_CHUNKS, text_features
from worklens.operators.sectors import merge_sections, summarise_sections, with_section
from worklens.operators.valuation import (
    compute_capitalisation_band,
    compute_capitalisation_series,
    capitalised_scenario_columns,
    validate_band_scenarios,
    value_at_rates,
    with_accounts,
)
from worklens.plans.options import Inputs, JobResult, RunOptions
from worklens.plans.review import publish_charts
from worklens.plans.run import JobRun
from worklens.settings import (
    ANY_SIGNAL_RULES,
    BENCHMARK_YEAR,
    CAPITALISATION_SCENARIOS,
    Rates,
    ThresholdRules,
)
from worklens.sources.stages import YearlyStage


@dataclass(frozen=True)
class CapitalisedMethod:
    """Classification rules and capitalisation rates for the job.

    ``compact`` features keep digits and have no null means. If ``debug_fraction`` is set, all
    chunks from that fraction of adverts are also written, for manual inspection of the extraction.
    """

    rules: ThresholdRules = field(default_factory=lambda: ANY_SIGNAL_RULES)
    compact: bool = False
    top_chunks: int = TOP_CHUNKS
    debug_fraction: float = 0.0
    benchmark_year: int = BENCHMARK_YEAR
    scenarios: Mapping[str, Rates] = field(
        default_factory=lambda: CAPITALISATION_SCENARIOS
    )

    def __post_init__(self) -> None:
        validate_band_scenarios(self.scenarios)


CAPITALISED = CapitalisedMethod()
COMPACT = CapitalisedMethod(compact=True)


def run_capitalised_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    method: CapitalisedMethod = CAPITALISED,
    options: RunOptions = RunOptions(),
) -> JobResult:
    """Estimate each sector's investment from advert text at the Central rates.

    Also reports the economy-wide series for all three rate scenarios.
    """
    run = JobRun(spark, inputs, output, options)
    sectors_df = _build_sectors_with_accounts(run, method)
    valuation_df = run.publish(
        "valuation", value_at_rates(sectors_df, method.scenarios["Central"])
    )
    run.report(
        "economy series", compute_capitalisation_series(valuation_df, method.scenarios)
    )
    return run.finish(valuation_df)


def run_band_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    method: CapitalisedMethod = COMPACT,
    options: RunOptions = RunOptions(),
) -> JobResult:
    """Estimate yearly Low, Central and High investment shares of GVA from advert text."""
    run = JobRun(spark, inputs, output, options)
    band_df = compute_capitalisation_band(
        _build_sectors_with_accounts(run, method), method.scenarios
    )
    return run.finish(run.publish("band", band_df))


def _build_features_stage(run: JobRun, method: CapitalisedMethod) -> YearlyStage:
    if method.debug_fraction:
        sample_fn = partial(
            sampled_chunks, fraction=method.debug_fraction, seed=run.options.seed
        )
        run.text_stage(
            "debug_chunks",
            sample_fn,
            compact=method.compact,
            settings=sample_fn.keywords,
        )
    features_fn = partial(
        text_features,
        min_sim=method.rules.min_sim,
        top=method.top_chunks,
        empty_mean=0.0 if method.compact else None,
    )
    return run.text_stage(
        "features", features_fn, compact=method.compact, settings=features_fn.keywords
    )


def _build_sectors_with_accounts(run: JobRun, method: CapitalisedMethod) -> DataFrame:
    """Refresh the yearly stages and return the industry groups joined to their accounts."""
    accounts_df = run.accounts(method.benchmark_year)

    def categorise(features_df: DataFrame) -> DataFrame:
        # These two arrays dominate the row size, so drop them to avoid rewriting them downstream.
        return flag_by_threshold(
            features_df.drop("top_chunks", "top_sims"), method.rules
        )

    categories = run.stage(
        "categories", _build_features_stage(run, method), categorise, method.rules
    )
    occupations = run.stage("occupations", categories, summarise)
    categories_with_sections = run.stage(
        "categories_with_sections", categories, with_section
    )
    sections = run.stage("sections", categories_with_sections, summarise_sections)
    sector_accounts_df = with_accounts(
        merge_sections(sections.read(run.years)), accounts_df
    )
    if run.options.charts:
        scenario_cols = capitalised_scenario_columns(method.scenarios)
        publish_charts(
            run, occupations.read(run.years), sector_accounts_df, scenario_cols
        )
    return sector_accounts_df
