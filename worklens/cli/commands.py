"""CLI command handlers. Each builds job settings from the flags and returns the main result."""

import inspect
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from worklens.cli.flags import ParsedArgs, apply_overrides
from worklens.operators.extraction import Extractor
from worklens.plans import capitalised, design, dictionary, ingest, threshold, upkeep
from worklens.plans.options import Inputs, JobResult, RunOptions
from worklens.plans.run import load_extractor
from worklens.queries.catalogue import QUERIES
from worklens.session import scale_shuffle_partitions
from worklens.settings import ThresholdRules, VocabularyRules
from worklens.sources.adverts import read_adverts
from worklens.sources.files import Files
from worklens.sources.tables import read_table
from worklens.sources.versions import publish_table
from worklens.sources.years import resolve_years
from worklens.streaming import extraction, summaries, vocabulary
from worklens.streaming.runner import Inbox, StreamingJob


def _build_inputs(given: ParsedArgs) -> Inputs:
    return apply_overrides(
        Inputs.in_folder(given["tables"]) if "tables" in given else Inputs(), given
    )


def _build_run_options(given: ParsedArgs) -> RunOptions:
    return apply_overrides(RunOptions(), given)


def _get_years(given: ParsedArgs) -> list[int]:
    options = _build_run_options(given)
    return resolve_years(options.years, options.available_years)


def _build_extractor(spark: SparkSession, given: ParsedArgs) -> Extractor:
    return load_extractor(spark, _build_inputs(given), _build_run_options(given).target)


def auto_shuffle_partitions(
    spark: SparkSession, given: ParsedArgs
) -> AbstractContextManager[None]:
    """Scale a batch command's shuffle partitions to the larger of its input and existing output.

    A streaming query's partition count is fixed on its first run, so it is left to the user.
    """
    if "inbox" in given:
        return nullcontext()
    paths = [given.get("adverts") or given.get("tables"), given.get("output")]
    return scale_shuffle_partitions(
        spark, max(Files(spark, path).size(path) for path in paths if path)
    )


def _run_job(
    job: Callable[..., JobResult],
    preset: object,
    spark: SparkSession,
    given: ParsedArgs,
) -> DataFrame:
    method = apply_overrides(preset, given)
    return job(
        spark, _build_inputs(given), given["output"], method, _build_run_options(given)
    ).table


def _stream(
    start_job: Callable[..., StreamingJob],
    spark: SparkSession,
    given: ParsedArgs,
    *job_args: object,
) -> None:
    interval = 0 if given.get("once") else given.get("interval_seconds", 60)
    source = Inbox(given["inbox"], given.get("files_per_batch"), interval)
    with start_job(spark, source, given["output"], *job_args) as job:
        if given.get("once"):
            job.catch_up()
        else:
            job.run_forever()


def run_dictionary(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Learn a vocabulary of data work from advert text, and value the adverts that use it.

    This is the main job. Extraction is skipped for years already present in the output.
    """
    preset = dictionary.DICTIONARY_METHODS[given.get("method", "polished")]
    return _run_job(dictionary.run_dictionary_job, preset, spark, given)


def run_census(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Value data work by counting data-like chunks, persisting each stage so runs can resume."""
    return _run_job(threshold.run_census_job, threshold.CENSUS, spark, given)


def run_capitalised(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Value data work at capitalisation rates, with sectors assigned by rule instead of census."""
    return _run_job(
        capitalised.run_capitalised_job, capitalised.CAPITALISED, spark, given
    )


def run_band(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Compute yearly Low, Central and High estimates of investment as a share of value added."""
    return _run_job(capitalised.run_band_job, capitalised.COMPACT, spark, given)


def extract_packed(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Run or resume only the dictionary job's extraction stage, and show a summary per year."""
    return upkeep.resume_extraction(
        spark, _build_inputs(given), given["output"], _build_run_options(given)
    )


def extract_chunks(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Phase 1 of 2: write all scored chunks by year and date."""
    inputs = _build_inputs(given)
    output = given["output"]
    return threshold.run_extraction_phase(
        spark, inputs, output, _build_run_options(given)
    ).table


def value_chunks(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Phase 2 of 2: value the chunks stored in the output folder, without reading advert text."""
    return _run_job(threshold.run_valuation_phase, threshold.MIXED, spark, given)


def convert_csv(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Convert yearly folders of CSV files into a single typed advert table."""
    return ingest.convert_csv_adverts(
        spark, given["adverts"], given["output"], _get_years(given)
    )


def merge(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Upsert a batch of adverts into a table with one current row per advert."""
    updates = read_table(spark, given["adverts"])
    return ingest.apply_load(updates, given["load_name"], given["output"])


def make_design(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Generate test data by randomising advert dates and codes and injecting keywords into some."""
    adverts = read_adverts(spark, given["adverts"])
    return publish_table(
        design.designed_adverts(adverts, seed=_build_run_options(given).seed),
        given["output"],
    )


def stream_chunks(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Extract and write packed chunks as advert files arrive."""
    _stream(
        extraction.start_extraction,
        spark,
        given,
        _build_extractor(spark, given),
        _get_years(given),
    )
    return extraction.read_extracted(spark, given["output"])


def stream_occupations(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Update the data-intensive share per year and occupation as chunk rows arrive."""
    _stream(
        summaries.start_occupation_summary,
        spark,
        given,
        apply_overrides(ThresholdRules(), given),
    )
    return summaries.read_summary(spark, given["output"])


def stream_indicator(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Update the monthly data-intensive share as adverts arrive, using a fixed vocabulary."""

    def load_vocabulary() -> DataFrame:
        return read_table(spark, given["vocabulary"])

    job_args = (
        _build_extractor(spark, given),
        load_vocabulary,
        apply_overrides(VocabularyRules(), given),
        _get_years(given),
    )
    _stream(summaries.start_monthly_indicator, spark, given, *job_args)
    return summaries.read_summary(spark, given["output"])


def stream_vocabulary(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Update the learned vocabulary as packed chunks arrive."""
    _stream(
        vocabulary.start_vocabulary_upkeep,
        spark,
        given,
        apply_overrides(VocabularyRules(), given),
    )
    return vocabulary.read_vocabulary(spark, given["output"])


def _build_question_kwargs(
    query: Callable[..., DataFrame], given: ParsedArgs
) -> dict[str, object]:
    """Build a query's keyword arguments from the flags. Raise ValueError on unsupported flags."""
    parameters = inspect.signature(query).parameters
    flags = given.keys() - {"name", "tables", "output"}
    kwargs = {name: given[name] for name in flags & parameters.keys()}
    if "rules" in parameters:
        kwargs["rules"] = apply_overrides(parameters["rules"].default, given)
        flags -= vars(kwargs["rules"]).keys()
    if unsupported := sorted(flags - kwargs.keys()):
        raise ValueError(f"{query.__name__} has no setting {', '.join(unsupported)}")
    return kwargs


def run_query(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Run a predefined query on a folder of tables, and publish the result if --output is set."""
    query = QUERIES[given["name"]]
    result = query(spark, given["tables"], **_build_question_kwargs(query, given))
    return publish_table(result, given["output"]) if "output" in given else result


@dataclass(frozen=True)
class Command:
    """A subcommand's handler and the names of its optional and required flags."""

    run: Callable[[SparkSession, ParsedArgs], DataFrame]
    optional: Sequence[str] = ()
    required: Sequence[str] = ("output",)


_YEAR_FLAGS = ("years", "available_years")
_MODEL_FLAGS = ("tables", "stop_words", "word_vectors", "language_model", "target")
_SAMPLE_FLAGS = ("sample_fraction", "stratified", "seed")
_RESUME_FLAGS = ("force", "years_per_write", "extraction_tasks", "root")
_TEXT_FLAGS = (
    *_MODEL_FLAGS,
    "adverts",
    "advert_format",
    *_YEAR_FLAGS,
    *_SAMPLE_FLAGS,
    *_RESUME_FLAGS,
)
_LEARNING_FLAGS = ("anchors", "min_sim", "min_adverts", "min_relative_frequency")
_DICTIONARY_FLAGS = (
    "method",
    *_LEARNING_FLAGS,
    "other_minimums",
    "min_gold",
    "polish_vectors",
    "min_terms",
)
_THRESHOLD_FLAGS = ("anchors", "min_sim", "min_chunks")
_CHUNK_COUNT_FLAGS = (*_THRESHOLD_FLAGS, "keep_silent")
_RULE_FLAGS = (*_LEARNING_FLAGS, "min_terms", "min_chunks")
_ACCOUNTS_FLAGS = ("supply_use", "benchmark_year", "charts")
_MARKUP_FLAGS = ("census", "census_label_column", *_ACCOUNTS_FLAGS, "unit", "markups")
_AUDIT_FLAGS = (*_MARKUP_FLAGS, "basis", "audit_year")
_RATE_FLAGS = (
    *_THRESHOLD_FLAGS,
    "top_chunks",
    "debug_fraction",
    *_ACCOUNTS_FLAGS,
    "scenarios",
)
_MICRO_BATCH_FLAGS = ("files_per_batch", "interval_seconds", "once")
_STREAM_FLAGS = ("inbox", "output")

COMMANDS = {
    "dictionary": Command(
        run_dictionary, (*_TEXT_FLAGS, *_DICTIONARY_FLAGS, "vocabulary", *_AUDIT_FLAGS)
    ),
    "census": Command(
        run_census, (*_TEXT_FLAGS, *_CHUNK_COUNT_FLAGS, "list_chunks", *_MARKUP_FLAGS)
    ),
    "capitalised": Command(run_capitalised, (*_TEXT_FLAGS, *_RATE_FLAGS)),
    "band": Command(run_band, (*_TEXT_FLAGS, *_RATE_FLAGS)),
    "extract-packed": Command(extract_packed, _TEXT_FLAGS),
    "extract-chunks": Command(extract_chunks, _TEXT_FLAGS),
    "value-chunks": Command(
        value_chunks,
        ("tables", "root", *_YEAR_FLAGS, *_CHUNK_COUNT_FLAGS, *_AUDIT_FLAGS),
    ),
    "convert-csv": Command(convert_csv, _YEAR_FLAGS, ("adverts", "output")),
    "merge": Command(merge, (), ("adverts", "load_name", "output")),
    "design": Command(make_design, ("seed",), ("adverts", "output")),
    "stream-chunks": Command(
        stream_chunks, (*_MODEL_FLAGS, *_YEAR_FLAGS, *_MICRO_BATCH_FLAGS), _STREAM_FLAGS
    ),
    "stream-occupations": Command(
        stream_occupations, (*_THRESHOLD_FLAGS, *_MICRO_BATCH_FLAGS), _STREAM_FLAGS
    ),
    "stream-indicator": Command(
        stream_indicator,
        (*_MODEL_FLAGS, *_YEAR_FLAGS, "min_sim", "min_terms", *_MICRO_BATCH_FLAGS),
        (*_STREAM_FLAGS, "vocabulary"),
    ),
    "stream-vocabulary": Command(
        stream_vocabulary, (*_LEARNING_FLAGS, *_MICRO_BATCH_FLAGS), _STREAM_FLAGS
    ),
    "query": Command(
        run_query,
        (*_RULE_FLAGS, "language_model", "min_share", "output"),
        ("name", "tables"),
    ),
}
