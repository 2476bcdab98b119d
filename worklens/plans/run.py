"""Shared job infrastructure for reading inputs and writing stages, results and reports."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens import reporting
from worklens.operators.extraction import Extractor, PhraseExtractor, collect_stop_words
from worklens.operators.language_model import make_spacy_extractor
from worklens.operators.sampling import sample_rows, sample_strata
from worklens.operators.sectors import compute_occupation_weights
from worklens.operators.word_model import WordModel
from worklens.plans.options import Inputs, JobResult, RunOptions
from worklens.sources.accounts import read_accounts
from worklens.sources.advert_csv import read_advert_csv
from worklens.sources.adverts import ROW_KEY, filter_by_years, read_adverts
from worklens.sources.census import read_census
from worklens.sources.files import Files, join, require_path_under_root
from worklens.sources.layout import count_adverts_per_day, repartition_for_extraction
from worklens.sources.schema import ADVERT_SCHEMA
from worklens.sources.stages import YearlyStage
from worklens.sources.tables import read_table
from worklens.sources.versions import generate_timestamped_name, publish_table
from worklens.sources.years import resolve_years, find_year_folders


def load_extractor(
    spark: SparkSession, inputs: Inputs, target: str, compact: bool = False
) -> Extractor:
    """Load the configured language model, or fall back to a word-vector phrase extractor."""
    if isinstance(inputs.language_model, str):
        return make_spacy_extractor(inputs.language_model, target, compact)
    if inputs.language_model is not None:
        return inputs.language_model
    stop_words = collect_stop_words(read_table(spark, inputs.path("stop_words")))
    model = WordModel(read_table(spark, inputs.path("word_vectors")))
    return PhraseExtractor(stop_words, model, target, compact)


class JobRun:
    """Context for a single job run. Validates the years and output path before any processing."""

    def __init__(
        self, spark: SparkSession, inputs: Inputs, output: str, options: RunOptions
    ):
        if options.root is not None:
            require_path_under_root(spark, output, options.root)
        self.spark = spark
        self.inputs = inputs
        self.output = str(output)
        self.options = options
        self.years = resolve_years(options.years, options.available_years)
        self.reports: dict[str, Any] = {}
        self._rejected_files = YearlyStage(spark, join(self.output, "rejected_files"))
        self._parquet_adverts = cache(
            lambda: read_adverts(spark, inputs.path("adverts"))
        )

    def report(self, title: str, metrics: Any) -> None:
        """Log metrics and record them for the run report."""
        self.reports[title] = reporting.report(title, metrics)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a DataFrame to the run's output folder and return the stored table."""
        return publish_table(df, join(self.output, name))

    def finish(self, table: DataFrame) -> JobResult:
        """Write the run report as JSON to the output folder and return the job result."""
        path = join(self.output, "reports", f"{generate_timestamped_name()}.json")
        Files(self.spark, self.output).create_json(path, self.reports)
        return JobResult(table, self.reports)

    def text_stage(
        self,
        name: str,
        extract: Callable[[DataFrame, Extractor], DataFrame],
        *,
        below_year: Sequence[str] = (),
        compact: bool = False,
        settings: object = None,
    ) -> YearlyStage:
        """Run a text extraction stage, committing each batch of years as soon as it is extracted.

        The model is loaded once for all years. When partitioning by date, the daily row counts of a
        Parquet input are also computed once. No input is opened if all years are already stored.
        """
        inputs, options = self.inputs, self.options
        get_extractor = cache(
            lambda: load_extractor(self.spark, inputs, options.target, compact)
        )
        get_daily_counts = cache(
            lambda: count_adverts_per_day(self._adverts(self.years))
        )
        observations: list[reporting.ObservedMetrics] = []
        rows_loaded: dict[str, int] = {}

        def extract_years(years: Sequence[int]) -> DataFrame:
            daily_counts = None
            if "date" in below_year and inputs.advert_format == "parquet":
                daily_counts = {
                    day: n for day, n in get_daily_counts().items() if day.year in years
                }
            adverts = self._adverts(years)
            adverts = repartition_for_extraction(
                adverts, below_year, options.extraction_tasks, daily_counts
            )
            count_exprs = {
                str(year): F.count_if(F.col("year") == year) for year in years
            }
            observations.append(reporting.ObservedMetrics(adverts, **count_exprs))
            return extract(observations[-1].rows, get_extractor())

        model_settings = getattr(
            inputs.language_model, "settings", inputs.language_model
        )
        sources = (
            inputs.adverts,
            inputs.stop_words,
            inputs.word_vectors,
            model_settings,
        )
        sampling_settings = (
            float(options.sample_fraction),
            options.stratified,
            options.seed,
        )
        stage = YearlyStage(self.spark, join(self.output, name), below_year)
        actions = stage.refresh(
            extract_years,
            self.years,
            force=options.force,
            settings=(
                *map(str, sources),
                *sampling_settings,
                options.target,
                compact,
                settings,
            ),
            years_per_write=options.years_per_write,
            after_write=lambda: rows_loaded.update(observations.pop().figures()),
        )
        if rows_loaded:
            self.report("rows loaded", rows_loaded | {"all": sum(rows_loaded.values())})
        if rows_loaded and self._rejected_files.table.latest():
            self.report("rejected files", self._rejected_files.table.summary())
        self.report(name, actions)
        return stage

    def stage(
        self,
        name: str,
        upstream: YearlyStage,
        transform: Callable[[DataFrame], DataFrame],
        settings: object = None,
    ) -> YearlyStage:
        """Run a stage that transforms the latest version of an upstream stage, year by year."""
        stage = YearlyStage(self.spark, join(self.output, name))
        actions = stage.refresh(
            lambda years: transform(upstream.read(years)),
            self.years,
            force=self.options.force,
            settings=settings,
            after=upstream,
        )
        self.report(name, actions)
        return stage

    def stored_chunks(self, stage: YearlyStage) -> DataFrame:
        """Read the run's years from a stage. Report missing years, or raise if all are missing."""
        missing_years = sorted(set(self.years) - stage.stored().keys())
        if missing_years == self.years:
            raise ValueError(
                f"{stage.table.path} holds no chunks for any of {self.years}"
            )
        self.report("years without stored chunks", missing_years)
        return stage.read(self.years)

    def weights(self, strict: bool = False) -> DataFrame:
        """Compute and publish the census occupation weights."""
        cells = read_census(
            self.spark, self.inputs.path("census"), self.inputs.census_label_column
        )
        return self.publish("weights", compute_occupation_weights(cells, strict))

    def accounts(self, year: int, unit: str = "millions") -> DataFrame:
        """Read the national accounts for the given year."""
        return read_accounts(self.spark, self.inputs.path("supply_use"), year, unit)

    def _adverts(self, years: Sequence[int]) -> DataFrame:
        is_csv = self.inputs.advert_format == "csv"
        adverts = filter_by_years(
            self._csv_adverts(years) if is_csv else self._parquet_adverts(), years
        )
        fraction = self.options.sample_fraction
        seed = self.options.seed
        if self.options.stratified and fraction < 1:
            return sample_strata(adverts, "soc_2020", fraction, seed)
        return sample_rows(adverts, fraction, seed)

    def _csv_adverts(self, years: Sequence[int]) -> DataFrame:
        root = self.inputs.path("adverts")
        folder_years = [
            year
            for year in find_year_folders(self.spark, root, self.years)
            if year in years
        ]
        if not folder_years:
            return self.spark.createDataFrame([], ADVERT_SCHEMA).withColumn(
                ROW_KEY, F.lit(0)
            )
        csv_data = read_advert_csv(self.spark, root, folder_years)
        rejected_files = csv_data.rejected_files.withColumnRenamed(
            "folder_year", "year"
        )
        self._rejected_files.replace(rejected_files, folder_years)
        return csv_data.well_filed()
