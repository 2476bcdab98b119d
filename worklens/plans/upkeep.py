"""Stage maintenance: resume extraction, overwrite year partitions and compare versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators.classification import summarise
from worklens.operators.features import chunk_features
from worklens.operators.reshaping import union_with_label
from worklens.operators.sketches import estimate_term_counts, build_yearly_term_sketches
from worklens.plans.dictionary import PACKED_STAGE, run_packed_extraction
from worklens.plans.options import Inputs, RunOptions
from worklens.reporting import report
from worklens.sources.adverts import filter_by_years
from worklens.sources.layout import repartition_for_write
from worklens.sources.stages import WRITTEN, YearlyStage
from worklens.sources.versions import VersionedTable


def resume_extraction(
    spark: SparkSession, inputs: Inputs, output: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Resume packed chunk extraction in ``output`` and return each year's action and stored counts.

    The ``action`` is "skipped" for a year that was already complete, "extracted" for one that was
    incomplete or not started, and "empty" for one with no adverts.
    """
    result = run_packed_extraction(spark, inputs, output, options)
    year_structs = []
    for year, action in result.reports[PACKED_STAGE].items():
        chunk_count = F.when(F.col("year") == year, F.array_size("sim_scores"))
        year_structs.append(
            F.struct(
                F.lit(year).alias("year"),
                F.lit("extracted" if action == WRITTEN else action).alias("action"),
                F.count(chunk_count).alias("stored_adverts"),
                F.zeroifnull(F.sum(chunk_count)).alias("stored_chunks"),
            )
        )
    return result.table.agg(F.array(*year_structs).alias("years")).select(
        F.inline("years")
    )


def store_features(
    chunks: DataFrame, path: str, min_sim: float, years: Sequence[int] | None = None
) -> DataFrame:
    """Write chunk features partitioned by year and month, and return the full stored table.

    If ``years`` is given, only those year partitions are overwritten, each in full, and other
    years' files are left untouched. Otherwise the whole table is overwritten.
    """
    stage = YearlyStage(chunks.sparkSession, path, below_year=["month"])
    features = chunk_features(
        chunks if years is None else filter_by_years(chunks, years), min_sim
    )
    report(
        "feature rows written",
        stage.replace(repartition_for_write(features, ["month"]), years),
    )
    return stage.read()


def store_term_sketches(
    packed: DataFrame, path: str, min_sim: float, years: Sequence[int] | None = None
) -> DataFrame:
    """Write a sketch per term and year, then estimate adverts per term from all stored sketches.

    If ``years`` is given, only those years are read and sketched, so a new year can be added
    incrementally without recounting the others.
    """
    stage = YearlyStage(packed.sparkSession, path)
    report(
        "sketches written",
        stage.replace(build_yearly_term_sketches(packed, min_sim), years),
    )
    return estimate_term_counts(stage.read())


def compare_last_two_versions(spark: SparkSession, path: str) -> DataFrame:
    """Return yearly counts for the last two versions of an advert flags table.

    The ``reading`` column labels each version as "latest" or "previous".
    """
    table = VersionedTable(spark, path)
    versions = union_with_label(
        "reading", {"latest": table.read(), "previous": table.read(back=1)}
    )
    keys = ("reading", "year")
    return summarise(versions, keys).select(
        *keys, "total_jobs", "any_data_intensive_jobs"
    )
