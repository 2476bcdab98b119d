"""Running counts of adverts and of data-intensive adverts.

Each advert produces at most two events: one when first seen and one when first classified as
data-intensive. Events are deduplicated in the state store and added to the running totals, so the
cost of a micro-batch scales with its own size rather than with the full history.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from worklens.functions.codes import soc4_prefix
from worklens.functions.numbers import percent
from worklens.operators.chunks import ADVERT_KEY, filter_by_similarity
from worklens.operators.extraction import Extractor
from worklens.operators.joins import join_lookup
from worklens.operators.vocabulary import with_soc4
from worklens.settings import AVAILABLE_YEARS, ThresholdRules, VocabularyRules
from worklens.sources.adverts import ROW_KEY
from worklens.sources.files import Files, join
from worklens.sources.layout import repartition_for_extraction
from worklens.sources.schema import CHUNK_SCHEMA
from worklens.sources.versions import VersionedTable
from worklens.streaming.runner import (
    Inbox,
    StreamingJob,
    require_same_settings,
    start_query,
)
from worklens.streaming.sinks import BatchTable

_SUMMARY_TABLE = "summary"
_MONTHLY_ADVERT_KEY = ("year", "month", "job_id", "soc_2020")
_CLASSIFICATION_SCHEMA = (
    "year int, month int, job_id string, soc_2020 string, intensive boolean"
)


def read_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest counts and data-intensive share written by either job in this module."""
    return VersionedTable(spark, join(output, _SUMMARY_TABLE)).read()


def start_occupation_summary(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    rules: ThresholdRules = ThresholdRules(),
) -> StreamingJob:
    """Maintain the data-intensive share by year and occupation, however late chunk rows arrive."""
    thresholds = {"min_sim": rules.min_sim, "min_chunks": rules.min_chunks}
    require_same_settings(spark, output, _SUMMARY_TABLE, **thresholds)
    adverts = (
        filter_by_similarity(inbox.read(spark, CHUNK_SCHEMA), rules.min_sim)
        .groupBy(*ADVERT_KEY)
        .agg((F.count("*") >= rules.min_chunks).alias("intensive"))
        .withColumns({"year": F.year("date"), "soc4": soc4_prefix(F.col("soc_2020"))})
    )
    return StreamingJob(
        _start_advert_count_query(adverts, ADVERT_KEY, ("year", "soc4"), inbox, output)
    )


def start_monthly_indicator(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    extractor: Extractor,
    learn: Callable[[], DataFrame],
    rules: VocabularyRules = VocabularyRules(),
    years: Sequence[int] = AVAILABLE_YEARS,
) -> StreamingJob:
    """Maintain the monthly data-intensive share using a fixed vocabulary.

    ``learn`` is called only on first start. Its vocabulary is saved and reused, so relearning never
    revises past results. One query classifies incoming adverts and a second aggregates the results,
    deduplicating any classifications written twice after a failure.
    """
    settings = {
        "min_sim": rules.min_sim,
        "min_terms": rules.min_terms,
        "years": list(years),
    }
    require_same_settings(
        spark, output, _SUMMARY_TABLE, **settings, **extractor.settings
    )
    vocabulary_table = VersionedTable(spark, join(output, "vocabulary"))
    if vocabulary_table.latest() is None:
        vocabulary_table.publish(learn().dropDuplicates(["noun_chunk"]))
    vocabulary = vocabulary_table.read()
    classification_source = Inbox(join(output, "verdicts"))
    Files(spark, output).make_folder(classification_source.path)

    def classify_batch(adverts: DataFrame, batch_id: int) -> None:
        results = _classify_adverts(
            repartition_for_extraction(adverts), extractor, vocabulary, rules
        )
        results.write.parquet(classification_source.path, mode="append")

    classified = classification_source.read(
        spark, StructType.fromDDL(_CLASSIFICATION_SCHEMA)
    )
    return StreamingJob(
        start_query(
            inbox.adverts(spark, years), classify_batch, inbox, output, "verdicts"
        ),
        _start_advert_count_query(
            classified, _MONTHLY_ADVERT_KEY, ("year", "month"), inbox, output
        ),
    )


def _classify_adverts(
    adverts: DataFrame,
    extractor: Extractor,
    vocabulary: DataFrame,
    rules: VocabularyRules,
) -> DataFrame:
    """Return one row per advert, flagged intensive if any single row has enough distinct terms."""
    key_cols = (*_MONTHLY_ADVERT_KEY, ROW_KEY)
    chunk = F.explode_outer(F.array_distinct("noun_chunks")).alias("noun_chunk")
    chunks = extractor.extract(with_soc4(adverts), key_cols, rules.min_sim).select(
        *key_cols, chunk
    )
    terms = vocabulary.select("noun_chunk", F.lit(True).alias("is_term"))
    return (
        join_lookup(chunks, terms, ["noun_chunk"], "left")
        .groupBy(*key_cols)
        .agg((F.count("is_term") >= rules.min_terms).alias("intensive"))
        .groupBy(*_MONTHLY_ADVERT_KEY)
        .agg(F.bool_or("intensive").alias("intensive"))
    )


def _start_advert_count_query(
    adverts: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str],
    source: Inbox,
    output: str,
) -> StreamingQuery:
    """Start a query that counts distinct adverts, which may repeat and become intensive later."""
    summary_table = BatchTable(adverts.sparkSession, join(output, _SUMMARY_TABLE))
    is_intensive_event = F.col("turned_intensive")
    increments = (
        adverts.withColumn(
            "turned_intensive", F.explode(F.array(F.lit(False), "intensive"))
        )
        .dropDuplicates([*key_cols, "turned_intensive"])
        .select(
            *group_cols,
            (~is_intensive_event).cast("long").alias("total_jobs"),
            is_intensive_event.cast("long").alias("any_data_intensive_jobs"),
        )
    )

    def with_share(totals: DataFrame) -> DataFrame:
        share = percent("any_data_intensive_jobs", "total_jobs")
        return totals.withColumn("total_data_share", share)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        summary_table.add_to_totals(batch_df, batch_id, group_cols, with_share)

    return start_query(increments, update_summary, source, output, _SUMMARY_TABLE)
