"""Streaming extraction: write the packed chunks of adverts as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators.chunks import count_scores_at_least, packed_chunks
from worklens.operators.extraction import Extractor
from worklens.settings import AVAILABLE_YEARS
from worklens.sources.files import join
from worklens.sources.layout import repartition_for_extraction
from worklens.streaming.runner import (
    Inbox,
    StreamingJob,
    require_same_settings,
    start_query,
)
from worklens.streaming.sinks import BatchTable

_TABLE = "packed_chunks"


def start_extraction(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    extractor: Extractor,
    years: Sequence[int] = AVAILABLE_YEARS,
) -> StreamingJob:
    """Start appending one packed row per advert row in ``years``, partitioned by year and month."""
    require_same_settings(
        spark, output, _TABLE, years=list(years), **extractor.settings
    )
    table = BatchTable(spark, join(output, _TABLE))

    def append_batch(adverts: DataFrame, batch_id: int) -> None:
        packed_df = packed_chunks(
            repartition_for_extraction(adverts, ["month"]), extractor
        )
        table.append(packed_df, batch_id, ("year", "month"))

    return StreamingJob(
        start_query(inbox.adverts(spark, years), append_batch, inbox, output, _TABLE)
    )


def read_extracted(spark: SparkSession, output: str) -> DataFrame:
    """Read all packed rows written so far."""
    return BatchTable(spark, join(output, _TABLE)).read()


def compute_monthly_stats(packed_df: DataFrame, min_sim: float) -> DataFrame:
    """Compute monthly counts of adverts, chunks and data-related chunks, and mean similarity."""
    chunk_count = F.sum(F.array_size("sim_scores"))
    score_sum = F.sum(
        F.aggregate("sim_scores", F.lit(0.0), lambda acc, score: acc + score)
    )
    return packed_df.groupBy("year", "month").agg(
        F.count("*").alias("stored_adverts"),
        chunk_count.alias("stored_chunks"),
        F.sum(count_scores_at_least("sim_scores", min_sim)).alias("data_chunks"),
        F.try_divide(score_sum, chunk_count).alias("mean_sim"),
    )
