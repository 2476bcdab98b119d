"""Utilities for starting and stopping Structured Streaming jobs."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from worklens.session import session_defaults
from worklens.sources.adverts import ROW_KEY, filter_by_years, compute_row_key
from worklens.sources.files import Files, join
from worklens.sources.schema import ADVERT_SCHEMA, REQUIRED_COLUMNS
from worklens.sources.scratch import temporary_tables

_CHECKPOINT_DIR = "checkpoints"

# State is kept for every advert ever seen, so use RocksDB to store it on disk instead of the heap.
# Disable the row count metric, which would require a read before every write.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A streaming source that polls a directory for new Parquet files.

    ``files_per_batch`` limits the micro-batch size when processing a backlog. ``interval_seconds``
    sets the trigger interval; 0 starts each micro-batch as soon as possible.
    """

    path: str
    files_per_batch: int | None = None
    interval_seconds: int = 0

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the directory as a streaming DataFrame with the given schema."""
        # Raise maxFileAge: by default Spark skips files over a week older than the newest file.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.schema(schema).parquet(str(self.path))

    def adverts(self, spark: SparkSession, years: Sequence[int]) -> DataFrame:
        """Stream the required columns and ``row_key`` for adverts dated in the given years."""
        row_key = compute_row_key(
            "_metadata.file_path", F.col("_metadata.row_index")
        ).alias(ROW_KEY)
        return filter_by_years(
            self.read(spark, ADVERT_SCHEMA).select(*REQUIRED_COLUMNS, row_key), years
        )


class StreamingJob:
    """A context manager that holds running queries, upstream first, and stops them on exit."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def catch_up(self) -> None:
        """Block until all available input has been processed and written to the sink."""
        for query in self.queries:
            query.processAllAvailable()

    def run_forever(self) -> None:
        """Block until any query terminates, raising its exception if it failed."""
        while not any(query.awaitTermination(5) for query in self.queries):
            pass

    def stop(self) -> None:
        """Stop all queries. Any in-progress micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "StreamingJob":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


def require_same_settings(
    spark: SparkSession, output: str, name: str, **settings: object
) -> None:
    """Save a query's settings on first start and raise ``ValueError`` if they differ on restart.

    This prevents its state and totals from mixing rows counted under different rules.
    """
    fs = Files(spark, output)
    path = join(output, _CHECKPOINT_DIR, f"{name}.json")
    if not fs.exists(path):
        fs.create_json(path, settings)
    saved = fs.read_json(path)
    requested = json.loads(json.dumps(settings))
    if changed := {
        key: saved.get(key) for key in requested if requested[key] != saved.get(key)
    }:
        raise ValueError(
            f"{output} was started with {changed}. Other settings need a new folder"
        )


def start_query(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    source: Inbox,
    output: str,
    name: str,
) -> StreamingQuery:
    """Start an update-mode query. ``write_batch`` must tolerate replayed micro-batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.trigger(processingTime=f"{source.interval_seconds} seconds")
    with session_defaults(df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return writer.option(
            "checkpointLocation", join(output, _CHECKPOINT_DIR, name)
        ).start()
