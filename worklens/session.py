"""Helpers for configuring and isolating the caller's Spark session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Size partitions from the stored input, since no shuffle is much larger than it. Above the cap,
# shuffle blocks become too small to fetch efficiently, so it is better to let tasks spill.
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
_MAX_SHUFFLE_PARTITIONS = 2**16


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that the caller has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scale_shuffle_partitions(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count to the input size, unless it is already set."""
    partitions_by_size = min(
        input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
    )
    num_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    return session_defaults(spark, {SHUFFLE_PARTITIONS: str(num_partitions)})


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's settings but without its temporary views or functions."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Spark rejects only application-level settings, which all sessions already share.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session
