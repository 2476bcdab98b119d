"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.reporting import report
from worklens.sources.files import Files, join

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_local_folders: dict[str, str] = {}
_scratch_folders: dict[tuple[str, str], str] = {}
_scoped_tables: ContextVar[list[str] | None] = ContextVar(
    "tables_of_block", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    if sc.applicationId not in _local_folders:
        _local_folders[sc.applicationId] = tempfile.mkdtemp(prefix="worklens-")
    return _local_folders[sc.applicationId]


def new_output_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder, for use when no output path is specified."""
    folder = join(get_shared_folder(spark), f"worklens-{label}-{uuid.uuid4().hex}")
    report("output folder", folder)
    return folder


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder within the shared folder. It is deleted on exit."""
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = Files(spark, parent).make_temporary_folder(parent)
    return _scratch_folders[cache_key]


def materialise(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared folder and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage and allows column
    pruning downstream. It is deleted when the enclosing ``temporary_tables`` block exits, or
    otherwise when the application ends.
    """
    return _store(frame, _new_table_path(frame.sparkSession))


def materialise_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build`` and delete its intermediate tables."""
    path = _new_table_path(spark)
    with temporary_tables(spark):
        return _store(build(), path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables materialised within the block and delete them on exit."""
    table_paths: list[str] = []
    token = _scoped_tables.set(table_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in table_paths:
            Files(spark, path).remove_own(path)


def with_row_ids(frame: DataFrame, name: str = "row_id") -> DataFrame:
    """Add unique row IDs and materialise the result so they stay stable across task retries."""
    return materialise(frame.withColumn(name, F.monotonically_increasing_id()))


def _new_table_path(spark: SparkSession) -> str:
    path = join(get_scratch_folder(spark), uuid.uuid4().hex)
    if (table_paths := _scoped_tables.get()) is not None:
        table_paths.append(path)
    return path


def _store(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
