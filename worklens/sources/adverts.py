"""Reader and helpers for the multi-year advert table."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from worklens.functions.dates import calendar_columns, in_years
from worklens.settings import AVAILABLE_YEARS
from worklens.sources.schema import REQUIRED_COLUMNS, safe_cast, require_columns
from worklens.sources.tables import read_parquet

ROW_KEY = "row_key"


def compute_row_key(file_id: Column | str, row_index: Column) -> Column:
    """Compute a deterministic key for random sampling from a file identifier and a row index.

    The key distinguishes exact duplicates without a shuffle and does not depend on how Spark
    partitions the files. Consecutive rows get consecutive keys.
    """
    return F.shiftright(F.xxhash64(file_id), 1) + row_index


def _with_row_keys(df: DataFrame) -> DataFrame:
    """Add a ``row_key`` column to a DataFrame read from Parquet.

    Files are identified by their rank in path order, so moving, renaming or republishing the table
    does not affect sampling. The ranks are broadcast, and are far smaller than the file listing
    that Spark already holds.
    """
    files = sorted(df.inputFiles())
    row_index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(ROW_KEY, compute_row_key(F.lit(0).cast("long"), row_index))
    # inputFiles() includes an empty URI authority (":///"), but _metadata.file_path omits it.
    paths = [path.replace(":///", ":/", 1) for path in files]
    ranks_df = df.sparkSession.createDataFrame(
        pa.table({"path": paths, "rank": range(len(paths))})
    )
    ranks_df = F.broadcast(
        ranks_df.selectExpr("xxhash64(path) AS file_hash", "rank AS file_rank")
    )
    indexed_df = df.withColumns(
        {"file_hash": F.xxhash64("_metadata.file_path"), ROW_KEY: row_index}
    )
    row_key = compute_row_key(F.coalesce("file_rank", "file_hash"), F.col(ROW_KEY))
    return (
        indexed_df.join(ranks_df, "file_hash", "left")
        .withColumn(ROW_KEY, row_key)
        .drop(*ranks_df.columns)
    )


def read_adverts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet advert table and add a ``row_key`` to each row.

    ``date`` may be stored as a date, a timestamp or a ``yyyy-MM-dd`` string, and is cast to a date.
    """
    adverts_df = require_columns(read_parquet(spark, path), REQUIRED_COLUMNS, str(path))
    source_type = adverts_df.select("date").schema[0].dataType
    date = safe_cast(F.col("date"), source_type, DateType())
    return _with_row_keys(adverts_df).withColumn("date", date)


def filter_by_years(df: DataFrame, years: Sequence[int] = AVAILABLE_YEARS) -> DataFrame:
    """Filter to rows whose ``date`` falls in ``years`` and add ``year`` and ``month`` columns."""
    return df.filter(in_years(F.col("date"), years)).withColumns(calendar_columns())


def count_rows_per_year(df: DataFrame, year_column: str = "year") -> DataFrame:
    """Count rows per year, including a grand total row with a null year."""
    return df.rollup(year_column).agg(F.count("*").alias("rows"))
