"""Readers for input tables: Parquet, CSV with a header, or an upstream job's versioned output."""

from pyspark.sql import DataFrame, SparkSession

from worklens.sources.files import Files, join
from worklens.sources.versions import VersionedTable


def table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table within a folder."""
    return join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.csv`` or ``.csv.gz`` path as string columns; otherwise use ``read_parquet``."""
    return (
        _read_csv(spark, path, header=True)
        if _is_csv(path)
        else read_parquet(spark, path)
    )


def read_table_with_raw_headers(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_table``, but undo Spark's renaming of headers that differ only in case."""
    df = read_table(spark, path)
    headers = _read_csv(spark, path, header=False).first() if _is_csv(path) else None
    if headers is None:
        return df
    return df.toDF(
        *(
            raw_name or spark_name
            for raw_name, spark_name in zip(headers, df.columns, strict=True)
        )
    )


def _is_csv(path: str) -> bool:
    return str(path).rstrip("/").lower().endswith((".csv", ".csv.gz"))


def _read_csv(spark: SparkSession, path: str, header: bool) -> DataFrame:
    return spark.read.csv(str(path), header=header, multiLine=True, escape='"')


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet table, or only the latest version of a versioned table."""
    table = VersionedTable(spark, path)
    is_published = Files(spark, table.path).is_folder(table.path) and table.latest()
    return table.read() if is_published else spark.read.parquet(table.path)
