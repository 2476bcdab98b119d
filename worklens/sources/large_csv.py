"""Parallel record splitting for CSV files that are too large to read in a single task.

Spark cannot split a CSV file whose quoted fields contain newlines, but it can split it into lines.
A line starts a record if it is preceded by an even number of quotes in its file. That count is a
running sum, computed within each file block and offset by the totals of the preceding blocks.

A single stray quote would corrupt every subsequent record boundary, so each line is also validated.
Files with malformed quoting are returned to the caller to be read sequentially.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.operators.joins import join_lookup
from worklens.sources.scratch import materialise, with_row_ids
from worklens.sources.years import union_all

# An RFC 4180 record: quotes enclose whole fields, and embedded quotes are escaped by doubling.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


@dataclass(frozen=True)
class CsvSplitResult:
    """The ``records`` from correctly quoted files, and the paths of the ``misquoted`` files.

    Each record has ``folder_year``, ``file``, ``text`` and ``row_id`` (its position in the file).
    """

    records: DataFrame
    misquoted: list[str]


def split_files(
    spark: SparkSession, folders: Mapping[int, str], over_bytes: int
) -> CsvSplitResult:
    """Split each year's files larger than ``over_bytes`` into records, skipping blank lines."""
    lines = _with_quote_state(_read_lines(spark, folders, over_bytes))
    misquoted_files = _find_misquoted_files(lines)
    valid_lines = _with_block_offset(
        lines.filter(~F.col("file").isin(misquoted_files)), "starts"
    )
    row_id = (F.col("earlier_starts") + F.col("starts_so_far")).alias("row_id")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_id", "line")))[
        "line"
    ]
    text = F.array_join(sorted_lines, "\n").alias("text")
    return CsvSplitResult(
        valid_lines.groupBy("folder_year", "file", row_id).agg(text), misquoted_files
    )


def _read_lines(
    spark: SparkSession, folders: Mapping[int, str], over_bytes: int
) -> DataFrame:
    """Read each ``line`` with its ``quotes`` count and a ``line_id`` increasing within a block."""
    lines = union_all(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        .filter(F.col("_metadata.file_size") > over_bytes)
        .select(
            F.lit(year).alias("folder_year"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
            F.regexp_count("value", F.lit('"')).alias("quotes"),
        )
        for year, folder in folders.items()
    )
    return with_row_ids(lines, "line_id")


def _with_block_offset(lines: DataFrame, column: str) -> DataFrame:
    """Add a column's sum over the file's preceding blocks. The window has one row per block."""
    block_total = F.sum(column)
    offset = (
        F.sum(block_total).over(Window.partitionBy("file").orderBy("block"))
        - block_total
    )
    block_offsets = lines.groupBy("file", "block").agg(
        offset.alias(f"earlier_{column}")
    )
    return join_lookup(lines, materialise(block_offsets), ["file", "block"])


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``starts`` (1 if the line starts a record) and its running sum within each block."""
    block_window = Window.partitionBy("file", "block").orderBy("line_id")
    quotes_before = (
        F.col("earlier_quotes") + F.sum("quotes").over(block_window) - F.col("quotes")
    )
    is_blank = (F.col("starts") == 1) & F.col("line").isin("", "\r")
    return materialise(
        _with_block_offset(lines, "quotes")
        .withColumn("starts", 1 - quotes_before % 2)
        .filter(~is_blank)
        .withColumn("starts_so_far", F.sum("starts").over(block_window))
    )


def _find_misquoted_files(lines: DataFrame) -> list[str]:
    """Return files with a stray or unclosed quote. Each is large, so there are few to collect."""
    starts_in_quotes = F.col("starts") == 0
    ends_in_quotes = starts_in_quotes != (F.col("quotes") % 2 == 1)
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "line", F.when(ends_in_quotes, '"')
    )
    is_valid = F.bool_and(balanced_line.rlike(_RECORD_PATTERN)) & (
        F.sum("quotes") % 2 == 0
    )
    files = lines.groupBy("file").agg(is_valid.alias("is_sound"))
    return [row.file for row in files.filter(~F.col("is_sound")).collect()]
