"""Reader for advert CSV files, stored in one folder per year, whose headers vary by file.

Spark's CSV reader applies one header to all files, which would silently misalign columns. Instead,
it is used only to find record boundaries, and fields are then split in one pass regardless of their
number. Each record is joined to the column positions derived from its own file's header.

Fields can contain line breaks, so Spark reads each file in a single task. Files large enough to
cause stragglers are split into records first; see ``worklens.sources.large_csv``. Parsed records
are materialised as Parquet, which distributes downstream work evenly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from worklens.functions.codes import string_array_literal
from worklens.functions.text import upper_case
from worklens.operators.joins import join_lookup
from worklens.reporting import report
from worklens.session import session_defaults
from worklens.settings import AVAILABLE_YEARS
from worklens.sources.adverts import ROW_KEY, compute_row_key
from worklens.sources.files import Files
from worklens.sources.large_csv import split_files
from worklens.sources.schema import ADVERT_SCHEMA, REQUIRED_COLUMNS, safe_cast
from worklens.sources.scratch import materialise
from worklens.sources.years import union_all, find_year_folders

# Input files can be very small. By default, a task would read only 32 and write a tiny output file.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128KB"}

# Splitting a file costs several times as much as parsing it, so it is only worthwhile for a large
# file that is also several times the average input size per core.
_MIN_SPLIT_BYTES = 2**30
_SPLIT_SKEW_FACTOR = 4

# Set lineSep to LF, because Spark's CRLF auto-detection also rewrites line breaks in quoted fields.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "inputBufferSize": "65536",
    "multiLine": "true",
}

# Spark exposes a record's raw text, including quotes, only if it does not match the schema. Force
# records into the corrupt record column by expecting a single date in a format no text file uses.
_RAW_RECORD_SCHEMA = "misfit date, text string"
_FORCE_CORRUPT_RECORD_OPTIONS = {
    "columnNameOfCorruptRecord": "text",
    "dateFormat": "'\0'yyyy",
    "enableDateTimeParsingFallback": "false",
}

# Matches a field and its trailing comma: either a correctly quoted value or any text up to a comma.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"(?=,)|[^,]*+),'


@dataclass(frozen=True)
class CsvAdverts:
    """The result of parsing a set of CSV folders.

    ``records`` has the full advert schema plus ``folder_year`` and ``row_key``. ``rejected_files``
    lists the files skipped for lacking required columns, along with the missing column names.
    """

    records: DataFrame
    rejected_files: DataFrame

    def with_text(self) -> DataFrame:
        """Return records with non-null ``full_text``, including whitespace-only values."""
        return self.records.filter(F.col("full_text").isNotNull())

    def well_filed(self) -> DataFrame:
        """Return records with non-null ``full_text`` whose ``date`` falls in ``folder_year``."""
        return self.with_text().filter(F.year("date") == F.col("folder_year"))


def read_advert_csv(
    spark: SparkSession,
    root: str,
    years: Sequence[int] = AVAILABLE_YEARS,
    split_over_bytes: int | None = None,
) -> CsvAdverts:
    """Parse the CSV folders for the given years into typed rows.

    Columns are matched by name, case-insensitively. Quoted fields may contain commas, line breaks
    and doubled quotes. Backslashes are literal and whitespace is preserved. Empty and missing
    fields become null.

    Files larger than ``split_over_bytes`` are split across tasks. By default, this applies to files
    over 1 GiB that would otherwise cause straggler tasks.
    """
    files = _CsvFiles(spark, find_year_folders(spark, root, years), split_over_bytes)
    parsed_df, headers_df = _parse_files(files)

    required_columns = string_array_literal(REQUIRED_COLUMNS)
    missing_columns = F.filter(
        required_columns,
        lambda _, index: _get_column_positions(REQUIRED_COLUMNS)[index] < 0,
    )
    headers_df = headers_df.withColumn("missing_columns", missing_columns)
    is_valid_header = F.array_size("missing_columns") == 0
    positions = _get_column_positions(ADVERT_SCHEMA.names).alias("positions")
    layouts_df = headers_df.filter(is_valid_header).select(
        "file", "file_rank", "header_id", positions
    )

    record_index = F.col("row_id") - F.col("header_id")
    row_key = compute_row_key(F.struct("folder_year", "file_rank"), record_index)
    typed_columns = [
        safe_cast(_get_field(index), StringType(), field.dataType).alias(field.name)
        for index, field in enumerate(ADVERT_SCHEMA)
    ]
    records_df = join_lookup(parsed_df, layouts_df, ["file"]).filter(record_index > 0)
    return CsvAdverts(
        records=records_df.select(
            *typed_columns, "folder_year", row_key.alias(ROW_KEY)
        ),
        rejected_files=headers_df.filter(~is_valid_header).select(
            "folder_year", "file", "missing_columns"
        ),
    )


def _get_column_positions(columns: Sequence[str]) -> Column:
    """Return each column's first zero-based index in the header's ``names``, or -1 if absent."""
    return F.transform(
        string_array_literal(column.upper() for column in columns),
        lambda name: F.zeroifnull(F.array_position("names", name)).cast("int") - 1,
    )


def _get_field(index: int) -> Column:
    """Return the string value of the schema column at ``index``, or null if empty or missing."""
    return F.expr(f"nullif(get(fields, positions[{index}]), '')")


class _CsvFiles:
    """CSV files in yearly folders. Oversized files are eagerly split into records."""

    def __init__(
        self,
        spark: SparkSession,
        folders: Mapping[int, str],
        split_over_bytes: int | None,
    ):
        self.spark, self._folders = spark, folders
        self._is_read_whole = F.lit(True)
        self._cut_records = None
        total_bytes = sum(
            Files(spark, folder).size(folder) for folder in folders.values()
        )
        if split_over_bytes is None:
            bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
            split_over_bytes = max(
                _MIN_SPLIT_BYTES, _SPLIT_SKEW_FACTOR * bytes_per_core
            )
        if total_bytes > split_over_bytes:
            split_result = split_files(spark, folders, split_over_bytes)
            report(
                "large files that stray quotes keep from being split",
                split_result.misquoted,
            )
            is_misquoted = F.col("_metadata.file_path").isin(split_result.misquoted)
            self._is_read_whole = (
                F.col("_metadata.file_size") <= split_over_bytes
            ) | is_misquoted
            self._cut_records = split_result.records

    def records(self) -> DataFrame:
        """Return each record's raw ``text``, without its line terminator, and a ``row_id``.

        Row IDs are consecutive within a file. Blank lines are skipped.
        """
        reader = self.spark.read.options(
            **_CSV_OPTIONS, **_FORCE_CORRUPT_RECORD_OPTIONS, recursiveFileLookup=True
        )
        text_expr = """coalesce(text, string(misfit), '""') AS text"""
        unsplit_df = union_all(
            reader.csv(folder, _RAW_RECORD_SCHEMA)
            .filter(self._is_read_whole)
            .selectExpr(
                f"{year} AS folder_year", "_metadata.file_path AS file", text_expr
            )
            for year, folder in self._folders.items()
        )
        unsplit_df = unsplit_df.withColumn("text", F.ltrim("text", F.lit("\n"))).filter(
            F.length("text") > 0
        )
        unsplit_df = unsplit_df.withColumn("row_id", F.monotonically_increasing_id())
        if self._cut_records is None:
            return unsplit_df
        text_without_cr = F.regexp_replace("text", r"\r\z", "")
        return unsplit_df.unionByName(
            self._cut_records.withColumn("text", text_without_cr)
        )


def _parse_files(files: _CsvFiles) -> tuple[DataFrame, DataFrame]:
    """Materialise and return the parsed ``fields`` per record and the header ``names`` per file."""
    raw_fields = F.regexp_extract_all(
        F.concat("text", F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    records_df = (
        files.records()
        .withColumn("fields", F.transform(raw_fields, _unquote))
        .drop("text")
    )
    required_column_pattern = rf"(?i)\A({'|'.join(REQUIRED_COLUMNS)})\z"
    is_header_candidate = F.exists(
        "fields", lambda field: field.rlike(required_column_pattern)
    )
    header_names = F.when(is_header_candidate, F.transform("fields", upper_case))
    with session_defaults(files.spark, _SMALL_FILES_CONF):
        records_df = materialise(records_df.withColumn("names", header_names))
    headers_df = records_df.groupBy("folder_year", "file").agg(
        F.min("row_id").alias("header_id"),
        F.min_by("names", "row_id").alias("names"),
        F.row_number()
        .over(Window.partitionBy("folder_year").orderBy("file"))
        .alias("file_rank"),
    )
    return records_df, materialise(headers_df)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
