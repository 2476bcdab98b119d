"""Reader for the census matrix of workers by occupation (rows) and industry (columns)."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.codes import (
    extract_leading_code,
    string_array_literal,
    extract_title,
)
from worklens.functions.numbers import parse_count
from worklens.sources.tables import read_table_with_raw_headers

# An industry column header is either a SIC code followed by a title, or a plain name like sic_62.
_TITLED_HEADER = re.compile(r"(?P<sic2>[0-9]{2})\s*(?P<title>.*)", re.DOTALL)
_PLAIN_HEADER = re.compile(r"sic_(?P<sic2>[0-9]{2})(?P<title>)")


def read_census(
    spark: SparkSession, path: str, label_column: str | None = None
) -> DataFrame:
    """Read and unpivot a census matrix stored as CSV or Parquet; see ``unpivot_census``."""
    return unpivot_census(read_table_with_raw_headers(spark, path), label_column)


def unpivot_census(matrix_df: DataFrame, label_column: str | None = None) -> DataFrame:
    """Unpivot to one row per cell: ``soc4``, ``soc_title``, ``sic2``, ``sic_title``, ``workers``.

    Occupation labels come from ``label_column``, which defaults to the first column. Totals and
    footnotes are dropped because they have no leading code. Duplicate rows are preserved.
    """
    label_column = label_column or matrix_df.columns[0]
    if label_column not in matrix_df.columns:
        raise ValueError(f"The census has no column {label_column!r}")
    label_index = matrix_df.columns.index(label_column)
    header_matches = {
        f"cell_{index}": _TITLED_HEADER.fullmatch(name) or _PLAIN_HEADER.fullmatch(name)
        for index, name in enumerate(matrix_df.columns)
    }
    # Headers may contain duplicates, so rename the columns by position.
    matrix_df = matrix_df.toDF(*header_matches)
    del header_matches[f"cell_{label_index}"]
    industry_headers = {
        name: header for name, header in header_matches.items() if header
    }
    if not industry_headers:
        raise ValueError("No census column is headed by a two-digit industry")

    label = F.col(f"cell_{label_index}").cast("string")
    position = F.col("position")
    string_casts_sql = ", ".join(f"string({name})" for name in industry_headers)
    occupations_df = matrix_df.select(
        extract_leading_code(label, 4).alias("soc4"),
        extract_title(label, 4).alias("soc_title"),
        F.expr(f"array({string_casts_sql})").alias("cells"),
    ).dropna(subset="soc4")
    return occupations_df.select(
        "*", F.posexplode_outer("cells").alias("position", "cell")
    ).select(
        "soc4",
        "soc_title",
        string_array_literal(header["sic2"] for header in industry_headers.values())[
            position
        ].alias("sic2"),
        string_array_literal(header["title"] for header in industry_headers.values())[
            position
        ].alias("sic_title"),
        parse_count(F.col("cell")).alias("workers"),
    )
