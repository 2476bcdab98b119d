"""Reshaping DataFrames between wide and long formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.settings import AVAILABLE_YEARS, CATEGORY_LABELS
from worklens.sources.years import union_all


def explode_cases(label_col: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build a generator that emits one row per case: its name in ``label_col``, then its columns.

    This expands scenarios within each row, avoiding a union or a join.
    """
    structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *(value.alias(key) for key, value in columns.items()),
        )
        for name, columns in cases.items()
    ]
    return F.inline(F.array(*structs))


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, recording each row's source table name in ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def unpivot_categories(summary: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each summary row into one row per ``category`` label, with ``jobs`` and ``share``."""
    cases = {
        label: {"jobs": F.col(f"{category}_jobs"), "share": F.col(f"{category}_share")}
        for category, label in CATEGORY_LABELS.items()
    }
    return summary.select(*id_cols, explode_cases("category", cases))


def pivot_by_year(
    sectors: DataFrame, measures: Sequence[str], years: Sequence[int] = AVAILABLE_YEARS
) -> DataFrame:
    """Pivot to one row per ``measure`` and sector, with one column per year, such as ``y2024``."""
    unpivot_expr = explode_cases(
        "measure", {name: {"value": F.col(name)} for name in measures}
    )
    year_cols = [
        F.sum(F.when(F.col("year") == y, F.col("value"))).alias(f"y{y}") for y in years
    ]
    return (
        sectors.select("year", "sic_code", unpivot_expr)
        .groupBy("measure", "sic_code")
        .agg(*year_cols)
    )
