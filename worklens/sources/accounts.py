"""National accounts: gross value added and employee compensation by year and industry group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.codes import normalise_sector_code
from worklens.functions.numbers import parse_decimal
from worklens.settings import BENCHMARK_YEAR, MONEY_UNITS
from worklens.sources.schema import require_columns
from worklens.sources.tables import read_table

AMOUNT_COLUMNS = ("gva_basic_prices", "comp_emp")


def read_accounts(
    spark: SparkSession, path: str, year: int = BENCHMARK_YEAR, unit: str = "millions"
) -> DataFrame:
    """Read one year's accounts from a supply and use table stored as CSV or Parquet."""
    return get_benchmark_accounts(read_table(spark, path), year, unit)


def clean_yearly_accounts(supply_use_df: DataFrame) -> DataFrame:
    """Clean the accounts to one row per ``year`` and ``sic_code``, with amounts in millions.

    Footnotes and rows without a code are dropped, and amounts that are not plain numbers become
    null. Duplicate codes within a year are merged by taking the maximum of each amount.
    """
    require_columns(
        supply_use_df, ("year", "sic_code", *AMOUNT_COLUMNS), "the national accounts"
    )
    column_types = {name.lower(): data_type for name, data_type in supply_use_df.dtypes}

    def parse_amount(name: str) -> Column:
        if column_types[name] == "string":
            return parse_decimal(F.trim(name))
        return F.col(name).cast("double")

    year = F.trim(F.col("year").cast("string"))
    sic_code = normalise_sector_code(F.col("sic_code"))
    return (
        supply_use_df.filter(year.rlike(r"\A[0-9]{4}\z") & (sic_code != ""))
        .groupBy(year.try_cast("int").alias("year"), sic_code.alias("sic_code"))
        .agg(*(F.max(parse_amount(name)).alias(name) for name in AMOUNT_COLUMNS))
    )


def get_benchmark_accounts(
    supply_use_df: DataFrame, year: int = BENCHMARK_YEAR, unit: str = "millions"
) -> DataFrame:
    """Return one year's amounts by ``sic_code``, scaled to ``"millions"`` or ``"units"``."""
    if unit not in MONEY_UNITS:
        raise ValueError(f"The unit must be one of {list(MONEY_UNITS)}, not {unit!r}")
    scaled_amounts = [
        (F.col(name) * MONEY_UNITS[unit]).alias(name) for name in AMOUNT_COLUMNS
    ]
    return (
        clean_yearly_accounts(supply_use_df)
        .filter(F.col("year") == year)
        .select("sic_code", *scaled_amounts)
    )
