"""Input table schemas, and helpers to validate and enforce them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from worklens.functions.dates import parse_day
from worklens.functions.numbers import parse_decimal


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STRING = StringType()

# Schema of the provider's advert feed.
ADVERT_SCHEMA = _build_schema(
    job_id=_STRING,
    date=DateType(),
    soc_2020=_STRING,
    job_title=_STRING,
    full_text=_STRING,
    score=FloatType(),
    imputed_expiration_date=DateType(),
    run_id=_STRING,
    posting_id=_STRING,
    unique_job_id=_STRING,
    guid=_STRING,
    soc2020_unit_group_title=_STRING,
    profession=_STRING,
    profession_group=_STRING,
    profession_class=_STRING,
    location_name=_STRING,
    region=_STRING,
    region_label=_STRING,
    region_lad_value=_STRING,
    region_lad_label=_STRING,
    mca=_STRING,
    lsip=_STRING,
    lep21nm1=_STRING,
    lep21nm2=_STRING,
)

# Advert columns required by the jobs.
REQUIRED_COLUMNS = ("job_id", "date", "soc_2020", "job_title", "full_text")

# One row per advert, with its chunks and their scores as parallel arrays.
PACKED_SCHEMA = _build_schema(
    job_id=_STRING,
    soc_2020=_STRING,
    year=IntegerType(),
    month=IntegerType(),
    noun_chunks=ArrayType(_STRING),
    sim_scores=ArrayType(DoubleType()),
)

# One row per chunk occurrence.
CHUNK_SCHEMA = _build_schema(
    job_id=_STRING,
    soc_2020=_STRING,
    date=DateType(),
    noun_chunk=_STRING,
    sim_data=DoubleType(),
)


def require_columns(
    df: DataFrame, required: Iterable[str], table_label: str
) -> DataFrame:
    """Return the DataFrame, or raise ``ValueError`` listing all missing required columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(f"Columns missing from {table_label}: {', '.join(missing)}")
    return df


def safe_cast(column: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column to the target type. Strings are parsed strictly; invalid values become null."""
    if source_type == _STRING and target_type == DateType():
        return parse_day(column)
    if source_type == _STRING and target_type in (FloatType(), DoubleType()):
        return parse_decimal(column, target_type.simpleString())
    return column if source_type == target_type else column.try_cast(target_type)


def conform_to_schema(
    df: DataFrame, schema: StructType, required: Iterable[str] = ()
) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with nulls."""
    require_columns(df, required, "the table")
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(field: StructField) -> Column:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            return F.lit(None).cast(field.dataType)
        return safe_cast(df[source_field.name], source_field.dataType, field.dataType)

    return df.select(*(conform_column(field).alias(field.name) for field in schema))
