"""Deduplicate and upsert corrected or repeated deliveries, keeping each advert's latest record."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.joins import join_lookup
from worklens.sources.scratch import materialise

# An advert's latest record is the maximum by these columns, compared in order. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "run_id",
    "posting_id",
    "date",
    "soc_2020",
    "job_title",
    "full_text",
)

# Partition value for rows without a date. Other months are yyyyMM integers, such as 202406.
UNDATED_PARTITION = 0


@dataclass(frozen=True)
class UpsertResult:
    """The ``months`` changed by a load, and all ``rows`` in those partitions after the upsert."""

    months: list[int]
    rows: DataFrame


def get_latest_records(adverts: DataFrame) -> DataFrame:
    """Return the latest record for each non-null ``job_id``, with a ``month`` partition column.

    Uses a max aggregate rather than a window, so each task shuffles only one row per id no matter
    how many duplicates were delivered.
    """
    return (
        adverts.dropna(subset="job_id")
        .groupBy("job_id")
        .agg(F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("current"))
        .select("job_id", "current.*")
        .withColumn(
            "month",
            F.coalesce(
                F.year("date") * 100 + F.month("date"), F.lit(UNDATED_PARTITION)
            ),
        )
    )


def upsert_load(current: DataFrame, load: DataFrame) -> UpsertResult:
    """Upsert a load into a table produced by ``get_latest_records``.

    The upsert is idempotent and independent of load order. Inserts and updates are identified
    first, reading existing text only from months that contain a redelivered id. A month changes
    only if it gains or loses a row, so replaying a load changes no partitions.
    """
    incoming = materialise(get_latest_records(load))
    matched_keys = join_lookup(
        current["job_id", "month"], incoming.select("job_id"), ["job_id"]
    )
    matched_keys = materialise(matched_keys)
    existing = current.filter(
        F.col("month").isin(_collect_distinct_months(matched_keys, "month"))
    )
    existing = join_lookup(existing, matched_keys.select("job_id"), ["job_id"]).select(
        "job_id",
        F.struct(*PRECEDENCE_COLUMNS).alias("rival"),
        F.col("month").alias("rival_month"),
    )
    should_upsert = F.isnull("rival") | (F.struct(*PRECEDENCE_COLUMNS) > F.col("rival"))
    changes = incoming.join(existing, "job_id", "left").filter(should_upsert)
    changes = materialise(changes.select("job_id", "month", "rival_month"))

    months = _collect_distinct_months(changes, "month", "rival_month")
    ids = changes.select("job_id")
    unchanged = join_lookup(
        current.filter(F.col("month").isin(months)), ids, ["job_id"], "left_anti"
    )
    upserts = join_lookup(incoming, ids, ["job_id"]).hint("rebalance", "month")
    return UpsertResult(months, unchanged.unionByName(upserts))


def _collect_distinct_months(df: DataFrame, *columns: str) -> list[int]:
    distinct_months = df.select(F.explode(F.array(*columns))).dropna().distinct()
    return sorted(month for (month,) in distinct_months.collect())
