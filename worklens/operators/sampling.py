"""Deterministic sampling and permutation, for trial runs and tests with a known ground truth.

Every random value is a hash of the seed and a key, by default the ``row_key`` added by the advert
readers. Results are therefore reproducible across task retries, cluster sizes and reruns.
"""

import datetime
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.functions.codes import lookup
from worklens.functions.draws import hash_bucket, hash_uniform
from worklens.operators.joins import join_lookup
from worklens.session import SHUFFLE_PARTITIONS
from worklens.settings import SEED
from worklens.sources.adverts import ROW_KEY
from worklens.sources.scratch import materialise

_BUCKETS_PER_TASK = 16


def sample_rows(
    df: DataFrame, fraction: float, seed: int = SEED, key: str = ROW_KEY
) -> DataFrame:
    """Take a Bernoulli sample without a shuffle. A fraction of 1 or more keeps all rows."""
    if fraction < 0:
        raise ValueError(f"A sample fraction cannot be negative: {fraction}")
    return (
        df if fraction >= 1 else df.filter(hash_uniform("sample", seed, key) < fraction)
    )


def sample_strata(
    df: DataFrame,
    stratum_col: str,
    fraction: float,
    seed: int = SEED,
    key: str = ROW_KEY,
    exceptions: Mapping[str, float] | None = None,
) -> DataFrame:
    """Sample each non-null stratum at ``fraction``, unless overridden in ``exceptions``.

    The strata are never enumerated, so ``stratum_col`` can have any cardinality.
    """
    rate = F.coalesce(
        lookup(exceptions or {}, F.col(stratum_col), "double"), F.lit(float(fraction))
    )
    return df.filter(
        F.col(stratum_col).isNotNull()
        & (hash_uniform("stratum", seed, stratum_col, key) < rate)
    )


class _RandomPermutation:
    """A random permutation of distinct keys ``within`` each group, without a single-task sort.

    Rows are ordered by a uniform hash and bucketed into equal-width slices. A row's index is its
    slice's offset plus its rank in that slice, and does not depend on the number of slices.
    """

    def __init__(
        self, spark: SparkSession, key: str, seed: int, within: Sequence[str] = ()
    ):
        self.within = list(within)
        sort_key = hash_uniform("shuffle", seed, *within, key)
        num_tasks = max(
            int(spark.conf.get(SHUFFLE_PARTITIONS)),
            spark.sparkContext.defaultParallelism,
        )
        self.slice = F.floor(sort_key * _BUCKETS_PER_TASK * num_tasks)
        self.place = F.row_number().over(
            Window.partitionBy(*within, "slice").orderBy(sort_key, key)
        )

    def slices(self, df: DataFrame) -> DataFrame:
        """Compute ``rows_before`` and ``group_size``, windowing over only one row per slice."""
        window = Window.partitionBy(*self.within)
        count = F.col("count")
        slice_sizes = df.groupBy(*self.within, self.slice.alias("slice")).count()
        return slice_sizes.select(
            *self.within,
            "slice",
            (F.sum(count).over(window.orderBy("slice")) - count).alias("rows_before"),
            F.sum(count).over(window).alias("group_size"),
        )

    def with_turn(
        self, df: DataFrame, slices: DataFrame, distinct: bool = False
    ) -> DataFrame:
        """Return the rows in the given slices with their 0-based permutation index as ``turn``."""
        join_keys = [*self.within, "slice"]
        joined = join_lookup(
            df.withColumn("slice", self.slice), materialise(slices), join_keys
        )
        joined = joined.distinct() if distinct else joined
        return joined.withColumn("turn", F.col("rows_before") + self.place - 1)


def sample_ids_per_year(
    adverts: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Keep all rows for an exact fraction (rounded up) of distinct non-null ``job_id`` per year."""
    ids = adverts.select("year", "job_id").dropna()
    permutation = _RandomPermutation(
        adverts.sparkSession, "job_id", seed, within=["year"]
    )
    sample_size = F.ceil(F.col("group_size") * F.lit(Decimal(str(fraction))))
    first_slices = permutation.slices(ids.distinct()).filter(
        F.col("rows_before") < sample_size
    )
    sampled_ids = permutation.with_turn(ids, first_slices, distinct=True).filter(
        F.col("turn") < sample_size
    )
    return join_lookup(
        adverts, materialise(sampled_ids.select(*ids.columns)), ids.columns, "left_semi"
    )


def with_random_index(df: DataFrame, seed: int = SEED, key: str = ROW_KEY) -> DataFrame:
    """Add a randomly ordered 0-based index, ``turn``, without moving all rows to one partition."""
    permutation = _RandomPermutation(df.sparkSession, key, seed)
    return permutation.with_turn(df, permutation.slices(df)).select(*df.columns, "turn")


def assign_codes_round_robin(
    df: DataFrame, codes: Sequence[str], seed: int = SEED, key: str = ROW_KEY
) -> DataFrame:
    """Set ``assigned_soc`` round-robin in random row order, so class sizes differ by at most 1."""
    if not codes:
        raise ValueError("There are no codes to deal out")
    code = F.lit(list(codes))[F.pmod("turn", F.lit(len(codes))).cast("int")]
    return with_random_index(df, seed, key).select(
        *df.columns, code.alias("assigned_soc")
    )


def assign_random_dates(
    df: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    lifetime_days: int = 30,
    seed: int = SEED,
    key: str = ROW_KEY,
) -> DataFrame:
    """Add ``assigned_date``, uniform over the inclusive date range, and ``assigned_expiration``."""
    assigned_date = F.date_add(
        F.lit(start_date),
        hash_bucket((end_date - start_date).days + 1, "date", seed, key),
    )
    return df.withColumns(
        {
            "assigned_date": assigned_date,
            "assigned_expiration": F.date_add(assigned_date, lifetime_days),
        }
    )


def inject_text(adverts: DataFrame, codes: Sequence[str], text: str) -> DataFrame:
    """Append a space and ``text`` to adverts whose occupation code exactly matches any in ``codes``."""
    appended_text = F.concat(F.coalesce("full_text", F.lit("")), F.lit(f" {text}"))
    is_target = F.col("soc_2020").isin(list(codes))
    return adverts.withColumn(
        "full_text", F.when(is_target, appended_text).otherwise(F.col("full_text"))
    )
