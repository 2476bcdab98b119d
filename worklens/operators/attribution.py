"""Attribute sector shares and year-on-year changes to occupations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.numbers import percent
from worklens.operators.reshaping import explode_cases
from worklens.operators.sectors import with_weights


def compute_sector_contributions(
    occupations: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute the weighted advert counts that each occupation contributes per sector and year.

    ``share_points`` is the contribution in percentage points and sums to the sector's
    ``total_data_share``. A window partition has at most one row per four-digit SOC code.
    """
    count_cols = ("total_jobs", "any_data_intensive_jobs")
    sector_jobs = F.sum("total_jobs").over(Window.partitionBy("year", "sic_code"))
    weighted_counts = [
        (F.col(name) * F.col("weight")).alias(name) for name in count_cols
    ]
    return (
        with_weights(occupations, weights)
        .select("year", "sic_code", "soc4", *weighted_counts)
        .withColumn("share_points", percent("any_data_intensive_jobs", sector_jobs, 0))
    )


def decompose_shift_share(occupations: DataFrame) -> DataFrame:
    """Decompose the year-on-year change in the data-intensive share, in percentage points.

    ``within_occupations`` sums the change in each occupation's intensity, weighted by its mean
    share of adverts over the two years. ``occupation_mix`` is the residual, due to changes in which
    occupations were advertised, including those present in only one of the years.
    """
    year = F.col("year")
    job_fraction = F.col("total_jobs") / F.sum("total_jobs").over(
        Window.partitionBy(year)
    )
    # Each year's row also serves as the baseline for the following year.
    periods = explode_cases(
        "role", {"now": {"year": year}, "before": {"year": year + 1}}
    )
    mean_job_fraction = (F.col("before_part") + F.col("now_part")) / 2
    within_effect = F.sum(
        mean_job_fraction * (F.col("now_share") - F.col("before_share"))
    )
    total_change = F.col("total_data_share") - F.col("previous_share")
    return (
        occupations.withColumn("part", job_fraction)
        .select("soc4", "part", "total_data_share", periods)
        .groupBy("year", "soc4")
        .pivot("role", ["before", "now"])
        .agg(F.sum("part").alias("part"), F.sum("total_data_share").alias("share"))
        .groupBy("year")
        .agg(
            F.sum(F.col("before_part") * F.col("before_share")).alias("previous_share"),
            F.sum(F.col("now_part") * F.col("now_share")).alias("total_data_share"),
            F.zeroifnull(within_effect).alias("within_occupations"),
        )
        .dropna()
        .withColumn("occupation_mix", total_change - F.col("within_occupations"))
    )
