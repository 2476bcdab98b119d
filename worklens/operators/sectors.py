"""Allocation of occupations to industries. Adverts have no industry field, so it is inferred."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.codes import (
    INDUSTRY_GROUPS,
    group_of_industry,
    group_of_section,
    section_of_occupation,
    string_array_literal,
)
from worklens.operators.classification import COUNTS, SHARES, summarise, with_shares


def compute_occupation_weights(
    census_cells: DataFrame, strict: bool = False
) -> DataFrame:
    """Compute the share of each occupation's workers in each industry group from census cells.

    By default, only groups with workers are returned. ``strict`` ignores unused industry codes
    and returns all groups for every occupation, with weight 0 where it has no workers.
    """
    group, workers = F.col("group"), F.col("workers")
    group_totals = [
        F.zeroifnull(F.sum(F.when(group == name, workers))) for name in INDUSTRY_GROUPS
    ]
    weights = (
        census_cells.withColumn("group", group_of_industry(F.col("sic2"), strict))
        .groupBy("soc4")
        .agg(
            string_array_literal(INDUSTRY_GROUPS).alias("sic_code"),
            F.array(*group_totals).alias("n_sic"),
            F.zeroifnull(F.sum(F.when(group.isNotNull(), workers))).alias("total_soc"),
        )
        .select("soc4", F.inline(F.arrays_zip("sic_code", "n_sic")), "total_soc")
        .withColumn("weight", F.zeroifnull(F.try_divide("n_sic", "total_soc")))
    )
    return weights if strict else weights.filter(F.col("n_sic") > 0)


def sum_weights_by_occupation(weights: DataFrame) -> DataFrame:
    """Compute ``sum_weight`` per occupation to nine decimals. Expect 1, or 0 with no workers."""
    return weights.groupBy("soc4").agg(F.round(F.sum("weight"), 9).alias("sum_weight"))


def validate_weight_sums(weights: DataFrame) -> None:
    """Raise if an occupation's weights sum to neither 0 nor 1, which would distort its total."""
    invalid_row = (
        sum_weights_by_occupation(weights)
        .filter(~F.col("sum_weight").isin(0, 1))
        .first()
    )
    if invalid_row:
        raise ValueError(
            f"The census weights of {invalid_row.soc4} sum to {invalid_row.sum_weight}, not to 1"
        )


def fingerprint_weights(weights: DataFrame) -> int:
    """Return a hash of the weights, used to detect changes between runs."""
    return (
        weights.agg(F.bit_xor(F.xxhash64("soc4", "sic_code", "weight"))).first()[0] or 0
    )


def with_weights(
    occupations: DataFrame, weights: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join occupations to the broadcast weights (at most 10,000 codes x 11 groups)."""
    return occupations.join(F.broadcast(weights), "soc4", how)


def allocate(
    occupations: DataFrame,
    weights: DataFrame,
    by: Sequence[str] = ("year",),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Allocate an occupation summary's counts to industry groups and recompute the shares.

    Occupations without weights are dropped or, with ``keep_unmatched``, assigned to a null group.
    """
    joined = with_weights(occupations, weights, "left" if keep_unmatched else "inner")
    weight = F.coalesce("weight", F.lit(1.0))
    weighted_sums = [F.sum(F.col(count) * weight).alias(count) for count in COUNTS]
    return with_shares(joined.groupBy(*by, "sic_code").agg(*weighted_sums))


def with_section(flagged: DataFrame) -> DataFrame:
    """Add a ``section`` inferred heuristically from the occupation, for use without census data."""
    return flagged.withColumn("section", section_of_occupation(F.col("soc_2020")))


def summarise_sections(sectioned: DataFrame) -> DataFrame:
    """Compute counts and shares of flagged adverts per year and non-null section."""
    return summarise(
        sectioned.filter(F.col("section").isNotNull()), ("year", "section")
    )


def merge_sections(sections: DataFrame) -> DataFrame:
    """Aggregate sections into national accounts groups, weighting shares by advert count."""
    jobs = F.col("total_jobs")
    weighted_means = [
        F.coalesce(
            F.try_divide(F.sum(F.col(share) * jobs), F.sum(jobs)), F.lit(0.0)
        ).alias(share)
        for share in SHARES
    ]
    group = group_of_section(F.col("section")).alias("sic_code")
    return sections.groupBy("year", group).agg(
        F.sum(jobs).alias("total_jobs"), *weighted_means
    )


def find_sectors_without_accounts(sectors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each ``sic_code`` that has adverts but no matching accounts for valuation."""
    return sectors.select("sic_code").distinct().join(accounts, "sic_code", "left_anti")


def find_allocation_losses(
    occupations: DataFrame, weights: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the occupations and sectors dropped before valuation, with yearly advert counts."""

    def label_dropped_rows(df: DataFrame, reason: str, code_col: str) -> DataFrame:
        counts = [
            F.col(name).cast("double")
            for name in ("total_jobs", "any_data_intensive_jobs")
        ]
        labels = F.lit(reason).alias("reason"), F.col(code_col).alias("code")
        return df.select("year", *labels, *counts)

    unmatched_occupations = with_weights(occupations, weights, "left_anti")
    unmatched_sectors = allocate(occupations, weights).join(
        accounts, "sic_code", "left_anti"
    )
    return label_dropped_rows(
        unmatched_occupations, "no_census_weights", "soc4"
    ).unionByName(label_dropped_rows(unmatched_sectors, "no_accounts", "sic_code"))
