"""Uncertainty estimates: sampling error and agreement between classification methods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.numbers import percent
from worklens.operators.chunks import count_scores_at_least
from worklens.operators.classification import YEARLY_ADVERT_KEY
from worklens.operators.sectors import with_weights
from worklens.operators.valuation import (
    compute_labour_cost,
    sector_markup,
    with_accounts,
)
from worklens.operators.vocabulary import with_soc4
from worklens.settings import Markups, ThresholdRules


def estimate_sampling_errors(
    occupations: DataFrame,
    weights: DataFrame,
    accounts: DataFrame,
    markups: Markups = Markups(),
) -> DataFrame:
    """Estimate each valued sector's data-intensive share and investment, with standard errors.

    An occupation's adverts are assumed to be independent samples of its jobs, so its data-intensive
    count is binomial. The vocabulary, weights and accounts are treated as exact.
    """
    weight = F.col("weight")
    intensive_jobs = F.col("any_data_intensive_jobs")
    weighted_jobs = F.sum(weight * F.col("total_jobs"))
    variance = F.sum(
        weight * weight * intensive_jobs * (1 - intensive_jobs / F.col("total_jobs"))
    )
    sectors = (
        with_weights(occupations, weights)
        .groupBy("year", "sic_code")
        .agg(
            percent(F.sum(weight * intensive_jobs), weighted_jobs, 0).alias(
                "total_data_share"
            ),
            percent(F.sqrt(variance), weighted_jobs, 0).alias("share_error"),
        )
    )
    markup = sector_markup(markups)
    return with_accounts(sectors, accounts).select(
        *sectors.columns,
        (markup * compute_labour_cost("total_data_share")).alias(
            "total_investment_sector"
        ),
        (markup * compute_labour_cost("share_error")).alias("investment_error"),
    )


def compute_classifier_agreement(
    packed: DataFrame, vocabulary_flags: DataFrame, rules: ThresholdRules
) -> DataFrame:
    """Compute a yearly confusion matrix between the vocabulary and chunk-count classifiers.

    ``kappa`` is Cohen's kappa: 1 for perfect agreement, 0 for chance-level agreement, and null if
    both classifiers assign all adverts to the same single class.
    """
    hits = count_scores_at_least("sim_scores", rules.min_sim).alias("hits")
    predictions = (
        with_soc4(packed)
        .select(*YEARLY_ADVERT_KEY, hits)
        .unionByName(vocabulary_flags, allowMissingColumns=True)
        .groupBy(*YEARLY_ADVERT_KEY)
        .agg(
            (F.max("any_data_intensive") == 1).alias("by_terms"),
            (F.sum("hits") >= rules.min_chunks).alias("by_count"),
        )
    )
    by_terms = F.col("by_terms")
    by_count = F.col("by_count")
    conditions = {
        "by_both": by_terms & by_count,
        "vocabulary_only": by_terms & ~by_count,
        "threshold_only": ~by_terms & by_count,
        "by_neither": ~by_terms & ~by_count,
    }
    both, vocab_only, threshold_only, neither = (
        F.col(name).cast("double") for name in conditions
    )
    denominator = (both + vocab_only) * (vocab_only + neither) + (
        both + threshold_only
    ) * (threshold_only + neither)
    return (
        predictions.groupBy("year")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "kappa",
            F.try_divide(
                2 * (both * neither - vocab_only * threshold_only), denominator
            ),
        )
    )
