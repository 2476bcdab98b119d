"""Parameter sweeps for sensitivity analysis. Each sweep shares its scans across all cases."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.numbers import percent, meets_threshold, format_threshold
from worklens.operators.chunks import ADVERT_KEY
from worklens.operators.classification import count_terms_per_vocabulary
from worklens.operators.vocabulary import learn_vocabularies
from worklens.settings import Anchors, VocabularyRules
from worklens.sources.scratch import materialise


def sweep_thresholds(
    chunks: DataFrame, sim_thresholds: Sequence[float], chunk_thresholds: Sequence[int]
) -> DataFrame:
    """Compute the yearly data-intensive share for each pair of thresholds, with two denominators.

    ``share_of_all`` is relative to all adverts with a chunk, and ``share_of_signal`` to those with
    a chunk that meets the similarity threshold.
    """
    hit_cols = {
        min_sim: f"hits_{index}" for index, min_sim in enumerate(sim_thresholds)
    }
    per_advert = chunks.groupBy(*ADVERT_KEY).agg(
        *(
            F.count_if(meets_threshold(F.col("sim_data"), sim)).alias(name)
            for sim, name in hit_cols.items()
        )
    )
    cases = [
        F.struct(
            F.lit(format_threshold(min_sim)).alias("min_sim"),
            F.lit(min_chunks).alias("min_chunks"),
            F.count("*").alias("all_adverts"),
            F.count_if(F.col(name) > 0).alias("signal_adverts"),
            F.count_if(F.col(name) >= min_chunks).alias("intensive_adverts"),
        )
        for (min_sim, name), min_chunks in itertools.product(
            hit_cols.items(), chunk_thresholds
        )
    ]
    return (
        per_advert.groupBy(F.year("date").alias("year"))
        .agg(F.array(*cases).alias("cases"))
        .select("year", F.inline("cases"))
        .withColumn("share_of_all", percent("intensive_adverts", "all_adverts", 0))
        .withColumn(
            "share_of_signal", percent("intensive_adverts", "signal_adverts", 0)
        )
    )


def sweep_vocabularies(
    packed: DataFrame,
    anchor_sets: Mapping[str, Anchors],
    sim_thresholds: Sequence[float],
    advert_thresholds: Sequence[int],
    rules: VocabularyRules = VocabularyRules(),
) -> DataFrame:
    """Compute vocabulary size and data-intensive share for each anchor set and threshold pair.

    One pass counts the terms for all cases, and a second classifies the adverts for all cases.
    """
    param_grid = itertools.product(anchor_sets, sim_thresholds, advert_thresholds)
    case_params = {f"case_{index}": params for index, params in enumerate(param_grid)}
    cases = {
        name: replace(
            rules,
            anchors=anchor_sets[anchors],
            min_sim=min_sim,
            min_adverts=min_adverts,
        )
        for name, (anchors, min_sim, min_adverts) in case_params.items()
    }
    vocabularies = materialise(learn_vocabularies(packed, cases))
    totals = count_terms_per_vocabulary(packed, vocabularies, cases).agg(
        F.count("*").alias("total_jobs"),
        *(F.count_if(F.col(name) >= rules.min_terms).alias(name) for name in cases),
    )
    sizes = vocabularies.agg(
        F.struct(*(F.count_if(name).alias(name) for name in cases))
    ).scalar()
    result_structs = [
        F.struct(
            F.lit(anchors).alias("anchors"),
            F.lit(format_threshold(min_sim)).alias("min_sim"),
            F.lit(min_adverts).alias("min_adverts"),
            F.col("sizes")[name].alias("n_terms"),
            "total_jobs",
            F.col(name).alias("any_data_intensive_jobs"),
            percent(name, "total_jobs", 0).alias("total_data_share"),
        )
        for name, (anchors, min_sim, min_adverts) in case_params.items()
    ]
    return totals.withColumn("sizes", sizes).select(F.inline(F.array(*result_structs)))


def compute_revisions_after(
    packed: DataFrame, cutoff_year: int, rules: VocabularyRules
) -> DataFrame:
    """Compare yearly counts under vocabularies learned up to ``cutoff_year`` and from all years.

    ``gained`` counts the adverts that are data-intensive only under the new (all years) vocabulary,
    and ``lost`` counts those that are data-intensive only under the old one.
    """
    versions = {"old": rules, "new": rules}
    vocabularies = learn_vocabularies(packed, versions, last_years={"old": cutoff_year})
    term_counts = count_terms_per_vocabulary(
        packed, materialise(vocabularies), versions
    )
    intensive_old, intensive_new = (F.col(name) >= rules.min_terms for name in versions)
    return term_counts.groupBy("year").agg(
        F.count("*").alias("total_jobs"),
        F.count_if(intensive_old).alias("intensive_old"),
        F.count_if(intensive_new).alias("intensive_new"),
        F.count_if(intensive_new & ~intensive_old).alias("gained"),
        F.count_if(intensive_old & ~intensive_new).alias("lost"),
    )
