"""Cluster synonymous vocabulary terms, such as "data model" and "the data model"."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.classification import YEARLY_ADVERT_KEY, match_vocabulary_terms
from worklens.operators.components import connected_components
from worklens.operators.joins import join_lookup
from worklens.operators.similarity_links import TILE_SIZE, build_similarity_edges
from worklens.operators.vocabulary import with_soc4
from worklens.operators.word_model import WordModel
from worklens.settings import VocabularyRules
from worklens.sources.scratch import materialise


def group_variants(
    vocabulary_df: DataFrame,
    model: WordModel,
    stop_words: Sequence[str],
    min_cosine: float = 0.9,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each vocabulary term with the ``head_term`` and ``group_size`` of its variant group.

    Two terms share an edge if their vectors, excluding stop words, have a cosine similarity of at
    least ``min_cosine``. Each connected component is a group, and its most frequent term is the
    head term. Terms with identical vectors are deduplicated into one node before comparison.
    """
    term = F.col("noun_chunk")
    has_vector = F.exists("vector", lambda x: x != 0)
    node_id = F.when(has_vector, F.sha2(F.to_json("vector"), 256))
    terms_df = model.with_vectors(
        vocabulary_df.select(term, "global_count"), "noun_chunk", stop_words
    )
    terms_df = materialise(terms_df.withColumn("node", node_id))
    nodes_df = materialise(
        terms_df.select("node", "vector").dropna().dropDuplicates(["node"])
    )
    components_df = connected_components(
        build_similarity_edges(nodes_df, min_cosine, tile_size)
    )

    # Give each term without a vector its own node ID, so these terms do not all share a null key.
    terms_df = terms_df.withColumn(
        "node", F.coalesce("node", F.concat(F.lit("alone: "), term))
    )
    members_df = materialise(
        join_lookup(terms_df, components_df, ["node"], "left").select(
            term, "global_count", F.coalesce("root", "node").alias("component")
        )
    )
    head_term = F.min(F.struct(-F.col("global_count"), term))["noun_chunk"]
    groups_df = members_df.groupBy("component").agg(
        head_term.alias("head_term"), F.count("*").alias("group_size")
    )
    grouped_terms_df = join_lookup(members_df, materialise(groups_df), ["component"])
    return grouped_terms_df.select(term, "head_term", "group_size")


def measure_grouping_effect(
    packed_df: DataFrame, groups_df: DataFrame, rules: VocabularyRules
) -> DataFrame:
    """Compare yearly data-intensive advert counts using distinct terms versus variant groups."""
    group_counts_df = (
        match_vocabulary_terms(
            packed_df, groups_df.select("noun_chunk", "head_term"), rules.min_sim
        )
        .groupBy(*YEARLY_ADVERT_KEY, "head_term")
        .agg(F.count_distinct("noun_chunk").alias("terms"))
    )
    return (
        with_soc4(packed_df)
        .select(*YEARLY_ADVERT_KEY)
        .unionByName(group_counts_df, allowMissingColumns=True)
        .groupBy(*YEARLY_ADVERT_KEY)
        .agg(F.sum("terms").alias("terms"), F.count("head_term").alias("groups"))
        .groupBy("year")
        .agg(
            F.count("*").alias("total_jobs"),
            F.count_if(F.col("terms") >= rules.min_terms).alias("intensive_by_terms"),
            F.count_if(F.col("groups") >= rules.min_terms).alias("intensive_by_groups"),
        )
    )
