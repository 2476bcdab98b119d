"""Incremental updates to the learned vocabulary, without reprocessing earlier input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.codes import anchor_groups
from worklens.functions.numbers import any_of
from worklens.operators.joins import join_lookup
from worklens.operators.vocabulary import (
    EVERYWHERE,
    TermCounts,
    group_count_column,
    select_vocabulary,
    explode_term_occurrences,
    add_rollup_rows,
)
from worklens.settings import Anchors, VocabularyRules
from worklens.sources.files import join
from worklens.sources.schema import PACKED_SCHEMA
from worklens.sources.scratch import materialise
from worklens.sources.versions import VersionedTable
from worklens.sources.years import union_all
from worklens.streaming.runner import (
    Inbox,
    StreamingJob,
    require_same_settings,
    start_query,
)
from worklens.streaming.sinks import BatchTable, drain_batch

_VOCABULARY_TABLE = "vocabulary"


def start_vocabulary_upkeep(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    rules: VocabularyRules = VocabularyRules(),
) -> StreamingJob:
    """Start a job that updates the cumulative vocabulary after each micro-batch of packed rows.

    Each batch appends its per-term counts. Running totals are kept only for terms that occur in an
    anchor group, since no others are eligible. The vocabulary is recomputed from these totals, so
    terms can be added or removed. The state store tracks which adverts have been counted for each
    term, so a repeated advert contributes its scores without increasing the distinct advert count.

    The counts depend on the anchors and ``min_sim``. Only the other rules may change on restart.
    """
    anchors = {name: sorted(codes) for name, codes in rules.anchors.items()}
    require_same_settings(
        spark, output, _VOCABULARY_TABLE, anchors=anchors, min_sim=rules.min_sim
    )
    counts = BatchTable(spark, join(output, "term_counts"))
    totals = BatchTable(spark, join(output, "anchor_term_totals"))
    vocabulary = BatchTable(spark, join(output, _VOCABULARY_TABLE))
    occurrences = explode_term_occurrences(
        inbox.read(spark, PACKED_SCHEMA), rules.min_sim
    )
    scores = occurrences.selectExpr(
        "noun_chunk", "1 AS n_uses", "sim_data AS score_sum"
    )
    increments = _flag_first_occurrences(occurrences, rules.anchors).unionByName(
        scores, allowMissingColumns=True
    )

    def update_vocabulary(batch_df: DataFrame, batch_id: int) -> None:
        if counts.has_batch(batch_id):
            drain_batch(batch_df)
        counts.append(_sum_counts_by_term(batch_df), batch_id)
        if not totals.has_batch(batch_id):
            totals.replace(
                _update_anchor_totals(counts, totals, rules.anchors), batch_id
            )
        vocabulary.replace(
            select_vocabulary(TermCounts.from_table(totals.read()), rules), batch_id
        )

    return StreamingJob(
        start_query(increments, update_vocabulary, inbox, output, _VOCABULARY_TABLE)
    )


def read_vocabulary(spark: SparkSession, output: str) -> DataFrame:
    """Read the vocabulary as of the latest committed batch."""
    return VersionedTable(spark, join(output, _VOCABULARY_TABLE)).read()


def _sum_counts_by_term(counts: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in counts.drop("noun_chunk").columns]
    return counts.groupBy("noun_chunk").agg(*sum_exprs)


def _update_anchor_totals(
    counts: BatchTable, totals: BatchTable, anchors: Anchors
) -> DataFrame:
    """Return totals including the latest counts. History is read only to backfill new terms."""
    increments = counts.read_added()
    join_keys = ["noun_chunk"]
    previous_totals = totals.read() if totals.latest() else increments.limit(0)
    is_anchor_term = any_of(F.col(group_count_column(name)) > 0 for name in anchors)
    new_terms = (
        increments.filter(is_anchor_term)
        .select(join_keys)
        .dropna()
        .join(previous_totals, join_keys, "left_anti")
    )
    new_terms = materialise(new_terms)
    dfs = [
        previous_totals,
        increments.filter(F.isnull("noun_chunk")),
        increments.join(previous_totals, join_keys, "left_semi"),
    ]
    if not new_terms.isEmpty():
        dfs.append(join_lookup(counts.read(), new_terms, join_keys, "left_semi"))
    return _sum_counts_by_term(union_all(dfs))


def _flag_first_occurrences(occurrences: DataFrame, anchors: Anchors) -> DataFrame:
    """Emit a row, one-hot encoded by scope, the first time an advert uses a term in that scope.

    In a streaming query, ``current_timestamp`` is the micro-batch timestamp. Aggregating on it
    deduplicates like ``dropDuplicates``, but pre-aggregates skewed job IDs before the shuffle.
    """
    groups = {group_count_column(name): codes for name, codes in anchors.items()}
    scopes = F.array_append(anchor_groups(F.col("soc4"), groups), EVERYWHERE)
    scope_flags = [
        (F.col("scope") == name).cast("long").alias(name)
        for name in (EVERYWHERE, *groups)
    ]
    return (
        add_rollup_rows(occurrences)
        .withColumns({"scope": F.explode(scopes), "batch_time": F.current_timestamp()})
        .groupBy("noun_chunk", "scope", "job_id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("noun_chunk", *scope_flags)
    )
