"""Learn a vocabulary of data work from adverts for known data occupations.

A term's relative frequency in an anchor group is the share of the group's adverts containing it,
divided by the share of all adverts containing it. Adverts are counted as distinct ``job_id`` values
across all years, and must have a valid occupation code and at least one data-related term.

One scan of the chunks and two shuffles produce a table with one row of counts per term. Each
vocabulary is then a filter on that table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.codes import anchor_codes, soc4_digits
from worklens.functions.numbers import any_of, exact_product, ratio_meets_threshold
from worklens.operators.chunks import filter_by_similarity
from worklens.operators.reshaping import explode_cases
from worklens.operators.word_model import WordModel
from worklens.settings import GOLD_TERMS, MIN_GOLD_SCORE, Anchors, VocabularyRules
from worklens.sources.scratch import materialise

# A scope is a set of adverts in which terms are counted. Its name is also its count column's name.
EVERYWHERE = "n_adverts"
ANY_ANCHOR = "anchor_adverts"


def with_soc4(packed_df: DataFrame) -> DataFrame:
    """Extract the four-digit occupation code as ``soc4`` and drop rows without one."""
    return packed_df.withColumn("soc4", soc4_digits(F.col("soc_2020"))).dropna(
        subset="soc4"
    )


def explode_term_occurrences(packed_df: DataFrame, min_sim: float) -> DataFrame:
    """Explode rows with a ``soc4`` into one row per term occurrence scoring at least ``min_sim``.

    Most chunks fall below the threshold, so chunk text is looked up only after filtering.
    """
    scores_df = with_soc4(packed_df).select(
        "*", F.posexplode("sim_scores").alias("index", "sim_data")
    )
    return (
        filter_by_similarity(scores_df, min_sim)
        .withColumn("noun_chunk", F.get("noun_chunks", "index"))
        .dropna(subset="noun_chunk")
        .drop("noun_chunks", "sim_scores", "index")
    )


def add_rollup_rows(occurrences_df: DataFrame) -> DataFrame:
    """Duplicate each occurrence with a null term, which is the rollup key for all terms.

    This lets one aggregation compute both the per-term counts and their denominators.
    """
    return occurrences_df.withColumn(
        "noun_chunk", F.explode(F.array("noun_chunk", F.lit(None)))
    )


def group_count_column(anchor_group: str) -> str:
    """Return the name of an anchor group's advert count column."""
    return f"adverts_in_{anchor_group}"


def build_anchor_conditions(anchors: Anchors) -> dict[str, Column]:
    """Build a ``soc4`` predicate for each anchor group and for their union, keyed by scope."""
    codes_by_scope = {
        group_count_column(name): list(group) for name, group in anchors.items()
    }
    codes_by_scope[ANY_ANCHOR] = anchor_codes(anchors)
    return {scope: F.col("soc4").isin(codes) for scope, codes in codes_by_scope.items()}


@dataclass(frozen=True)
class TermFrequencyComparison:
    """A term's advert counts in an anchor group and overall, with the advert total for each."""

    in_group: Column
    group_size: Column
    overall: Column
    everyone: Column

    @property
    def share_group(self) -> Column:
        """The share of the group's adverts that contain the term; null for an empty group."""
        return F.try_divide(self.in_group, self.group_size)

    @property
    def relative_frequency(self) -> Column:
        """The ratio of the term's frequency in the group to its overall frequency."""
        return F.try_divide(self.share_group, F.try_divide(self.overall, self.everyone))

    def meets(self, rules: VocabularyRules) -> Column:
        """Check the advert count and relative frequency thresholds using exact arithmetic."""
        is_specific = ratio_meets_threshold(
            exact_product(self.in_group, self.everyone),
            exact_product(self.group_size, self.overall),
            rules.min_relative_frequency,
        )
        return (self.in_group > 0) & (self.overall >= rules.min_adverts) & is_specific


@dataclass(frozen=True)
class TermCounts:
    """Distinct advert counts per term and across all terms.

    ``terms`` has one row per ``noun_chunk``, with ``n_uses``, ``score_sum`` and an advert count
    for each scope. ``totals`` maps each scope to its total advert count.
    """

    terms: DataFrame
    totals: Mapping[str, int]

    @classmethod
    def of(
        cls, packed_df: DataFrame, min_sim: float, scopes: Mapping[str, Column]
    ) -> "TermCounts":
        """Count terms in packed chunks. An advert is in a scope if any occurrence matches it."""
        occurrences_df = add_rollup_rows(explode_term_occurrences(packed_df, min_sim))
        return cls.from_table(materialise(_count_adverts(occurrences_df, scopes)))

    @classmethod
    def from_table(cls, counts_df: DataFrame) -> "TermCounts":
        """Split a stored counts table into per-term rows and totals from the null-term row."""
        is_rollup = F.col("noun_chunk").isNull()
        return cls(
            counts_df.filter(~is_rollup), _collect_totals(counts_df.filter(is_rollup))
        )

    def contrast(
        self, group_scope: str, base_scope: str = EVERYWHERE
    ) -> TermFrequencyComparison:
        """Compare each term's frequency in ``group_scope`` with the wider ``base_scope``."""
        sizes = F.lit(self.totals[group_scope]), F.lit(self.totals[base_scope])
        return TermFrequencyComparison(
            F.col(group_scope), sizes[0], F.col(base_scope), sizes[1]
        )


def _count_adverts(
    occurrences_df: DataFrame, scopes: Mapping[str, Column]
) -> DataFrame:
    """Count distinct adverts in two stages, each with partial aggregation before its shuffle.

    The first stage groups by both term and advert to avoid skew from very common terms or from
    IDs shared by many rows.
    """
    return (
        occurrences_df.groupBy("noun_chunk", "job_id")
        .agg(
            F.count("*").alias("n_uses"),
            F.sum("sim_data").alias("score_sum"),
            *(F.bool_or(condition).alias(scope) for scope, condition in scopes.items()),
        )
        .groupBy("noun_chunk")
        .agg(
            F.sum("n_uses").alias("n_uses"),
            F.sum("score_sum").alias("score_sum"),
            F.count("*").alias(EVERYWHERE),
            *(F.count_if(scope).alias(scope) for scope in scopes),
        )
    )


def _collect_totals(rollup_df: DataFrame) -> dict[str, int]:
    scopes = rollup_df.drop("noun_chunk", "n_uses", "score_sum").columns
    return (
        rollup_df.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in scopes))
        .first()
        .asDict()
    )


def compute_advert_totals(
    packed_df: DataFrame, rules: VocabularyRules
) -> dict[str, int]:
    """Compute only the ``totals`` of ``count_by_anchor``, skipping the costly per-term counts."""
    occurrences_df = explode_term_occurrences(packed_df, rules.min_sim).withColumn(
        "noun_chunk", F.lit(None)
    )
    return _collect_totals(
        _count_adverts(occurrences_df, build_anchor_conditions(rules.anchors))
    )


def count_by_anchor(packed_df: DataFrame, rules: VocabularyRules) -> TermCounts:
    """Count adverts per data-related term, overall and in each anchor group."""
    return TermCounts.of(
        packed_df, rules.min_sim, build_anchor_conditions(rules.anchors)
    )


def _mean_score() -> Column:
    return (F.col("score_sum") / F.col("n_uses")).alias("avg_sim")


def compute_overall_frequencies(counts: TermCounts) -> DataFrame:
    """Return each term's ``global_count`` and ``share_economy`` of adverts, and its ``avg_sim``."""
    share = F.try_divide(EVERYWHERE, F.lit(counts.totals[EVERYWHERE]))
    return counts.terms.select(
        "noun_chunk",
        F.col(EVERYWHERE).alias("global_count"),
        _mean_score(),
        share.alias("share_economy"),
    )


def compute_relative_frequencies(counts: TermCounts, anchors: Anchors) -> DataFrame:
    """Return one row per term and anchor group containing it, with its ``relative_frequency``."""
    comparisons = {name: counts.contrast(group_count_column(name)) for name in anchors}
    group_metrics = {
        name: {
            "group_count": comparison.in_group,
            "share_group": comparison.share_group,
            "relative_frequency": comparison.relative_frequency,
        }
        for name, comparison in comparisons.items()
    }
    frequencies_df = counts.terms.select(
        "noun_chunk", explode_cases("anchor_group", group_metrics)
    )
    return frequencies_df.filter(F.col("group_count") > 0)


def select_vocabulary(counts: TermCounts, rules: VocabularyRules) -> DataFrame:
    """Select terms specific to any group; ``relative_share`` is the maximum relative frequency."""
    comparisons = [counts.contrast(group_count_column(name)) for name in rules.anchors]
    max_relative_frequency = F.array_max(
        F.array(*(c.relative_frequency for c in comparisons))
    )
    return counts.terms.filter(any_of(c.meets(rules) for c in comparisons)).select(
        "noun_chunk",
        max_relative_frequency.alias("relative_share"),
        _mean_score(),
        F.col(EVERYWHERE).alias("global_count"),
    )


def learn_terms(packed_df: DataFrame, rules: VocabularyRules) -> DataFrame:
    """Learn a vocabulary from packed chunks using the given rules."""
    return select_vocabulary(count_by_anchor(packed_df, rules), rules)


def learn_vocabularies(
    packed_df: DataFrame,
    cases: Mapping[str, VocabularyRules],
    last_years: Mapping[str, int] | None = None,
) -> DataFrame:
    """Learn several vocabularies in one scan, as ``noun_chunk`` plus a membership flag per case.

    ``last_years`` optionally sets an inclusive cutoff year for each case's input rows.
    """
    scope_names: dict[tuple, str] = {}
    scopes: dict[str, Column] = {}

    def register_scope(
        min_sim: float, last_year: int | None, codes: tuple[str, ...] | None
    ) -> str:
        """Register a scope and return its name. Cases differing only in minimum counts share it."""
        name = scope_names.setdefault(
            (min_sim, last_year, codes), f"scope_{len(scope_names)}"
        )
        scopes[name] = F.col("sim_data") >= min_sim
        if last_year is not None:
            scopes[name] &= F.col("year") <= last_year
        if codes is not None:
            scopes[name] &= F.col("soc4").isin(list(codes))
        return name

    scope_pairs = {}
    for case, rules in cases.items():
        filters = rules.min_sim, (last_years or {}).get(case)
        base = register_scope(*filters, None)
        scope_pairs[case] = [
            (register_scope(*filters, tuple(codes)), base)
            for codes in rules.anchors.values()
        ]

    counts = TermCounts.of(
        packed_df, min(rules.min_sim for rules in cases.values()), scopes
    )
    membership_flags = [
        any_of(counts.contrast(*pair).meets(cases[case]) for pair in pairs).alias(case)
        for case, pairs in scope_pairs.items()
    ]
    return counts.terms.select("noun_chunk", *membership_flags).filter(
        any_of(map(F.col, cases))
    )


def with_gold_score(
    terms_df: DataFrame, model: WordModel, gold_terms: Sequence[str] = GOLD_TERMS
) -> DataFrame:
    """Add each distinct term's maximum cosine similarity to a gold term, treating null as 0."""
    zero = F.lit(0.0)
    max_sim = F.array_max(
        F.transform("cosines", lambda cosine: F.coalesce(cosine, zero))
    )
    scored_df = model.with_cosines(terms_df, "noun_chunk", gold_terms)
    return scored_df.withColumn("gold_sim_score", F.coalesce(max_sim, zero)).drop(
        "cosines"
    )


def filter_by_gold_similarity(
    vocabulary_df: DataFrame,
    model: WordModel,
    min_gold_score: float = MIN_GOLD_SCORE,
    gold_terms: Sequence[str] = GOLD_TERMS,
) -> DataFrame:
    """Filter on gold similarity to drop terms typical of data occupations but unrelated to data."""
    scored_df = with_gold_score(vocabulary_df, model, gold_terms)
    return scored_df.filter(F.col("gold_sim_score") >= min_gold_score)
