"""Word vectors trained on the adverts, for users without a pretrained model.

The vectors factorise the positive pointwise mutual information (PPMI) matrix of co-occurring words,
as word2vec does implicitly (Levy and Goldberg, 2014). Counting co-occurrences takes one aggregation
over the texts, after which the cost depends only on the vocabulary size. Spark's built-in Word2Vec
would instead keep the whole model on one machine.
"""

import itertools
from collections.abc import Sequence

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.learning.word_counts import count_cooccurrences
from worklens.operators.joins import join_lookup
from worklens.operators.sampling import with_random_index
from worklens.settings import SEED
from worklens.sources.scratch import materialise

# Smoothing the context distribution keeps rare contexts from dominating.
_CONTEXT_SMOOTHING = 0.75
_CELLS_PER_BLOCK = 2_000_000


def _compute_ppmi(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Compute the PPMI of each word (``row``) and context (``column``)."""
    count = F.col("count")
    for join_key in ("word", "neighbour"):
        ids = vocab.select(
            F.col("word").alias(join_key), F.col("id").alias(f"{join_key}_id")
        )
        counts = join_lookup(counts, ids, [join_key])
    symmetric_entries = [
        F.struct(F.col(row).alias("row"), F.col(column).alias("column"))
        for row, column in itertools.permutations(["word_id", "neighbour_id"])
    ]
    pairs = counts.select(F.inline(F.array(*symmetric_entries)), count)
    cells = materialise(pairs.groupBy("row", "column").agg(F.sum(count).alias("count")))
    marginals = materialise(cells.groupBy("row").agg(F.sum(count).alias("margin")))

    smoothed = F.pow("margin", F.lit(_CONTEXT_SMOOTHING))
    context_prob = smoothed / marginals.agg(F.sum(smoothed)).first()[0]
    contexts = marginals.select(
        F.col("row").alias("column"), context_prob.alias("chance")
    )
    return (
        join_lookup(join_lookup(cells, marginals, ["row"]), contexts, ["column"])
        .select(
            "row",
            "column",
            F.log(count / F.col("margin") / F.col("chance")).alias("strength"),
        )
        .filter(F.col("strength") > 0)
    )


def train_vectors(
    adverts: DataFrame,
    stop_words: Sequence[str],
    dimensions: int = 64,
    min_occurrences: int = 5,
    window: int = 2,
    iterations: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return ``occurrences`` and a ``vector`` for each ``word`` that meets ``min_occurrences``.

    A word with no positive PMI in any context gets a zero vector.
    """
    counts = materialise(count_cooccurrences(adverts, stop_words, window))
    is_frequent_word = F.col("neighbour").isNull() & (F.col("count") >= min_occurrences)
    frequent = counts.filter(is_frequent_word).select(
        "word", F.col("count").alias("occurrences")
    )
    indexed = with_random_index(frequent, seed, key="word")
    vocab = materialise(
        indexed.select(*frequent.columns, F.col("turn").cast("int").alias("id"))
    )
    matrix = materialise(_compute_ppmi(counts, vocab))
    zero_vector = F.array_repeat(F.lit(0.0).cast("float"), dimensions)
    n_cells = matrix.count()
    if not n_cells:
        return vocab.select("word", "occurrences", zero_vector.alias("vector"))

    n_blocks = 8 + n_cells // _CELLS_PER_BLOCK
    als = ALS(
        userCol="row",
        itemCol="column",
        ratingCol="strength",
        implicitPrefs=True,
        rank=dimensions,
        maxIter=iterations,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    )
    factors = als.fit(matrix).userFactors
    return vocab.join(factors, "id", "left").select(
        "word", "occurrences", F.coalesce("features", zero_vector).alias("vector")
    )
