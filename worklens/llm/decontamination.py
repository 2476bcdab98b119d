"""Detect benchmark contamination in training texts, including edited or partly reworded items.

Uses seed-and-extend matching, with the rare n-grams of the benchmark items as *seeds*. A training
passage containing a seed is joined with that seed's items, and each candidate pair is verified by
word-level Smith-Waterman alignment.

N-gram rarity is estimated from the corpus frequencies of its words. The n-gram's own frequency
would be biased: the more often an item has leaked, the less rare its n-grams would appear.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.alignment import MATCH, smith_waterman
from worklens.llm.arrays import (
    Lists,
    lists_from_arrow,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    is_run_start,
)
from worklens.llm.frames import (
    doc_id,
    join_results_by_key,
    key_rows_by_text,
    materialise_with_metrics,
    small_arrow_batches,
    repartition_by_key,
    text_hash_key,
    sanitise_text,
)
from worklens.llm.words import HashingTokenizer, hash_ngrams
from worklens.operators.joins import join_lookup
from worklens.sources.scratch import materialise, materialise_result, with_row_ids

_MIN_PASSAGE_STRIDE = 64
_WORD_COUNT_BATCH_SIZE = 2**21

# Salting spreads one passage's candidate items across up to this many tasks.
_ITEM_SALT_BUCKETS = 16


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for selecting seeds and matching benchmark items.

    A seed is an n-gram of ``seed_words`` words whose probability of occurring by chance is below
    1 in ``2**seed_bits``, or that is in the rarer half of its item. The rarest n-gram in each
    window of ``enough_words`` words is also a seed, so every quote of that length contains one.
    Any number of items may share a seed: a copy of a shared passage matches each of them.

    A match must reach ``min_similarity`` of the item's maximum score, or the score of
    ``enough_words`` matching words. It must also reach the score of ``few_words`` matching words,
    unless the item is shorter and matches in full.
    """

    seed_words: int = 3
    seed_bits: float = 27.0
    min_similarity: float = 0.5
    few_words: int = 7
    enough_words: int = 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per matching document and benchmark item.

    The columns are ``doc_id``, ``item_id``, ``similarity`` (0 to 1), and the ``start_word`` and
    ``end_word`` of the best match in the document. Items are deduplicated by text, keeping the
    lowest id. Items that are shorter than a seed or have a null text never match.
    """
    matches = _materialise_matches(docs, benchmark, rules)
    return join_lookup(docs.select(doc_id(), text_hash_key()), matches, ["key"]).drop(
        "key"
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    See ``find_contamination`` for the match columns. Ties go to the lowest item id. Texts are
    searched in full. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    match_struct = F.struct("item_id", "similarity", "start_word", "end_word")
    per_text = _materialise_matches(docs, benchmark, rules).groupBy("key")
    per_text = per_text.agg(
        F.count("*").alias("n_items"),
        F.min_by(match_struct, F.struct(-F.col("similarity"), match_struct)).alias(
            "best"
        ),
    )
    marked = join_lookup(
        docs.select(doc_id(), text_hash_key()), materialise(per_text), ["key"], "left"
    )
    n_items = F.zeroifnull("n_items")
    return marked.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, preserving all columns."""
    contaminated_keys = _materialise_matches(docs, benchmark, rules).select("key")
    return join_results_by_key(
        key_rows_by_text(docs), contaminated_keys, "left_anti"
    ).select("row.*")


def _materialise_matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    texts = docs.select(text_hash_key(), sanitise_text())
    with small_arrow_batches(docs.sparkSession):
        return materialise_result(
            docs.sparkSession, lambda: _find_matches(texts, benchmark, rules)
        )


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    items, item_metrics = materialise_with_metrics(
        _prepare_benchmark_items(benchmark, rules),
        longest=F.zeroifnull(F.max(F.size("item_words"))),
        words=F.zeroifnull(F.sum(F.size("item_words"))),
    )
    seeds = materialise(
        _select_seed_ngrams(
            items, _compute_surprisals(texts, items, item_metrics.words), rules
        )
    )
    bloom_filter = _BloomFilter(seeds.select("ngram"), item_metrics.words)
    passages = with_row_ids(
        texts.mapInArrow(
            lambda batches: _extract_passages(
                batches, bloom_filter, rules.seed_words, 2 * item_metrics.longest
            ),
            "key binary, first_word long, words array<long>, ngrams array<long>, at array<long>",
        ),
        "passage",
    )
    candidates = _find_candidates(passages, seeds)
    aligned = join_lookup(candidates, items.drop("ngrams"), ["item"]).mapInArrow(
        _align_candidates,
        "key binary, item binary, item_id long, size long, score long, start long, end long",
    )

    min_matching_words = F.greatest(
        F.least(F.col("size") * rules.min_similarity, F.lit(rules.enough_words)),
        F.least("size", F.lit(rules.few_words)),
    )
    match_struct = F.struct(
        (F.col("score") / (MATCH * F.col("size"))).alias("similarity"),
        F.col("start").alias("start_word"),
        F.col("end").alias("end_word"),
    )
    grouped_matches = aligned.filter(
        F.col("score") >= MATCH * min_matching_words
    ).groupBy("key", "item", "item_id")
    best_match = F.min_by(
        match_struct, F.struct(-F.col("score"), "start", "end")
    ).alias("best")
    return grouped_matches.agg(best_match).select("key", "item_id", "best.*")


def _prepare_benchmark_items(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Deduplicate and tokenise items into ``item``, ``item_id``, ``item_words`` and ``ngrams``."""

    def tokenise_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = HashingTokenizer()
        for batch in split_batches(batches):
            words = tokenizer(batch["text"])
            item_batch = batch.select(["item", "item_id"]).append_column(
                "item_words", words.to_arrow()
            )
            yield item_batch.append_column(
                "ngrams", hash_ngrams(words, rules.seed_words).to_arrow()
            )

    grouped_by_text = benchmark.groupBy(text_hash_key().alias("item"), sanitise_text())
    return grouped_by_text.agg(
        F.min(F.col("item_id").cast("long")).alias("item_id")
    ).mapInArrow(
        tokenise_items,
        "item binary, item_id long, item_words array<long>, ngrams array<long>",
    )


def _compute_surprisals(
    texts: DataFrame, items: DataFrame, item_word_count: int
) -> DataFrame:
    """Compute the surprisal in ``bits`` of each benchmark ``word`` that occurs in the corpus."""
    bloom_filter = _BloomFilter(items.select(F.explode("item_words")), item_word_count)

    def build_count_batch(
        buffered_words: list[np.ndarray], total_words: int
    ) -> pa.RecordBatch:
        words, frequencies = (
            pa.array(np.concatenate(buffered_words).view(np.int64))
            .value_counts()
            .flatten()
        )
        words = pa.concat_arrays([words, pa.nulls(1, pa.int64())])
        return pa.record_batch(
            {"word": words, "uses": np.append(frequencies, total_words)}
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial counts of the filtered words, with the unfiltered total as a null word."""
        tokenizer = HashingTokenizer()
        buffered_words = []
        total_words = 0
        for batch in split_batches(batches):
            words = tokenizer(batch["text"]).values
            buffered_words.append(words[bloom_filter.passing(words)])
            total_words += len(words)
            if total_words >= _WORD_COUNT_BATCH_SIZE:
                yield build_count_batch(buffered_words, total_words)
                buffered_words, total_words = [], 0
        if buffered_words:
            yield build_count_batch(buffered_words, total_words)

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word long, uses long"
    )
    counts, corpus_metrics = materialise_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
        words=F.max("uses"),
    )
    surprisal = math.log2(corpus_metrics.words or 1) - F.log2("uses")
    return counts.dropna().select("word", surprisal.alias("bits"))


def _select_seed_ngrams(
    items: DataFrame, surprisals: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Select each item's rare n-grams, excluding those with a word absent from the corpus."""
    words = items.select("item", F.posexplode("item_words").alias("at", "word"))
    ngram_starts = F.explode(
        F.sequence(F.col("at") - rules.seed_words + 1, "at")
    ).alias("at")
    scored_ngrams = (
        words.join(surprisals, "word")
        .select("item", ngram_starts, "bits")
        .groupBy("item", "at")
        .agg(F.sum("bits").alias("bits"), F.count("*").alias("known"))
        .filter(F.col("known") == rules.seed_words)
        .join(
            items.select("item", F.posexplode("ngrams").alias("at", "ngram")),
            ["item", "at"],
        )
    )
    median = F.percentile_approx("bits", 0.5).over(Window.partitionBy("item"))
    max_offset = max(rules.enough_words - rules.seed_words, 0)
    item_window = Window.partitionBy("item").orderBy("at")
    sliding_window = item_window.rangeBetween(0, max_offset)
    window_max = F.when(
        F.count("*").over(sliding_window) > max_offset,
        F.max("bits").over(sliding_window),
    )
    local_threshold = F.min("rarest").over(item_window.rangeBetween(-max_offset, 0))
    scored_ngrams = scored_ngrams.withColumn("rarest", window_max)
    scored_ngrams = scored_ngrams.withColumn(
        "enough", F.least(median, local_threshold, F.lit(rules.seed_bits))
    )
    return scored_ngrams.filter("bits >= enough").select("ngram", "item").distinct()


def _find_candidates(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Pair passages with items that share a seed, with hits from ``first_hit`` to ``last_hit``.

    Seeds belonging to the same set of items, such as those of a shared question, form a
    ``family``. Hits are pre-aggregated by family, so a passage is joined with those items once
    rather than once per seed.
    """
    item_set_key = F.array_join(F.sort_array(F.collect_list(F.hex("item"))), "")
    families = materialise(
        seeds.groupBy("ngram")
        .agg(item_set_key.alias("items"))
        .select("ngram", text_hash_key("items").alias("family"))
    )
    family_items = materialise(
        seeds.join(families, "ngram").select("family", "item").distinct()
    )

    hits = passages.select(
        "passage", F.inline(F.arrays_zip("ngrams", "at")).alias("ngram", "at")
    )
    hits = join_lookup(hits, families, ["ngram"]).groupBy("passage", "family")
    hits = hits.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    pairs = join_lookup(hits, family_items, ["family"]).groupBy("passage", "item")
    pairs = pairs.agg(
        F.min("first").alias("first_hit"), F.max("last").alias("last_hit")
    )
    pairs = materialise(
        pairs.withColumn("share", F.pmod(F.xxhash64("item"), F.lit(_ITEM_SALT_BUCKETS)))
    )
    salted_passages = passages.drop("ngrams", "at").join(
        pairs["passage", "share"].distinct(), "passage"
    )
    return (
        repartition_by_key(salted_passages, "passage", "share")
        .join(pairs, ["passage", "share"])
        .drop("share")
    )


class _BloomFilter:
    """A broadcast Bloom filter of 64-bit hashes, capped at 16 MiB.

    Removes nearly all non-matching hashes before the shuffle. Exceeding its capacity only raises
    the false positive rate.
    """

    _MAX_BITS, _BITS_PER_HASH, _SHIFTS = 2**27, 128, (0, 18, 36)

    def __init__(self, hashes: DataFrame, max_hashes: int):
        target_bits = self._BITS_PER_HASH * (max_hashes + 1)
        self._mask = min(2 ** target_bits.bit_length(), self._MAX_BITS) - 1
        probes = (
            F.shiftright(hashes[0], shift).bitwiseAND(self._mask)
            for shift in self._SHIFTS
        )
        cells = (
            hashes.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.expr("bit div 64").alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(self._mask // 64 + 1, "<i8")
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self._bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indexes of the hashes that the filter might contain."""
        indexes = np.arange(len(hashes))
        hashes = hashes.view(np.int64)
        for shift in self._SHIFTS:
            bits = (hashes >> shift) & self._mask
            is_set = (
                self._bitmap.value.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1
            )
            passed = np.flatnonzero(is_set.view(bool))
            indexes, hashes = indexes[passed], hashes[passed]
        return indexes


def _extract_passages(
    batches: Iterator[pa.RecordBatch],
    bloom_filter: _BloomFilter,
    seed_words: int,
    margin: int,
) -> Iterator[pa.RecordBatch]:
    """Yield passages that may contain a seed, padded by ``margin`` words to cover a full match."""
    tokenizer = HashingTokenizer()
    stride = max(margin, _MIN_PASSAGE_STRIDE)
    for batch in split_batches(batches):
        words = tokenizer(batch["text"])
        hashes, offsets = hash_ngrams(words, seed_words)
        hits = bloom_filter.passing(hashes)
        text_indexes = np.searchsorted(offsets, hits, "right") - 1
        hit_positions = hits - offsets[text_indexes]
        first_hits = np.flatnonzero(
            is_run_start(text_indexes) | is_run_start(hit_positions // stride)
        )
        hit_offsets = np.append(first_hits, len(hits))

        text_indexes = text_indexes[first_hits]
        window_starts = hit_positions[first_hits] // stride * stride
        starts = np.maximum(window_starts - margin, 0)
        sizes = (
            np.minimum(window_starts + stride + margin, words.sizes[text_indexes])
            - starts
        )
        passages = Lists(
            words.values[concat_ranges(words.offsets[text_indexes] + starts, sizes)],
            sizes_to_offsets(sizes),
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indexes),
                "first_word": starts,
                "words": passages.to_arrow(),
                "ngrams": Lists(hashes[hits], hit_offsets).to_arrow(),
                "at": Lists(hit_positions, hit_offsets).to_arrow(),
            }
        )


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each candidate item with the passage words around its seed hits."""
    for batch in batches:
        items, passages = lists_from_arrow(batch["item_words"]), lists_from_arrow(
            batch["words"]
        )
        passage_starts = batch["first_word"].to_numpy()
        margins = 2 * items.sizes
        starts = np.maximum(batch["first_hit"].to_numpy() - margins - passage_starts, 0)
        ends = batch["last_hit"].to_numpy() + margins - passage_starts
        alignments = [
            smith_waterman(item, passage[start:end])
            for item, passage, start, end in zip(
                items.each(), passages.each(), starts, ends
            )
        ]
        score, start, end = np.array(alignments, np.int64).reshape(-1, 3).T
        offset = passage_starts + starts
        result_columns = {
            "size": items.sizes,
            "score": score,
            "start": start + offset,
            "end": end + offset,
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("key", "item", "item_id")} | result_columns
        )
