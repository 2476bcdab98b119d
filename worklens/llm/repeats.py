"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A *window* is a fixed-length byte substring. Identical windows must land in the same shard, so
data is partitioned by content: a window's *anchor* (minimizer) is the minimum hash of its k-grams,
and consecutive windows with the same anchor form a *segment*. A segment whose anchor occurs only
once has no repeats and is dropped before the shuffle. Identical segments are shuffled only once.

Each shard is then suffix-sorted in external memory. A window is repeated if the longest common
prefix (LCP) of its suffix and an adjacent one in the suffix array reaches the window length. A
skewed anchor with many distinct segments, such as that of a common heading, is first spread across
shards by re-segmenting with a smaller stride.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.llm.arrays import (
    BLOCK_BYTES,
    RollingHasher,
    bytes_from_arrow,
    split_batches,
    is_run_start,
)
from worklens.llm.frames import (
    doc_id,
    join_results_by_key,
    materialise_with_metrics,
    small_arrow_batches,
    text_bytes,
    text_hash_key,
)
from worklens.llm.induced_sort import build_suffix_array
from worklens.llm.spill import Workspace, memory_map
from worklens.operators.joins import join_lookup
from worklens.sources.files import Files
from worklens.sources.scratch import (
    materialise,
    materialise_result,
    get_scratch_folder,
    with_row_ids,
)

# Shard alphabet: 0 is the end sentinel, 1 terminates a segment, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE = 1, 2

# Once the shard count reaches this cap, the shard size grows instead.
_MAX_SHARDS = 2**17

# The stride is divided by this factor when re-segmenting a skewed anchor.
_REFINEMENT = 16

_POSITION_MASK = np.uint64(2**24 - 1)

# A word is one Chinese or Japanese character, or a run of other letters, digits and marks.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_WORD_PATTERN = rf"[{_UNSPACED_SCRIPTS}]|[\pL\pM\pN&&[^{_UNSPACED_SCRIPTS}]]+"


@dataclass(frozen=True)
class RepeatRules:
    """Matching rules and tuning options for repeat removal.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs elsewhere, unless
    the merged span has fewer than ``min_words`` words. No other setting affects the result.

    Each task sorts about ``shard_bytes``, with ``batch`` suffixes in memory at a time. An anchor
    with more than ``crowd`` distinct segments is treated as skewed and split. Queues spill to
    ``spill_folder``, which must be mounted on the executors. It defaults to the shared scratch
    directory if that is a mounted path, and otherwise to virtual memory.
    """

    length: int = 400
    min_words: int = 0
    shard_bytes: int = 2**21
    batch: int = 2**15
    crowd: int = 2048
    spill_folder: str | None = None


def find_repeated_spans(
    docs: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Texts are processed in full as UTF-8 bytes, with null treated as empty. Each span is a maximal
    range from ``start`` to ``end``. All occurrences of a repeat are removed, including those within
    one text or across duplicate rows. Matches never cross text boundaries. Rows with null ids are
    preserved, and other columns are ignored.
    """
    result = _with_span_removal(
        docs.select(doc_id(), text_hash_key(), text_bytes().alias("text")), rules
    )
    return result.select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"), "cut.*"
    )


def remove_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, keeping all other columns.

    Spans are widened to character boundaries. Modified rows are dropped if only whitespace remains;
    otherwise their ``n_chars`` is recomputed, if present. Rows without repeats are unchanged.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), text_hash_key(), text_bytes().alias("text")
    )
    text = F.col("cut.kept").cast("string")
    updated_row = F.col("row").withField("text", text)
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(n_chars_type)
        )
    is_unchanged = F.size("cut.spans") == 0
    result = _with_span_removal(keyed_docs, rules, whole_characters=True).filter(
        is_unchanged | text.rlike(r"\S")
    )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return result.select(row.alias("row")).select("row.*")


def _with_span_removal(
    df: DataFrame, rules: RepeatRules, whole_characters: bool = False
) -> DataFrame:
    """Add a ``cut`` struct of ``spans`` and ``kept`` bytes. Requires ``key`` and ``text``."""
    with small_arrow_batches(df.sparkSession):
        spans_by_key = materialise_result(
            df.sparkSession, lambda: _compute_merged_spans(df["key", "text"], rules)
        )
    spans = F.coalesce("spans", F.array())
    if rules.min_words:
        spans = F.filter(spans, lambda span: _count_span_words(span) >= rules.min_words)
    df = join_results_by_key(df, spans_by_key, "left").withColumn("spans", spans)

    starts = F.col("spans.start")
    ends = F.col("spans.end")
    if whole_characters:
        starts = F.transform(starts, lambda offset: _snap_to_char_boundary(offset, -1))
        ends = F.transform(ends, lambda offset: _snap_to_char_boundary(offset, 1))
    parts = F.zip_with(
        F.concat(F.array(F.lit(0)), ends),
        F.concat(starts, F.array(F.length("text"))),
        _slice_text,
    )
    concatenated = F.array_join(parts.cast("array<string>"), "").cast("binary")
    remaining_bytes = F.when(F.size("spans") == 0, F.col("text")).otherwise(
        concatenated
    )
    return df.withColumn("cut", F.struct("spans", remaining_bytes.alias("kept")))


def _slice_text(start: Column, end: Column) -> Column:
    return F.substring("text", (start + 1).cast("int"), (end - start).cast("int"))


def _count_span_words(span: Column) -> Column:
    passage = F.make_valid_utf8(_slice_text(span["start"], span["end"]).cast("string"))
    return F.regexp_count(passage, F.lit(_WORD_PATTERN))


def _snap_to_char_boundary(offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``direction``, at most three bytes away."""
    boundary = offset + 3 * direction
    for candidate in (offset + 2 * direction, offset + direction, offset):
        is_continuation_byte = _slice_text(candidate, candidate + 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation_byte, boundary).otherwise(candidate)
    return boundary


def _compute_merged_spans(texts: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return the ``key`` and merged repeat ``spans`` of each text that contains repeats."""
    ranges = _find_repeated_ranges(
        texts, rules, max(2 * rules.length // 3, 1)
    ).distinct()
    key_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = ranges.withColumn("opens", F.col("start") > prev_max_end)
    runs = runs.withColumn("run", F.count_if("opens").over(key_window)).groupBy(
        "key", "run"
    )
    runs = runs.agg(
        F.expr("struct(min(start) AS start, max(end) AS end)").alias("span")
    )
    return runs.groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def _find_repeated_ranges(
    texts: DataFrame, rules: RepeatRules, stride: int
) -> DataFrame:
    """Return the byte ranges (``key``, ``start``, ``end``) in which every window is repeated.

    Up to ``stride`` consecutive windows share an anchor position.
    """
    key_type = dict(texts.dtypes)["key"]
    segments = texts.mapInArrow(
        lambda batches: _split_into_segments(batches, rules.length, stride),
        f"key {key_type}, at long, size int, anchor long, content binary, periodic boolean",
    )
    candidates = materialise_result(
        texts.sparkSession, lambda: _filter_shared_anchors(materialise(segments))
    )
    variants = with_row_ids(
        candidates.groupBy("content", "anchor", "size", "periodic").agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "at")).alias("example")
        ),
        "variant",
    )
    duplicate_ranges = variants.filter("copies > 1").selectExpr(
        "variant", "0L AS start", "size AS end"
    )
    ranges = duplicate_ranges.union(
        _find_repeats_by_suffix_sort(texts, variants, rules, stride)
    )
    ranges = ranges.join(variants["variant", "content"], "variant")
    return candidates.join(ranges, "content").selectExpr(
        "key", "at + start AS start", "at + end AS end"
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    occurrences = F.sum(F.col("periodic").cast("int") + 1).alias("occurrences")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    return join_lookup(segments, materialise(shared_anchors), ["anchor"], "left_semi")


def _find_repeats_by_suffix_sort(
    texts: DataFrame, variants: DataFrame, rules: RepeatRules, stride: int
) -> DataFrame:
    """Find repeats among distinct segments, skipping anchors whose segments are all duplicated."""
    spark = texts.sparkSession
    is_skewed = ((F.count("*") > rules.crowd) & F.lit(stride > 1)).alias("crowded")
    anchors = variants.groupBy("anchor").agg(is_skewed, F.min("copies").alias("fewest"))
    anchors = materialise(anchors.filter("fewest = 1"))
    request = F.struct("variant", "anchor", "crowded", "example.at", "size")
    requests = variants.join(anchors, "anchor").groupBy("example.key")
    requests, metrics = materialise_with_metrics(
        requests.agg(
            F.collect_list(request).alias("requests"),
            F.sum("size").alias("size"),
            F.max("crowded").alias("crowded"),
        ),
        size=F.zeroifnull(F.sum("size")),
        crowded=F.max("crowded"),
    )
    segments = join_lookup(texts, requests["key", "requests"], ["key"]).drop("key")
    segments = segments.mapInArrow(
        _fetch, "key long, anchor long, crowded boolean, text binary"
    )
    segments = (
        materialise(segments.distinct()) if metrics.crowded else segments.distinct()
    )

    num_shards = min(math.ceil(metrics.size / rules.shard_bytes), _MAX_SHARDS)
    workspace = Workspace(
        rules.spill_folder or _get_local_scratch_dir(spark), rules.batch
    )
    ranges = (
        segments.filter(~F.col("crowded"))
        .repartition(max(num_shards, spark.sparkContext.defaultParallelism), "anchor")
        .mapInArrow(
            lambda batches: _find_shard_repeats(batches, rules.length, workspace),
            "key long, start long, end long",
        )
    )
    if not metrics.crowded:
        return ranges
    skewed_segments = segments.filter("crowded").select("key", "text")
    return ranges.union(
        _find_repeated_ranges(skewed_segments, rules, max(stride // _REFINEMENT, 1))
    )


def _get_local_scratch_dir(spark: SparkSession) -> str | None:
    scratch_dir = get_scratch_folder(spark)
    scheme, _, path = Files(spark, scratch_dir).qualified(scratch_dir).partition(":")
    return path if scheme == "file" else None


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window_size: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Assign every window to one segment. A segment is ``periodic`` if its anchor recurs in it."""
    hasher = RollingHasher()
    for batch in batches:
        data, offsets = bytes_from_arrow(batch["text"])
        for block_start in range(0, len(data) - window_size + 1, BLOCK_BYTES):
            block = data[block_start : block_start + BLOCK_BYTES + window_size - 1]
            text_offsets = offsets - block_start
            starts, anchors, periodic = _find_anchor_runs(
                block, text_offsets, window_size, stride, hasher
            )
            ends = np.append(starts[1:] + window_size - 1, len(block))
            text_indices = np.searchsorted(text_offsets, starts, "right") - 1
            in_bounds = ends <= text_offsets[text_indices + 1]
            starts, ends, text_indices, view = (
                starts[in_bounds],
                ends[in_bounds],
                text_indices[in_bounds],
                block.data,
            )
            ranges = zip(starts.tolist(), ends.tolist())
            content_hashes = [
                xxhash.xxh3_128_digest(view[start:end]) for start, end in ranges
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "at": starts - text_offsets[text_indices],
                    "size": (ends - starts).astype(np.int32),
                    "anchor": anchors[in_bounds].view(np.int64),
                    "content": pa.array(content_hashes, pa.binary()),
                    "periodic": periodic[in_bounds],
                }
            )


def _find_anchor_runs(
    block: np.ndarray,
    text_offsets: np.ndarray,
    window_size: int,
    stride: int,
    hasher: RollingHasher,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each same-anchor run's start, its anchor, and whether the anchor position changes."""
    num_windows = len(block) - window_size + 1
    kgram_size = window_size - stride + 1
    hashes = hasher(
        block, slice(0, len(block) - kgram_size + 1), slice(kgram_size, None)
    )
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, stride - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    # Windows that cross a text boundary form separate runs.
    is_boundary = np.zeros(num_windows + 1, bool)
    is_boundary[
        np.concatenate([text_offsets, text_offsets - window_size + 1]).clip(
            0, num_windows
        )
    ] = True
    change_points = np.flatnonzero(is_run_start(minimizers) | is_boundary[:-1])
    anchors = hashes[minimizers[change_points] & _POSITION_MASK]
    run_starts = np.flatnonzero(
        is_run_start(anchors)
        | is_run_start(change_points // stride)
        | is_boundary[change_points]
    )
    return (
        change_points[run_starts],
        anchors[run_starts],
        np.diff(run_starts, append=len(change_points)) > 1,
    )


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the requested segments from their source texts."""
    for batch in split_batches(batches):
        data, offsets = bytes_from_arrow(batch["text"])
        variant, anchor, is_skewed, segment_offset, size = (
            batch["requests"].flatten().flatten()
        )
        starts = (
            offsets[pc.list_parent_indices(batch["requests"]).to_numpy()]
            + segment_offset.to_numpy()
        )
        segments = [
            data[start:end].tobytes()
            for start, end in zip(starts, starts + size.to_numpy())
        ]
        columns = [variant, anchor, is_skewed, pa.array(segments, pa.binary())]
        yield pa.record_batch(columns, names=["key", "anchor", "crowded", "text"])


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], window_size: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of each segment whose windows occur more than once in the shard."""
    symbols, keys, segment_starts = _spill_shard(batches, workspace)
    suffix_array, lcp = build_suffix_array(
        symbols, _FIRST_BYTE + 256, window_size, workspace
    )
    is_repeated = workspace.new_array(len(symbols), bool)
    for batch_slice in workspace.batches(len(symbols)):
        ranks = batch_slice.start + np.flatnonzero(lcp[batch_slice] == window_size)
        is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = True

    for batch_slice in workspace.batches(len(symbols)):
        window_starts = batch_slice.start + np.flatnonzero(is_repeated[batch_slice])
        segment_indices = np.searchsorted(segment_starts, window_starts, "right") - 1
        in_bounds = window_starts + window_size < segment_starts[segment_indices + 1]
        window_starts = window_starts[in_bounds]
        segment_indices = segment_indices[in_bounds]
        run_starts = np.flatnonzero(
            is_run_start(window_starts - np.arange(len(window_starts)))
        )
        starts = window_starts[run_starts] - segment_starts[segment_indices[run_starts]]
        ends = starts + np.diff(run_starts, append=len(window_starts)) + window_size - 1
        yield pa.record_batch(
            {"key": keys[segment_indices[run_starts]], "start": starts, "end": ends}
        )


def _spill_shard(
    batches: Iterator[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spill a shard's symbols, segment keys and offsets to disk, each ending in a sentinel."""
    new_file = workspace.new_file
    with new_file() as symbols_file, new_file() as keys_file, new_file() as starts_file:
        num_symbols = 0
        for batch in split_batches(batches):
            data, offsets = bytes_from_arrow(batch["text"])
            symbols_file.write(
                np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
            )
            keys_file.write(batch["key"].to_numpy())
            starts_file.write(num_symbols + offsets[:-1] + np.arange(len(batch)))
            num_symbols += len(data) + len(batch)
        symbols_file.write(np.uint16(0))
        keys_file.write(np.int64(0))
        starts_file.write(np.int64(num_symbols))
        return (
            memory_map(symbols_file, np.uint16),
            memory_map(keys_file, np.int64),
            memory_map(starts_file, np.int64),
        )
