"""Pack tokenised documents into training sequences without splitting any that fit in one.

Spark tokenises the documents, splits them into pieces and counts the pieces by length. Bin
completion uses that histogram to plan the sequences for the whole corpus at once. Spark then ranks
the pieces within each length and joins them to their placements in the plan.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.arrays import Lists, sizes_to_offsets, concat_ranges
from worklens.llm.bin_completion import (
    SEARCH_STEPS,
    PackingPlan,
    bin_count_lower_bound,
    plan_bins,
)
from worklens.llm.frames import (
    doc_id,
    with_row_numbers,
    small_arrow_batches,
    sanitise_text,
)
from worklens.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from worklens.operators.joins import join_lookup
from worklens.reporting import report
from worklens.sources.scratch import with_row_ids

_PLACEMENT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each row has the ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its
    ``length``, and its token ``ids`` as little-endian 32-bit integers. Only a document's first piece
    can be shorter than ``capacity``. Null or empty text yields only ``end_id``. Null ids and
    duplicate rows are kept, and other columns are ignored. No shuffle is needed.
    """
    encoders = vocabulary.encoders(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids in encoders.get().encode(batch["text"]):
                yield _build_piece_batch(batch["doc_id"][rows], ids, capacity, end_id)

    return docs.select(doc_id(), sanitise_text()).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_sequences(
    pieces: DataFrame, capacity: int, max_steps: int = SEARCH_STEPS
) -> DataFrame:
    """Add a ``sequence_id`` and ``offset`` to each piece, keeping its other columns.

    Existing columns with those names are replaced. Sequences are numbered from 0 and filled without
    gaps. The result never uses more sequences than best-fit packing; ``max_steps`` bounds the search
    for fewer. Pieces of equal ``length`` are placed in ``doc_id`` and ``piece`` order.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(F.col("length").cast("long"), F.struct("*").alias("row"))
    with small_arrow_batches(spark):
        rows = with_row_ids(rows)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )

    plan = plan_bins(counts, max_steps)
    report(
        "sequences",
        {"planned": plan.total(), "lower bound": bin_count_lower_bound(counts)},
    )
    ranked = with_row_numbers(
        rows, "length", ["row.doc_id", "row.piece", "row_id"], "rank"
    )
    joined = join_lookup(
        ranked, spark.createDataFrame(_build_placement_table(plan)), ["length"]
    )
    return joined.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = assigned_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, tokens: Lists, capacity: int, end_id: int
) -> pa.RecordBatch:
    counts = tokens.sizes // capacity + 1
    first_length = tokens.sizes % capacity + 1
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    length = np.where(piece_indices == 0, first_length[doc_indices], capacity)
    offsets = (sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": first_length[doc_indices] + piece_indices * capacity - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
    )


def _build_placement_table(plan: PackingPlan) -> pa.Table:
    """Map ranges of piece ranks to sequences and offsets, one row per bin pattern and length."""
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * num_sequences
            placements.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))
