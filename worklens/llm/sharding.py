"""Size-balanced sharding that co-locates identical texts, using Karmarkar-Karp differencing.

Each group of identical texts starts as a partial partition with one non-empty shard. The two
partial partitions with the largest spread are merged repeatedly, pairing the largest shard of one
with the smallest of the other, until a single partition remains.

To preserve that order across tasks, groups are processed in tiers of decreasing size. Each task in
a tier merges its own groups plus one extra partial partition: its share of the load assigned by
earlier tiers. Small groups therefore offset the imbalance left by large ones, and only per-shard
totals are collected to the driver.
"""

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.frames import doc_id, with_row_numbers, text_bytes, text_hash_key
from worklens.sources.scratch import materialise, with_row_ids

ROW_OVERHEAD_BYTES = 16

# Target number of cells (groups x shards) across a task's partial partitions.
TASK_CELLS = 2**20

# Group sizes in a tier are within a factor of 2**4 of each other.
_TIER_BITS = 4


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    row_overhead: int = ROW_OVERHEAD_BYTES,
    task_cells: int = TASK_CELLS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32`` and assigned ``shard`` and ``slot``.

    The size is the text's UTF-8 byte length plus ``row_overhead``, with null treated as empty.
    Identical texts share a shard even if that makes it oversized, in which case the other shards
    are balanced among themselves. Slots are numbered from 0 within each shard, ordered by id with
    nulls first. Duplicate rows each get a slot, and other columns are ignored. No text is shuffled.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = (F.length(text_bytes()).cast("long") + row_overhead).alias("size")
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    keyed_docs = with_row_ids(docs.select(doc_id(), size, checksum, text_hash_key()))
    groups = keyed_docs.groupBy("key").agg(F.sum("size").alias("size"))
    sharded_docs = materialise(
        keyed_docs.join(_assign_group_shards(groups, num_shards, task_cells), "key")
    )
    assignments = with_row_numbers(
        sharded_docs, "shard", ["doc_id", "key", "row_id"], "slot"
    )
    return assignments.select("doc_id", "size", "text_crc32", "shard", "slot")


def largest_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return the shard index for each item, given the existing shard ``loads``.

    A partial partition is stored as its subset sums in ascending order, with one representative
    per subset. Indices from ``len(sizes)`` upwards represent the shards, and -1 an empty subset.
    """
    num_items, num_shards = len(sizes), len(loads)
    sums = np.zeros((num_items + 1, num_shards))
    roots = np.full((num_items + 1, num_shards), -1)
    sums[:num_items, -1], roots[:num_items, -1] = sizes, np.arange(num_items)
    sums[num_items], roots[num_items] = np.sort(loads), num_items + np.argsort(
        loads, kind="stable"
    )
    parents = np.arange(num_items + num_shards + 1)

    heap = list(zip((sums[:, 0] - sums[:, -1]).tolist(), range(num_items + 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged_sums = sums[left] + sums[right, ::-1]
        reversed_roots = roots[right, ::-1]
        merged_roots = np.maximum(roots[left], reversed_roots)
        parents[np.minimum(roots[left], reversed_roots)] = merged_roots
        order = merged_sums.argsort(kind="stable")
        sums[left], roots[left] = merged_sums[order], merged_roots[order]
        heapq.heappush(heap, (float(sums[left, 0] - sums[left, -1]), left))

    parents = parents[:-1]
    while (parents[:num_items] < num_items).any():
        parents = parents[parents]
    return (parents[:num_items] - num_items).astype(np.int32)


def _assign_group_shards(
    groups: DataFrame, num_shards: int, task_cells: int
) -> DataFrame:
    """Assign a ``shard`` to each ``key``. Sizes are 64-bit, so there are at most 16 tiers."""
    groups = materialise(
        groups.withColumn("tier", F.floor(F.length(F.bin("size")) / _TIER_BITS))
    )
    tier_stats = groups.groupBy("tier").agg(F.count("*"), F.sum("size")).collect()
    loads = np.zeros(num_shards)
    assignments = [groups.select("key", F.lit(0).alias("shard")).limit(0)]
    for tier, num_groups, tier_bytes in sorted(tier_stats, reverse=True):
        num_tasks = math.ceil(
            num_groups / max(task_cells // num_shards, 4 * num_shards)
        )
        tier_groups = groups.filter(F.col("tier") == tier).repartitionById(
            num_tasks, F.pmod(F.hash("key"), F.lit(num_tasks))
        )
        tier_assignments = materialise(
            _assign_tier_shards(tier_groups, loads / max(tier_bytes, 1))
        )
        for shard, added_bytes in (
            tier_assignments.groupBy("shard").sum("size").collect()
        ):
            loads[shard] += added_bytes
        assignments.append(tier_assignments.select("key", "shard"))
    return reduce(DataFrame.union, assignments)


def _assign_tier_shards(groups: DataFrame, loads_per_byte: np.ndarray) -> DataFrame:
    def assign_partition_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            table = pa.Table.from_batches(buffered_batches).sort_by("key")
            sizes = table["size"].to_numpy()
            shard_ids = largest_differencing(sizes, loads_per_byte * sizes.sum())
            yield from table.append_column("shard", pa.array(shard_ids)).to_batches()

    return groups.select("key", "size").mapInArrow(
        assign_partition_shards, "key binary, size long, shard int"
    )
