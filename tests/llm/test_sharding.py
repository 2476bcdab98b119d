"""Test Karmarkar-Karp differencing and the resulting shard assignments."""

import random
import zlib

import numpy as np
import pandas as pd

from tests.compare import assert_same_rows
from worklens.llm.queries import balanced_shards, read
from worklens.llm.sharding import assign_shards, largest_differencing


def validate_and_get_shard_sizes(assigned_pdf: pd.DataFrame) -> list[int]:
    """Assert that slots are contiguous and duplicates co-located; return sorted bytes per shard."""
    for _, slots in assigned_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert assigned_pdf.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    return sorted(assigned_pdf.groupby("shard")["size"].sum())


def test_differencing_matches_textbook_example():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(largest_differencing(sizes, np.zeros(2)), sizes)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(largest_differencing(sizes, np.zeros(3)), sizes)) == [
        8,
        11,
        11,
    ]


def test_differencing_accounts_for_initial_loads():
    assert largest_differencing(
        np.array([5, 9]), np.array([1.0, 10.0, 5.0])
    ).tolist() == [2, 0]


def test_differencing_balances_better_than_greedy_largest_first():
    sizes = np.random.default_rng(1).integers(10**5, 10**6, 800)
    greedy_loads = np.zeros(8)
    for size in np.sort(sizes)[::-1]:
        greedy_loads[greedy_loads.argmin()] += size
    assert (
        np.ptp(np.bincount(largest_differencing(sizes, np.zeros(8)), sizes))
        < np.ptp(greedy_loads) / 4
    )


def test_balances_large_groups_across_tasks_and_isolates_oversized_group(documents):
    rng = random.Random(1)
    texts = [f"{n}" + "x" * int(rng.lognormvariate(5, 1)) for n in range(3000)]
    texts += ["giant" * 100] * 1500 + ["large" * 100] * 150 + ["y" * 40_000]
    assigned_pdf = assign_shards(
        documents(enumerate(texts)), 8, task_cells=2400
    ).toPandas()
    *other_sizes, largest_size = validate_and_get_shard_sizes(assigned_pdf)
    assert len(assigned_pdf) == len(texts) and largest_size == 1500 * 516
    assert other_sizes[-1] - other_sizes[0] < 0.001 * other_sizes[0]


def test_handles_edge_case_rows(documents):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "twice"),
        (3, "twice"),
        (3, "x" * 3_000_000),
    ]
    assigned_df = assign_shards(documents(rows), 40)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(assigned_df["doc_id", "size", "text_crc32"], expected)
    assert validate_and_get_shard_sizes(assigned_df.toPandas()) == [
        18,
        32,
        42,
        3_000_016,
    ]
    assert assign_shards(documents([]), 40).count() == 0


def test_query_balances_forty_shards(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    assigned_pdf = balanced_shards(spark, data_dir).toPandas()
    shard_sizes = validate_and_get_shard_sizes(assigned_pdf)
    assert len(assigned_pdf) == read(spark, data_dir, "documents").count()
    assert (
        set(assigned_pdf.shard) == set(range(40))
        and shard_sizes[-1] - shard_sizes[0] < 0.0005 * shard_sizes[0]
    )
    assert set(assigned_pdf.law) == {"bytes"} and assigned_pdf.grown_shard.isna().all()
