"""Test near-duplicate clustering against brute-force pairwise edit distances."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.compare import assert_same_rows, rows_of
from tests.llm.prose import (
    edit_distance,
    apply_random_edits,
    generate_words,
    generate_text,
)
from worklens.llm import near_duplicates
from worklens.llm.alignment import banded_edit_distances
from worklens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from worklens.llm.order_minhash import compute_lsh_buckets, hash_shingles
from worklens.llm.words import HashingTokenizer
from worklens.sources import scratch


def cluster_brute_force(texts: list[str]) -> list[tuple]:
    words, cluster_ids = [text.split() for text in texts], list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(words), 2):
        max_edits = max(len(left), len(right)) // 5
        if (
            len(set(left) - set(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    sizes = Counter(cluster_ids)
    return [
        (doc_id, cluster_id, sizes[cluster_id])
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def bucket_collision_rate(left: str, right: str) -> float:
    shingles = hash_shingles(HashingTokenizer()(pa.array([left, right])), 5)
    return np.mean(
        np.equal(*compute_lsh_buckets(shingles, tables=2000, picks=2).each())
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_text(500, 1)
    second = generate_text(500, 2)
    assert bucket_collision_rate(f"{first} {second}", f"{first}, {second}".upper()) == 1
    assert 0.44 < bucket_collision_rate(f"{first} {second}", f"{second} {first}") < 0.54
    assert 0.2 < bucket_collision_rate(first, f"{first} {first}") < 0.3
    assert bucket_collision_rate(first, second) == 0


def test_large_edit_distances_are_exact():
    rng = np.random.default_rng(0)
    tokenizer = HashingTokenizer()
    texts = [list(rng.choice(list("abcd"), rng.integers(90))) for _ in range(300)]
    left, right = texts[::2], texts[1::2]
    expected = np.array([edit_distance(*pair) for pair in zip(left, right)])
    tokenized = [tokenizer(pa.array(map(" ".join, side))) for side in (left, right)]
    assert (banded_edit_distances(*tokenized, expected) == expected).all()
    assert (banded_edit_distances(*tokenized, expected - 1) == -1).all()


def test_clusters_match_brute_force(documents, either_route):
    texts = [apply_random_edits(generate_text(80, n % 6), n % 3, n) for n in range(30)]
    chain = [generate_text(100, "chain")]
    for step in range(14):
        chain.append(apply_random_edits(chain[-1], 3, step))
    halves = generate_text(40, "a"), generate_text(40, "b")
    texts += [*chain, " ".join(halves), " ".join(halves[::-1])]
    texts += [
        generate_text(80, "edge"),
        f"{generate_text(80, 'edge')} {generate_text(20, 'in')}",
    ]
    texts += [
        generate_text(80, "over"),
        f"{generate_text(80, 'over')} {generate_text(21, 'out')}",
    ]
    expected = cluster_brute_force(texts)
    assert len({cluster_id for _, cluster_id, _ in expected}) == 6 + 1 + 2 + 1 + 2
    assert_same_rows(cluster_near_duplicates(documents(enumerate(texts))), expected)


def test_finds_matches_between_non_leaders_in_hot_bucket(documents):
    # The shortest text is the leader of nearly every bucket, but its swapped halves prevent a match.
    first = generate_text(30, "first")
    second = generate_text(30, "second")
    texts = [f"{second} {first}", first, second]
    texts += [f"{generate_text(10, 'head')} {first} {second}"]
    texts += [f"{first} {second} {generate_text(11 + n % 4, n)}" for n in range(24)]
    texts += [f"{first} {generate_text(13, -n)} {second}" for n in range(1, 15)]
    texts += [f"{first} {second} {generate_text(40, (n, n))}" for n in range(20)]
    expected = cluster_brute_force(texts)
    assert {size for _, _, size in expected} == {1, 14, 24}
    assert_same_rows(cluster_near_duplicates(documents(enumerate(texts))), expected)


def test_templated_texts_form_one_cluster_regardless_of_bucket_leader(documents):
    # The variable fields are only 10% of the words but change half of the shingles.
    lines = [generate_text(9, line) for line in range(12)]
    texts = [" ".join(reversed(lines))]
    texts += [
        " ".join(f"{line} {generate_text(1, (line, n))}" for line in lines)
        for n in range(40)
    ]
    expected = cluster_brute_force(texts)
    assert {size for _, _, size in expected} == {1, 40}
    clusters_df = cluster_near_duplicates(documents(enumerate(texts)))
    assert_same_rows(clusters_df, expected)


def test_clusters_scattered_edits_when_shared_passage_is_bucket_leader(
    documents, either_route
):
    # Every fifth word after the passage differs, so the suffixes share no shingles.
    passage = generate_text(70, "passage")
    lines = [generate_text(4, line) for line in range(6)]
    suffixes = [
        " ".join(f"{generate_text(1, (line, n))} {line}" for line in lines)
        for n in range(12)
    ]
    texts = [passage, *(f"{passage} {suffix}" for suffix in suffixes)]
    expected = cluster_brute_force(texts)
    assert {size for _, _, size in expected} == {1, 12}
    assert_same_rows(cluster_near_duplicates(documents(enumerate(texts))), expected)


def test_edit_threshold_is_inclusive_in_hot_bucket(documents):
    passage = generate_text(70, "passage")
    texts = [passage]
    for num_edits, replace_width in ((20, 1), (21, 1), (25, 0), (26, 0)):
        suffix = generate_words(30, ("tail", num_edits))
        texts.append(" ".join([passage, *suffix]))
        for i, word in zip(
            range(num_edits - 1, -1, -1), generate_words(num_edits, num_edits)
        ):
            suffix[i * 7 // 6 : i * 7 // 6 + replace_width] = [word]
        texts.append(" ".join([passage, *suffix]))
    expected = cluster_brute_force(texts)
    assert [size for _, _, size in expected] == [1, 2, 2, 1, 1, 2, 2, 1, 1]
    assert_same_rows(cluster_near_duplicates(documents(enumerate(texts))), expected)


def test_hot_buckets_need_few_alignments_per_document(documents, monkeypatch):
    original_link = near_duplicates._ClusterLinker.link
    pair_counts = []

    def link_spy(linker, pairs, **kwargs):
        pair_counts.append(pairs.count())
        original_link(linker, pairs, **kwargs)

    monkeypatch.setattr(near_duplicates._ClusterLinker, "link", link_spy)
    texts = [generate_text(60, "same")] * 300 + [
        apply_random_edits(generate_text(60, "near"), 1, n) for n in range(300)
    ]
    texts += [
        f"{generate_text(40, 'passage')} {generate_text(20, n)}" for n in range(300)
    ]
    cluster_rows = rows_of(cluster_near_duplicates(documents(enumerate(texts))))
    assert Counter(size for _, _, size in cluster_rows) == {300: 600, 1: 300}
    assert sum(pair_counts) < 2 * len(texts)


def generate_reordered_texts(count: int) -> list[str]:
    """Generate texts with the same bag of words, so only alignment can distinguish them."""
    passage = generate_text(30, "passage")
    words = generate_words(20, "reordered")
    permutations = (np.random.default_rng(n).permutation(words) for n in range(count))
    return [" ".join([passage, *shuffled]) for shuffled in permutations]


def test_non_matching_pairs_in_hot_bucket_are_not_materialized(documents, monkeypatch):
    original_store, row_counts = scratch._store, []

    def store_spy(frame, path):
        stored_df = original_store(frame, path)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_spy)
    texts = generate_reordered_texts(150)
    clusters_df = cluster_near_duplicates(documents(enumerate(texts)))
    assert_same_rows(clusters_df, [(doc_id, doc_id, 1) for doc_id in range(len(texts))])
    assert max(row_counts) <= near_duplicates.NearDuplicateRules().tables * len(texts)


def test_finds_matches_across_hot_bucket_tiles(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SIDE_TEXTS", 8)
    monkeypatch.setattr(near_duplicates, "_SIDE_WORDS", 400)
    passage = generate_text(70, "passage")
    lines = [generate_text(4, line) for line in range(6)]
    texts = [passage]
    for n in range(45):
        shuffled = np.random.default_rng(min(n // 2, 15)).permutation(
            " ".join(lines).split()
        )
        suffix = (
            " ".join([generate_text(1, (pos, n)), *shuffled[pos : pos + 4]])
            for pos in range(0, 24, 4)
        )
        texts.append(" ".join([passage, *suffix]))
    expected = cluster_brute_force(texts)
    assert {size for _, _, size in expected} == {1, 2, 15}
    assert_same_rows(cluster_near_duplicates(documents(enumerate(texts))), expected)


def test_handles_edge_case_rows(documents):
    long_text = generate_text(60_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "***"),
        (5, "Hello there"),
        (None, "hello, THERE"),
    ]
    rows += [(6, "twice over"), (6, "twice over"), (6, "same id"), (None, "alone")]
    rows += [
        (8, long_text),
        (7, apply_random_edits(long_text, 300, 7)),
        (9, f"{long_text[:7000]} {generate_text(59_000, 9)}"),
    ]
    docs_df = documents(rows)
    assert_same_rows(
        cluster_near_duplicates(docs_df),
        [
            (1, 1, 2),
            (2, 1, 2),
            (3, 3, 1),
            (4, 4, 1),
            (5, 5, 2),
            (None, 5, 2),
            (6, 6, 2),
            (6, 6, 2),
        ]
        + [(6, 6, 1), (None, None, 1), (8, 7, 2), (7, 7, 2), (9, 9, 1)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df["doc_id", "text"],
        [rows[n] for n in (0, 2, 3, 4, 6, 8, 9, 11, 12)],
    )


def test_handles_empty_table(documents):
    assert drop_near_duplicates(documents([])).count() == 0
