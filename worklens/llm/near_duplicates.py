"""Near-duplicate clustering with Order MinHash candidates and edit distance verification.

Two texts are *linked* if their word-level edit distance is small, and a cluster is a connected
component of the links. Identical texts share a node, and buckets are never expanded into all pairs:

1. Compare each text with the *leaders* (shortest texts) of its buckets. Try the most frequent
   leader first, then any that are not yet in the same cluster.
2. Buckets that still span several clusters mostly hold texts with a common passage. Regroup these
   texts by their rarest words, taking one more word than the number of edits allowed. Linked texts
   must share a group (the prefix filter of Chaudhuri et al., 2006), and texts with enough unique
   words are filtered out.
3. Within each group, use word bitmaps to prune pairs that provably share too few words. Compare the
   remaining texts in *tiles* of bounded size, aligning a pair only while its clusters differ. Pairs
   are never materialised as rows: a tile returns at most one link per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.alignment import banded_edit_distances
from worklens.llm.arrays import (
    BLOCK_BYTES,
    Lists,
    bytes_from_arrow,
    sizes_to_offsets,
    split_batches,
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
from worklens.llm.order_minhash import compute_lsh_buckets, hash_shingles
from worklens.llm.words import HashingTokenizer
from worklens.operators.components import (
    connected_components,
    find_local_components,
    find_forest_roots,
    unite,
)
from worklens.operators.joins import fits_broadcast, join_lookup
from worklens.sources.scratch import materialise, materialise_result, with_row_ids

# Approximate limits per tile side: the text count and, for full texts, the total word count.
_SIDE_TEXTS, _SIDE_WORDS = 2**10, 2**18

# Approximate number of words a tile aligns before rechecking which clusters are still separate.
_ALIGNMENT_BATCH_WORDS = 2**17

# Leader texts get only this fraction of the broadcast limit, since alignment also needs memory.
_LEADER_TEXT_SHARE = 1 / 8

# Sizes of the bitmaps that a text's words are hashed into. The fine bitmap is never shuffled.
_BITMAP_BYTES, _FINE_BITMAP_BYTES = 2**7, 2**10

# Stops floating-point error from leaving a product such as 0.2 * 5 just below an integer.
_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDuplicateRules:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    ``similarity`` is 1 minus the word-level edit distance divided by the longer text's word count.
    Each of the ``tables`` samples ``picks`` shingles of ``shingle_words`` words. With the defaults,
    the false negative rate is below one in a million for linked texts that also share that fraction
    of the longer text's shingles, as all pairs with that Jaccard similarity do. Linked texts that
    share a bucket always end up in one cluster, regardless of bucket size or edit positions.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    tables: int = 32
    picks: int = 2

    def allowance(self, size: Column | np.ndarray) -> Column | np.ndarray:
        """Return how many of ``size`` words or shingles may differ, before rounding down."""
        return size * (1 - self.similarity) + _EPSILON


def cluster_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster id (``class_id``) and cluster size (``class_size``).

    A cluster's id is its lowest non-null ``doc_id``. Texts are compared in full, ignoring case and
    punctuation. Texts without words match only identical texts, and null is treated as empty.
    Duplicate rows are kept and counted, and other columns are ignored.
    """
    clustered = _materialise_clusters(docs, rules)
    return clustered.select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Keep the lowest-id row of each cluster with all its columns, breaking ties arbitrarily."""
    duplicates = _materialise_clusters(docs, rules).filter(F.col("class_size") > 1)
    duplicate_keys = materialise(duplicates.select("key", "first").distinct())
    canonical_keys = duplicate_keys.filter(F.col("key") == F.col("first.key")).select(
        "key", "first.doc_id"
    )
    rows = key_rows_by_text(docs)
    singletons = join_results_by_key(rows, duplicate_keys.select("key"), "left_anti")
    canonical_rows = join_lookup(rows, canonical_keys, ["key"]).filter(
        "row.doc_id <=> doc_id"
    )
    return singletons.select("row.*").union(
        canonical_rows.dropDuplicates(["key"]).select("row.*")
    )


def _materialise_clusters(docs: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    docs = docs.select(doc_id(), text_hash_key(), sanitise_text())
    with small_arrow_batches(docs.sparkSession):
        return materialise_result(
            docs.sparkSession, lambda: _build_clusters(docs, rules)
        )


def _build_clusters(docs: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, canonical row (``first``) and ``class_size``."""
    sketches = materialise(
        docs.mapInArrow(
            lambda batches: _compute_sketches(batches, rules),
            "doc_id long, key binary, words long, buckets array<long>",
        )
    )
    # Node ids are assigned by length, so the lowest id in a group is its shortest text.
    texts = (
        sketches.select("key", "words", "buckets").distinct().orderBy("words", "key")
    )
    texts = with_row_ids(texts, "node")
    members = texts.select("key", "node", "words", F.explode("buckets").alias("group"))
    bucket_stats = members.groupBy("group").agg(
        F.min("node").alias("leader"),
        F.min("words").alias("fewest"),
        F.count("*").alias("size"),
    )
    members = materialise(
        join_lookup(members, materialise(bucket_stats.filter("size > 1")), ["group"])
    )

    leaders = materialise(_rank_leaders(members, rules))
    candidate_keys = leaders.filter("is_likeliest").select("key", "node")
    candidates = (
        join_lookup(docs, candidate_keys, ["key"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    linker = _ClusterLinker(materialise(candidates), rules)
    _link_to_leaders(linker, leaders.filter("may_be_near"))
    non_leaders = members.filter("size > 2 AND node != leader")[
        "node", "words", "group", "leader"
    ]
    _merge_clusters_in_components(
        linker,
        _find_bucket_components(
            _filter_multi_cluster_groups(linker.with_roots(non_leaders))
        ),
        rules,
    )

    clustered = linker.with_roots(
        join_lookup(sketches["doc_id", "key"], texts["key", "node"], ["key"])
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    clusters = clustered.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    return join_lookup(
        clustered, materialise(clusters.filter("rows > 1")), ["root"], "left"
    ).select(
        "doc_id",
        "key",
        F.coalesce("first", sort_key).alias("first"),
        F.coalesce("rows", F.lit(1)).alias("class_size"),
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], rules: NearDuplicateRules
) -> Iterator[pa.RecordBatch]:
    tokenizer = HashingTokenizer()
    for batch in split_batches(batches):
        words = tokenizer(batch["text"])
        shingles = hash_shingles(words, rules.shingle_words)
        buckets = compute_lsh_buckets(shingles, rules.tables, rules.picks).to_arrow()
        with_counts = batch.select(["doc_id", "key"]).append_column(
            "words", pa.array(words.sizes)
        )
        yield with_counts.append_column("buckets", buckets)


class _ClusterLinker:
    """Verifies candidate pairs and tracks the clusters formed by the links found so far."""

    def __init__(self, texts: DataFrame, rules: NearDuplicateRules):
        self.texts, self._nearness = texts, rules
        self._roots = texts.select("node", F.col("node").alias("root")).limit(0)

    def with_roots(
        self, rows: DataFrame, node: str = "node", name: str = "root"
    ) -> DataFrame:
        """Add a column with the root (lowest node id) of each node's cluster."""
        joined = join_lookup(rows, self._roots.toDF(node, name), [node], "left")
        return joined.withColumn(name, F.coalesce(name, node))

    def link(self, pairs: DataFrame, one_leader_each: bool = False) -> None:
        """Compare each ``node`` with its ``leader`` and merge the clusters of near duplicates."""
        rules, (pairs, metrics) = self._nearness, materialise_with_metrics(
            pairs, rows=F.count("*")
        )
        if not metrics.rows:
            return
        leaders = self.texts.toDF("leader", "leader_text")
        leaders = join_lookup(leaders, pairs.select("leader"), ["leader"], "left_semi")
        if fits_broadcast(leaders, _LEADER_TEXT_SHARE):
            leaders = F.broadcast(leaders)
        edges = (
            join_lookup(self.texts, pairs, ["node"])
            .join(leaders, "leader")
            .select("root", "leader_root", "text", "leader_text")
            .mapInArrow(
                lambda texts: _verify_candidate_pairs(texts, rules),
                "root long, leader_root long",
            )
        )
        self.unite(
            find_forest_roots(edges) if one_leader_each else connected_components(edges)
        )

    def unite(self, new_roots: DataFrame) -> None:
        """Merge the cluster rooted at each ``node`` into the cluster of its new ``root``."""
        self._roots = unite(self._roots, new_roots)


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], rules: NearDuplicateRules
) -> Iterator[pa.RecordBatch]:
    tokenizer = HashingTokenizer()
    for batch in split_batches(batches, 4 * BLOCK_BYTES):
        words = tokenizer(batch["text"])
        leader_words = tokenizer(batch["leader_text"])
        yield batch.select(["root", "leader_root"]).filter(
            _are_near_duplicates(words, leader_words, rules)
        )


def _are_near_duplicates(
    one: Lists, other: Lists, rules: NearDuplicateRules
) -> np.ndarray:
    max_edits = rules.allowance(np.maximum(one.sizes, other.sizes)).astype(np.int64)
    return banded_edit_distances(one, other, max_edits) >= 0


def _rank_leaders(members: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Pair each ``node`` with every ``leader`` of its buckets, flagging one as ``is_likeliest``.

    ``may_be_near`` is true if the leader is a different text and passes the length filter.
    """
    is_long_enough = F.col("words") - F.col("fewest") <= rules.allowance(F.col("words"))
    is_candidate = ((F.col("node") != F.col("leader")) & is_long_enough).alias(
        "may_be_near"
    )
    pairs = members.groupBy("key", "node", "leader", is_candidate).count()
    rank_window = Window.partitionBy("node").orderBy(
        F.desc("may_be_near"), F.desc("count"), "leader"
    )
    return pairs.withColumn("is_likeliest", F.row_number().over(rank_window) == 1).drop(
        "count"
    )


def _link_to_leaders(linker: _ClusterLinker, pairs: DataFrame) -> None:
    top_pairs = pairs.filter("is_likeliest").select("node", "leader")
    initial_pairs = top_pairs.withColumns(
        {"root": F.col("node"), "leader_root": F.col("leader")}
    )
    linker.link(initial_pairs, one_leader_each=True)
    remaining = linker.with_roots(
        pairs.filter("NOT is_likeliest").select("node", "leader")
    )
    linker.link(
        linker.with_roots(remaining, "leader", "leader_root").filter(
            "root != leader_root"
        )
    )


def _filter_multi_cluster_groups(members: DataFrame) -> DataFrame:
    """Filter the materialised members to those whose ``group`` has more than one ``root``.

    Adds the group's ``size``, its ``largest`` cluster and the count outside it (``others``).
    """
    cluster_sizes = members.groupBy("group", "root").count()
    group_stats = cluster_sizes.groupBy("group").agg(
        F.sum("count").alias("size"),
        F.max_by("root", F.struct("count", "root")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("others"),
    )
    return join_lookup(
        members, materialise(group_stats.filter("others > 0")), ["group"]
    )


def _find_bucket_components(members: DataFrame) -> DataFrame:
    """Return each ``node`` and ``root`` with its component of overlapping buckets (``circle``).

    This lets texts that share many buckets be regrouped once rather than once per bucket. Each
    component is split into hash partitions (``part``) sized to fit one side of a tile.
    """
    edges = materialise(members.select("node", "root", "words", "leader").distinct())
    components = materialise(
        connected_components(edges["node", "leader"]).toDF("node", "circle")
    )
    nodes = join_lookup(edges.drop("leader").distinct(), components, ["node"], "left")
    nodes = materialise(nodes.withColumn("circle", F.coalesce("circle", "node")))
    total_weight = F.sum(F.greatest("words", F.lit(_SIDE_WORDS // _SIDE_TEXTS)))
    part_counts = materialise(
        nodes.groupBy("circle").agg(F.ceil(total_weight / _SIDE_WORDS).alias("parts"))
    )
    part = F.pmod(F.xxhash64("node"), "parts").alias("part")
    return materialise(
        join_lookup(nodes, part_counts, ["circle"]).select(
            "node", "root", "circle", part
        )
    )


def _merge_clusters_in_components(
    linker: _ClusterLinker, components: DataFrame, rules: NearDuplicateRules
) -> None:
    """Merge the clusters of all near-duplicate pairs within each bucket component."""
    unresolved = join_lookup(linker.texts, components, ["node"])
    bags = unresolved.mapInArrow(
        _build_word_bags,
        "node long, root long, circle long, part long, bag array<long>, bitmap binary",
    )
    members = _split_large_groups(
        _filter_multi_cluster_groups(_group_by_rare_words(materialise(bags), rules))
    )
    candidates = _build_tiles(
        members, "group", "node", "root", "part", "words", "at_most", "bitmap"
    )
    candidates = candidates.mapInArrow(
        lambda tiles: _find_candidate_parts(tiles, rules),
        "node long, parts array<long>",
    )
    parts = F.array_distinct(F.flatten(F.collect_list("parts"))).alias("parts")
    texts = join_lookup(
        unresolved, materialise(candidates.groupBy("node").agg(parts)), ["node"]
    )
    texts = texts.selectExpr(
        "circle", "root", "text", "part AS side", "explode(parts) AS facing"
    )
    edges = _build_tiles(texts, "circle", "root", "text").mapInArrow(
        lambda tiles: _find_spanning_edges(tiles, rules), "root long, lowest long"
    )
    linker.unite(connected_components(edges))


def _build_word_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``bag`` of words, hashed with their occurrence index, and its ``bitmap``."""
    tokenizer = HashingTokenizer()
    for batch in split_batches(batches):
        bags = hash_shingles(tokenizer(batch["text"]), 1)
        bitmaps = pa.array(map(bytes, _build_bitmaps(bags, _BITMAP_BYTES)), pa.binary())
        metadata = batch.select(["node", "root", "circle", "part"])
        yield metadata.append_column("bag", bags.to_arrow()).append_column(
            "bitmap", bitmaps
        )


def _build_bitmaps(bags: Lists, size: int) -> np.ndarray:
    bits = np.zeros((len(bags.sizes), 8 * size), bool)
    bits[bags.owners(), bags.values % np.uint64(8 * size)] = True
    return np.packbits(bits, axis=1)


def _group_by_rare_words(bags: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Assign each ``node`` to one ``group`` per prefix word within its component.

    A prefix word is one that could be the rarest word shared with a near duplicate. An edit removes
    at most one word from a bag. All texts use the same word ranking, so ``at_most`` bounds the
    overlap of two texts: their rarest shared word plus all the more frequent words.
    """
    with_counts = bags.withColumn("words", F.size("bag"))
    postings = with_counts.select("node", "words", F.explode("bag").alias("word"))
    doc_frequencies = postings.groupBy("word").agg(F.count("*").alias("texts"))
    postings = join_lookup(
        postings, materialise(doc_frequencies.filter("texts > 1")), ["word"]
    )

    # Shuffle each text's metadata only once, in an extra row with a null word that sorts last.
    metadata = F.struct("root", "circle", "part", "bitmap").alias("traits")
    postings = postings.unionByName(
        with_counts.select("node", "words", metadata), allowMissingColumns=True
    )
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(F.desc_nulls_last("texts"), "word")
    ranked = postings.withColumn("at_most", F.row_number().over(frequency_window))
    prefixes = ranked.filter(
        F.col("words") - F.col("at_most") <= rules.allowance(F.col("words"))
    )
    prefixes = prefixes.withColumn(
        "traits", F.first("traits", ignorenulls=True).over(node_window)
    )
    group = F.xxhash64("traits.circle", "word").alias("group")
    members = prefixes.dropna(subset="word").select(
        "node", group, "words", "at_most", "traits.*"
    )
    return materialise(members.drop("circle"))


def _split_large_groups(members: DataFrame) -> DataFrame:
    """Assign each member a ``side`` and replicate it for each side to compare with (``facing``).

    Only oversized groups are split. Members of the largest cluster take the last sides and are
    compared only with members of other clusters.
    """
    other_sides = F.ceil(F.col("others") / _SIDE_TEXTS)
    largest_sides = F.ceil((F.col("size") - F.col("others")) / _SIDE_TEXTS)
    in_largest = F.col("root") == F.col("largest")
    node_hash = F.xxhash64("node")
    side = F.when(in_largest, other_sides + F.pmod(node_hash, largest_sides)).otherwise(
        F.pmod(node_hash, other_sides)
    )
    target_sides = F.sequence(
        F.lit(0),
        F.when(in_largest, other_sides).otherwise(other_sides + largest_sides) - 1,
    )
    is_oversized = F.col("size") > _SIDE_TEXTS
    replicated = members.filter(is_oversized).withColumns(
        {"side": side, "facing": F.explode(target_sides)}
    )
    return replicated.union(
        members.filter(~is_oversized).selectExpr("*", "0L AS side", "0L AS facing")
    )


def _build_tiles(rows: DataFrame, within: str, *columns: str) -> DataFrame:
    """Collect each group's rows into one ``tile`` per unordered (``side``, ``facing``) pair."""
    tile_keys = {"low": F.least("side", "facing"), "high": F.greatest("side", "facing")}
    tiles = repartition_by_key(rows.withColumns(tile_keys), within, *tile_keys).groupBy(
        within, *tile_keys
    )
    return tiles.agg(F.collect_list(F.struct("side", *columns)).alias("tile")).select(
        "tile"
    )


def _find_candidate_parts(
    batches: Iterator[pa.RecordBatch], rules: NearDuplicateRules
) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` with candidate matches in its tile, and the ``parts`` containing them."""
    for batch in batches:
        *numeric_columns, bitmaps = batch["tile"].flatten().flatten()
        sides, nodes, roots, parts, word_counts, max_overlap = (
            column.to_numpy() for column in numeric_columns
        )
        columns = (
            sides,
            roots,
            word_counts,
            max_overlap,
            bytes_from_arrow(bitmaps).values.reshape(-1, _BITMAP_BYTES),
        )
        tile_results = [np.empty(0, np.int64)]
        for start, end in pairwise(
            sizes_to_offsets(batch["tile"].value_lengths().to_numpy())
        ):
            pairs = start + _find_candidate_pairs(
                *(column[start:end] for column in columns), rules
            )
            if pairs.size:
                tile_results.append(np.unique(pairs << 32 | parts[pairs[::-1]]))
        packed_row_parts = np.concatenate(tile_results)
        rows, sizes = np.unique(packed_row_parts >> 32, return_counts=True)
        part_lists = Lists(packed_row_parts % 2**32, sizes_to_offsets(sizes))
        yield pa.record_batch({"node": nodes[rows], "parts": part_lists.to_arrow()})


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], rules: NearDuplicateRules
) -> Iterator[pa.RecordBatch]:
    """Yield each ``root`` connected to lower roots within a tile, and the ``lowest`` of them.

    Pairs are verified in random order, so a few per text are enough to connect a dense cluster.
    """
    tokenizer = HashingTokenizer()
    rng = np.random.default_rng(0)
    for tile in (tile for batch in batches for tile in batch["tile"]):
        sides, roots, texts = tile.values.flatten()
        words = tokenizer(texts)
        sizes = words.sizes
        bitmaps = _build_bitmaps(hash_shingles(words, 1), _FINE_BITMAP_BYTES)
        roots, clusters = np.unique(roots.to_numpy(), return_inverse=True)
        pairs = _find_candidate_pairs(
            sides.to_numpy(), clusters, sizes, sizes, bitmaps, rules
        )
        pairs = rng.permutation(pairs, axis=1)
        labels = np.arange(len(roots))
        while pairs.size:
            batch_size = (
                np.searchsorted(
                    sizes[pairs[0, :_SIDE_TEXTS]].cumsum(), _ALIGNMENT_BATCH_WORDS
                )
                + 1
            )
            pair_batch = pairs[:, :batch_size]
            pairs = pairs[:, batch_size:]
            matches = pair_batch[
                :, _are_near_duplicates(*map(words.take, pair_batch), rules)
            ]
            if matches.size:
                labels = find_local_components(len(roots), *labels[clusters[matches]])[
                    labels
                ]
                pairs = pairs[:, np.not_equal(*labels[clusters][pairs])]
        is_merged = roots != roots[labels]
        yield pa.record_batch(
            {"root": roots[is_merged], "lowest": roots[labels[is_merged]]}
        )


def _find_candidate_pairs(
    sides: np.ndarray,
    roots: np.ndarray,
    words: np.ndarray,
    max_overlap: np.ndarray,
    bitmaps: np.ndarray,
    rules: NearDuplicateRules,
) -> np.ndarray:
    """Return a tile's candidate pairs as a 2 x N array of indices.

    A pair takes one text from each side; they must be in different clusters and may share enough
    words. A bit set in only one of two bitmaps implies at least one word that the other text lacks.
    """
    left = np.flatnonzero(sides == sides.min())
    right = np.flatnonzero(sides == sides.max())
    common_bits = np.zeros((len(left), len(right)), np.float32)
    collisions = words.astype(np.int32)
    for start in range(0, bitmaps.shape[1], _BITMAP_BYTES):
        bits = np.unpackbits(bitmaps[:, start : start + _BITMAP_BYTES], axis=1)
        common_bits += bits[left].astype(np.float32) @ bits[right].astype(np.float32).T
        collisions -= bits.sum(axis=1, dtype=np.int32)
    overlap_bound = common_bits.astype(np.int32) + np.minimum.outer(
        collisions[left], collisions[right]
    )
    overlap_bound = np.minimum(
        overlap_bound, np.minimum.outer(max_overlap[left], max_overlap[right])
    )
    min_overlap = words - rules.allowance(words).astype(np.int32)
    is_candidate = overlap_bound >= np.maximum.outer(
        min_overlap[left], min_overlap[right]
    )
    compare_roots = np.less if len(left) == len(sides) else np.not_equal
    rows, columns = np.nonzero(
        is_candidate & compare_roots.outer(roots[left], roots[right])
    )
    return np.stack([left[rows], right[columns]])
