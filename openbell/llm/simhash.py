"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated before the search, then split into shards of bounded size, each indexed by
a BK-tree. The trees are broadcast to the other shards, or shuffled if they are too large to broadcast,
and each search follows only the edges within the search radius.

Searching every tree for every fingerprint would be quadratic. Two fingerprints with a small Hamming distance
agree on most bit blocks, so a large corpus is first bucketed into *cells* of a few shards, where each cell
holds the fingerprints that share a value under one bit mask. This bucketing never misses a matching pair.
"""

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.llm import bk_trees
from openbell.llm.arrays import to_list_array, iter_block_slices, flatten_lists
from openbell.llm.columns import (
    apply_in_blocks,
    evaluate_once,
    packed,
    row_key,
    text_or_empty,
    unpacked,
)
from openbell.llm.components import connected_components, union_edges
from openbell.operators.dedup import first_per_key
from openbell.operators.joins import broadcast_if_small, lookup_join
from openbell.sources.scratch import checkpoint, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 4096

_FINGERPRINT_BITS = 64
# Target fingerprints per cell. The average cell is between 50% and 100% of this size.
_CELL_SIZE = 4 * SHARD_SIZE
_HASH_BATCH_SIZE = 2**17
_FINGERPRINT_BATCH_SIZE = 2**15


def _bitwise_majority(hash_lists: pa.Array) -> np.ndarray:
    """For each list, return an integer with the bits that are set in more than half of its hashes."""
    hashes, offsets = flatten_lists(hash_lists)
    sizes = np.diff(offsets)
    majority = np.zeros(len(hash_lists), np.int64)
    non_empty = np.flatnonzero(sizes)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T.copy()
    for bit in range(_FINGERPRINT_BITS):
        bit_counts = np.add.reduceat(
            hash_bytes[bit // 8] >> bit % 8 & 1, offsets[non_empty], dtype=np.int32
        )
        majority[non_empty] |= (bit_counts > sizes[non_empty] // 2).astype(
            np.int64
        ) << bit
    return majority


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_block_slices(
            batch["hashes"].value_lengths().to_numpy(), _HASH_BATCH_SIZE
        ):
            yield pa.record_batch(
                {
                    "key": batch["key"][row_slice],
                    "fingerprint": _bitwise_majority(batch["hashes"][row_slice]),
                }
            )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's key and fingerprint. Shingles are hashed in the JVM; only the majority vote runs in NumPy."""

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        offsets = range(1, shingle_words)
        return F.transform(
            start_words,
            lambda word, i: F.xxhash64(
                F.concat_ws(
                    " ", word, *[F.get(words, i + offset) for offset in offsets]
                )
            ),
        )

    normalized_text = F.translate(
        text_or_empty(),
        string.ascii_uppercase + "\t\n\v\f\r",
        string.ascii_lowercase + 5 * " ",
    )
    hashes = evaluate_once(
        F.array_remove(F.split(normalized_text, " "), ""), hash_shingles
    )
    hashed = docs.select(row_key("text").alias("key"), hashes.alias("hashes"))
    return hashed.mapInArrow(
        _fingerprint_batches,
        f"key {hashed.schema['key'].dataType.simpleString()}, fingerprint bigint",
    )


def _bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks, just wide enough for ``_CELL_SIZE``, such that near-duplicates agree under at least one."""
    mask_width, n_blocks = (
        max(n_fingerprints - 1, 0) // _CELL_SIZE
    ).bit_length(), max_distance + 1
    while n_blocks < _FINGERPRINT_BITS and mask_width > _FINGERPRINT_BITS * (
        1 - max_distance / n_blocks
    ):
        n_blocks += 1
    block_sets = itertools.combinations(range(n_blocks), n_blocks - max_distance)
    masks = {
        sum(
            [1 << bit for bit in range(_FINGERPRINT_BITS) if bit % n_blocks in blocks][
                :mask_width
            ]
        )
        for blocks in block_sets
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _build_bk_trees(member_lists: pa.Array) -> pa.Array:
    members, offsets = flatten_lists(member_lists)
    return to_list_array(
        bk_trees.build_trees(members.view(np.uint64), offsets).astype(np.int32), offsets
    )


def _build_sharded_trees(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build one BK-tree row per shard of each cell, with columns cell, shard, n_shards, members and steps_to_parent."""
    masks = _bucket_masks(fingerprints.count(), max_distance)
    cells = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    bucketed = fingerprints.withColumn("cell", F.explode(F.array(*cells)))
    multi_shard_cells = (
        bucketed.groupBy("cell")
        .agg(F.ceil(F.count("*") / shard_size).alias("n_shards"))
        .where("n_shards > 1")
    )
    return (
        lookup_join(bucketed, multi_shard_cells, ["cell"])
        .fillna(1, ["n_shards"])
        .groupBy(
            "cell",
            "n_shards",
            F.pmod(F.xxhash64("fingerprint"), "n_shards").alias("shard"),
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .where("size(members) > 1 or n_shards > 1")
        .withColumn(
            "steps_to_parent",
            apply_in_blocks(_build_bk_trees, F.col("members"), "array<int>"),
        )
    )


def _find_spanning_edges(searches: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Search each tree for its probes, and use union-find to reduce the matches to at most one edge per fingerprint."""
    (members, roots), (probes, probe_offsets) = flatten_lists(
        searches["members"]
    ), flatten_lists(searches["probes"])
    steps_to_parent, _ = flatten_lists(searches["steps_to_parent"])
    fingerprints, node_ids = np.unique(
        np.concatenate([members, probes]), return_inverse=True
    )
    component_ids = np.arange(len(fingerprints))
    roots = np.repeat(roots[:-1], np.diff(probe_offsets))
    matches = bk_trees.search(
        members.view(np.uint64),
        steps_to_parent,
        probes.view(np.uint64),
        roots,
        max_distance,
    )
    for probe_idx, member_idx in matches:
        union_edges(
            component_ids, node_ids[len(members) + probe_idx], node_ids[member_idx]
        )
    has_edge = fingerprints[component_ids] != fingerprints
    return pa.record_batch(
        {"left": fingerprints[component_ids][has_edge], "right": fingerprints[has_edge]}
    )


def find_connected_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the connected component label of each fingerprint within ``max_distance`` bits of another."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_block_slices(
                batch["probes"].value_lengths().to_numpy(), _FINGERPRINT_BATCH_SIZE
            ):
                yield _find_spanning_edges(batch[row_slice], max_distance)

    distinct_fingerprints = stage(fingerprints.select("fingerprint").distinct())
    trees = stage(_build_sharded_trees(distinct_fingerprints, max_distance, shard_size))
    cross_shard_searches = (
        trees.where("shard > 0")
        .selectExpr(
            "cell",
            "members as probes",
            "shard as home",
            "explode(sequence(0, shard - 1)) as shard",
        )
        .repartition("cell", "home", "shard")
        .join(
            broadcast_if_small(trees.where("shard < n_shards - 1")), ["cell", "shard"]
        )
    )
    columns = ["probes", "members", "steps_to_parent"]
    searches = (
        trees.withColumn("probes", F.col("members"))
        .select(columns)
        .union(cross_shard_searches.select(columns))
    )
    edges = searches.mapInArrow(search, "left bigint, right bigint")
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_component_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and leader, which is the smallest key in its component (null ids last)."""
    fingerprints = stage(_compute_fingerprints(docs, shingle_words))
    labelled = lookup_join(
        fingerprints,
        find_connected_components(fingerprints, max_distance),
        ["fingerprint"],
    )
    labelled = checkpoint(
        labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    components = (
        labelled.groupBy("label")
        .agg(min_key.alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return lookup_join(labelled, components, ["label"]).withColumn(
        "leader", F.coalesce("leader", "key")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id, the smallest doc_id in its connected component.

    A-Z are lowercased, and each shingle, including repeats, is hashed as the XXH64 (seed 42) of its words
    joined by spaces. A text with fewer than ``shingle_words`` words is a single shingle. The fingerprint is a
    signed 64-bit integer with the bits that are set in more than half of the hashes. Fingerprints within
    a Hamming distance of ``max_distance`` are connected.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate rows
    are preserved in the result. Null doc_ids sort last, so component_id is null only if every doc_id
    in the component is null.
    """
    labelled = _with_component_keys(docs, shingle_words, max_distance)
    return labelled.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the row with the smallest doc_id in each ``find_near_duplicates`` component."""
    key_counts = (
        _with_component_keys(docs, shingle_words, max_distance)
        .groupBy("key", "leader")
        .count()
    )
    duplicate_keys = stage(
        key_counts.where("key != leader or count > 1").selectExpr(
            "key", "key = leader as leads"
        )
    )
    keyed = packed(docs, row_key("text").alias("key"))
    duplicate_leader_keys = duplicate_keys.where("leads").select("key")
    deduplicated = lookup_join(
        keyed, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    if not duplicate_leader_keys.isEmpty():
        duplicate_leader_rows = lookup_join(
            keyed, duplicate_leader_keys, ["key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(duplicate_leader_rows, ["key"], [F.to_json("row")])
        )
    return unpacked(deduplicated)
