"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force references."""

import itertools
from random import Random

import numpy as np
import pytest
import xxhash

from openbell.llm import bk_trees, queries, simhash
from openbell.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    sort_null_safe,
    generate_text,
    words_of,
)
from tests.support import index_by_key, to_records, table


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        while frontier:
            component_ids |= dict.fromkeys(frontier, root)
            unvisited = fingerprints.keys() - component_ids.keys()
            frontier = {
                b
                for a in frontier
                for b in unvisited
                if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
            }
    return component_ids


def generate_clustered_fingerprints(n_values: int) -> np.ndarray:
    """Generate distinct fingerprints by repeatedly flipping a few bits of an earlier one."""
    rng = Random(3)
    values = [0, 2**64 - 1, 0x123456789ABCDEF]
    while len(values) < n_values:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(list(dict.fromkeys(values)), np.uint64)


def group_nodes_by_label(labels: dict) -> set[frozenset]:
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_search_finds_all_values_within_radius(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 50)
    values = generate_clustered_fingerprints(300)
    offsets = np.array([0, 1, 100, len(values)])
    parent_offsets = bk_trees.build_trees(values, offsets)
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    edges = [
        (i - offset, int(values[i] ^ values[i - offset]).bit_count())
        for i, offset in enumerate(parent_offsets)
        if offset
    ]
    assert len(set(edges)) == len(values) - 3
    actual = [
        pair
        for matches in bk_trees.search(values, parent_offsets, values, roots, radius)
        for pair in zip(*matches)
    ]
    is_match = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        roots[:, None] == roots
    )
    assert sorted(actual) == list(zip(*np.nonzero(is_match)))


@pytest.mark.parametrize("n_fingerprints", [0, 10**5, 10**8, 10**11])
def test_similar_fingerprints_share_a_bucket_at_any_scale(n_fingerprints):
    masks = simhash._bucket_masks(n_fingerprints, 3)
    assert n_fingerprints <= 4 * simhash.SHARD_SIZE * 2 ** min(
        (mask % 2**64).bit_count() for mask in masks
    )
    for bits in itertools.combinations(range(0, 64, 2), 3):
        assert any(
            not mask & sum(1 << bit + bit % 4 // 2 for bit in bits) for mask in masks
        )


def test_sharding_oversized_buckets_preserves_components(spark, either_size):
    values = generate_clustered_fingerprints(400)
    signed = values.view(np.int64).tolist()
    df = table(spark, "fingerprint bigint", zip(signed + signed[:1] * 200))
    actual = index_by_key(
        simhash.find_connected_components(df, shard_size=8), "fingerprint", "label"
    )
    expected = group_nodes_by_label(
        reference_components(dict(zip(signed, values.tolist())))
    )
    assert group_nodes_by_label(actual) == {
        group for group in expected if len(group) > 1
    }


def test_default_sizes_broadcast_deep_trees_and_prune_most_comparisons(
    spark, monkeypatch
):
    random_values = np.random.default_rng(1).integers(0, 2**64, 17_000, np.uint64)
    values = np.append(random_values, random_values[:500] ^ 0b10011)
    broadcast_dfs = []
    original_broadcast = simhash.broadcast_if_small
    monkeypatch.setattr(
        simhash,
        "broadcast_if_small",
        lambda trees_df: broadcast_dfs.append(original_broadcast(trees_df))
        or broadcast_dfs[-1],
    )
    signed = values.view(np.int64).tolist()
    labels_df = simhash.find_connected_components(
        table(spark, "fingerprint bigint", zip(signed))
    )
    assert group_nodes_by_label(index_by_key(labels_df, "fingerprint", "label")) == set(
        map(frozenset, zip(signed, signed[17_000:]))
    )

    assert (
        "strategy=broadcast"
        in broadcast_dfs[0]._jdf.queryExecution().analyzed().toString()
    )
    members, parent_offsets = map(
        np.array, broadcast_dfs[0].select("members", "steps_to_parent").first()
    )
    depths = [0]
    for offset in parent_offsets[1:]:
        depths.append(depths[-offset] + 1)
    assert len(members) > simhash.SHARD_SIZE / 2 and max(depths) >= 4
    comparison_counts = []
    original_bitwise_count = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda pairs: comparison_counts.append(len(pairs))
        or original_bitwise_count(pairs),
    )
    list(
        bk_trees.search(
            members.view(np.uint64),
            parent_offsets,
            values[:1000],
            np.zeros(1000),
            simhash.MAX_DISTANCE,
        )
    )
    assert sum(comparison_counts) < 0.1 * 1000 * len(members)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(100, i) for i in range(101, 400)]
        + [(500, 501), (501, 500)]
    )
    actual = index_by_key(
        connected_components(table(spark, "left bigint; right bigint", edges)),
        "node",
        "label",
    )
    assert group_nodes_by_label(actual) == {
        frozenset(range(41)),
        frozenset(range(100, 400)),
        frozenset([500, 501]),
    }
    assert all(actual[label] == label for label in actual.values())


def test_handles_edge_cases(odd_docs, no_docs):
    component_ids = {3: 2, 4: 2, 9: 1, 2**62: -5}
    expected = [
        (
            doc_id,
            reference_fingerprint(text),
            component_ids.get(doc_id, doc_id) if text else 2,
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in simhash.find_near_duplicates(
            odd_docs
        ).collect()
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)
    assert simhash.find_near_duplicates(no_docs).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_component(spark, odd_docs):
    near_duplicate_df = documents(
        spark,
        [
            (
                20,
                generate_text(8, 60_000).upper().replace("É", "é").replace("Ö", "ö")
                + " more",
            )
        ],
    )
    docs = odd_docs.where("doc_id is distinct from 1").unionByName(
        near_duplicate_df, allowMissingColumns=True
    )
    deduplicated = to_records(simhash.drop_near_duplicates(docs))
    assert sort_null_safe([row["doc_id"]] for row in deduplicated) == sort_null_safe(
        zip([2, 5, 6, 7, 8, 9, -5, None])
    )
    assert list(deduplicated[0]) == docs.columns
    assert_clashing_columns_unchanged(deduplicated)


def test_simhash_components_query_matches_reference(spark, tiny_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    component_ids = reference_components(fingerprints)
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sample_texts
    }
    assert (
        index_by_key(
            queries.simhash_components(spark, tiny_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
