"""Tests for k-means clustering against a pure-Python reference implementation."""

import hashlib
import math
from random import Random

import pytest

from openbell.llm import clustering
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    sort_null_safe,
    with_clashing_columns,
)
from tests.support import index_by_key, final_plan, to_records, table

GRID_2D = clustering.Grid(dimensions=2, steps_per_unit=4)
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [None, 1.0],
    [math.nan, 1.0],
    [1.0, -math.inf],
]


def vectors(spark, rows):
    return table(spark, "vec_id bigint; embedding array<double>", rows)


def find_nearest_centroid(point, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_kmeans(rows, n_clusters, n_iterations):
    points = [(key, [math.floor(4 * x) for x in vector]) for key, vector in rows]
    candidates = sorted(
        (key is None, hashlib.sha256(f"1:{key}".encode()).hexdigest(), point)
        for key, point in points
    )
    centroids = [point for *_, point in candidates[:n_clusters]]
    for _ in range(n_iterations):
        clusters = [
            [p for _, p in points if find_nearest_centroid(p, centroids)[1] == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(axis) // len(members) for axis in zip(*members)] or old
            for members, old in zip(clusters, centroids)
        ]
    return centroids, [
        (key, *find_nearest_centroid(point, centroids)) for key, point in points
    ]


def test_matches_reference_with_edge_cases_ties_and_negative_means(spark):
    rng = Random(3)
    valid_rows = [
        (i - 9, [rng.randint(-9, 5) / 3, rng.randint(-9, 5) / 3]) for i in range(120)
    ]
    valid_rows += [
        valid_rows[0],
        valid_rows[0],
        (None, [0.5, 0.5]),
        (2**62, [-0.0, 1e-9]),
    ]
    df = with_clashing_columns(
        vectors(spark, valid_rows + list(enumerate(INVALID_VECTORS, 500)))
    ).repartition(3)
    model = clustering.fit(df, 7, 3, grid=GRID_2D)
    centroids, expected = reference_kmeans(valid_rows, 7, 3)
    actual = to_records(model.assign(df))
    assert model.centroids == centroids
    assert sort_null_safe(
        (row["vec_id"], row["distance"], row["cluster"]) for row in actual
    ) == sort_null_safe(expected)
    assert_clashing_columns_unchanged(actual)

    distances = [
        [distance for _, distance, cluster in expected if cluster == i]
        for i in range(7)
    ]
    summary = index_by_key(
        model.summary(model.assign(df)),
        "cluster",
        "n_vectors",
        "cluster_inertia",
        "inertia",
    )
    assert summary == {
        i: (len(values), sum(values), sum(map(sum, distances)))
        for i, values in enumerate(distances)
    }


def test_ties_go_to_first_centroid_and_empty_clusters_are_retained(spark):
    df = vectors(spark, [(i, [1.0, 1.0]) for i in range(3)])
    model = clustering.fit(df, 5, grid=GRID_2D)
    assert index_by_key(
        model.summary(model.assign(df)), "cluster", "centroid", "n_vectors"
    ) == {
        0: ([4, 4], 3),
        1: ([4, 4], 0),
        2: ([4, 4], 0),
    }


def test_overflowing_distance_is_null_and_ranks_last(spark):
    model = clustering.Clustering(GRID_2D, [[2**32, 0], [0, 0]])
    assigned_df = model.assign(
        vectors(spark, [(1, [0.0, 5e8]), (2, [1e300, 0.0]), (3, [-1e300, 1e300])])
    )
    assert index_by_key(assigned_df, "vec_id", "cluster", "distance") == {
        1: (1, 4 * 10**18),
        2: (0, 0),
        3: (0, None),
    }
    inertias = index_by_key(
        model.summary(assigned_df), "cluster", "cluster_inertia", "inertia"
    )
    assert inertias == {0: (None, None), 1: (4 * 10**18, None)}


def test_distances_within_int64_are_exact_despite_intermediate_overflow(spark):
    rng = Random(5)
    magnitudes = [0, 3, 2**30, 2**31 - 1, 2**31, 3 * 10**9, 2**32 - 7]
    points = [
        [rng.choice([-1, 1]) * rng.choice(magnitudes) for _ in range(2)]
        for _ in range(200)
    ]
    df = vectors(
        spark,
        [
            (i, [coordinate / 4 for coordinate in point])
            for i, point in enumerate(points)
        ],
    )
    expected = {
        i: find_nearest_centroid(point, points[:5]) for i, point in enumerate(points)
    }
    actual = index_by_key(
        clustering.Clustering(GRID_2D, points[:5]).assign(df),
        "vec_id",
        "distance",
        "cluster",
    )
    assert actual == {
        i: nearest if nearest[0] < 2**63 else (None, 0)
        for i, nearest in expected.items()
    }


def test_plan_does_not_grow_with_cluster_count(spark, tiny_dir):
    df = spark.read.parquet(f"{tiny_dir}/embeddings.parquet")
    models = [
        clustering.Clustering(clustering.Grid(), [[i] * 64 for i in range(n_clusters)])
        for n_clusters in (2, 300)
    ]
    small_k_plan, large_k_plan = (final_plan(model.assign(df)) for model in models)
    assert small_k_plan.count("zip_with") == large_k_plan.count("zip_with") > 0
    assert "from_json" not in large_k_plan


@pytest.mark.parametrize("embeddings", [[], INVALID_VECTORS])
def test_no_valid_vectors_yields_no_clusters(spark, embeddings):
    df = vectors(spark, enumerate(embeddings))
    model = clustering.fit(df, grid=GRID_2D)
    assert (
        model.centroids
        == model.assign(df).collect()
        == model.summary(model.assign(df)).collect()
        == []
    )


def test_assign_plan_has_no_shuffle_join_or_python_udf(spark, tiny_dir):
    model = clustering.Clustering(clustering.Grid(), [[0] * 64, [1] * 64])
    plan = final_plan(
        model.assign(spark.read.parquet(f"{tiny_dir}/embeddings.parquet"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))
    assert plan.count("array_min") == 1
