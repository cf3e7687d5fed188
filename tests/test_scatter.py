"""Tests for 2D binning and sampling of scatter plot points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from openbell.operators.scatter import Grid, sample_per_group
from openbell.plans import reports
from tests.support import assert_same_rows, index_by_key, to_records, table


def test_grid_size_is_bounded_and_counts_match_numpy(spark, either_size):
    x, y = np.random.default_rng(4).standard_cauchy((2, 3000))
    grid = Grid(
        table(spark, "panel int; x double; y double", zip([1] * 3000, x, y)),
        "panel",
        "x",
        "y",
        n_bins=5,
    )
    edges = [
        [-np.inf, *np.linspace(*np.quantile(values, [0.01, 0.99]), 6), np.inf]
        for values in (x, y)
    ]
    expected = np.histogram2d(x, y, edges)[0]
    cells = grid.counts().toPandas()
    assert (
        cells.n_points.tolist() == expected[cells.x_bin + 1, cells.y_bin + 1].tolist()
    )
    assert len(cells) <= 7 * 7 and cells.n_points.sum() == 3000
    assert [
        (cells.share * cells[mean_col]).sum() for mean_col in ("x_mean", "y_mean")
    ] == pytest.approx([x.mean(), y.mean()])
    lower_edges = index_by_key(grid.edges().where("axis = 'y'"), "bin_no", "bin_low")
    assert [lower_edges[bin_no] for bin_no in range(-1, 6)] == pytest.approx(
        [None, *edges[1][1:-1]]
    )


def test_constant_axis_has_one_bin_and_empty_input_has_none(spark):
    points_df = table(
        spark,
        "panel string; x int; y double",
        [("a", 3, 1e-12), ("a", 3, 1e-12), ("a", None, 5.0)],
    )
    assert Grid(points_df, "panel", "x", "y").counts().collect() == [
        ("a", 0, 0, 2, 1, 3, 0)
    ]
    assert Grid(points_df.limit(0), "panel", "x", "y").counts().collect() == []


def test_sample_selects_smallest_hashes_per_group(spark, either_size):
    df = spark.range(5000).withColumn(
        "regime", F.expr("case when id < 7 then 'rare' when id % 3 = 0 then 'hot' end")
    )
    hashed_rows = sorted(
        df.select(F.xxhash64(F.lit(1), "id"), "id", "regime").collect()
    )
    sample = to_records(
        sample_per_group(df.repartition(5), ["regime"], "id", 20, seed=1)
    )
    for regime in ("rare", "hot", None):
        ids, sampled_rows = [key for _, key, group in hashed_rows if group == regime], [
            row for row in sample if row["regime"] == regime
        ]
        assert sorted(row["id"] for row in sampled_rows) == sorted(ids[:20])
        assert sum(row["weight"] for row in sampled_rows) == pytest.approx(len(ids))


def test_scatter_sample_is_subset_of_all_points(features):
    points_df = reports.listing_scatter_points(features)
    sample_df = reports.scatter_sample(features, size=50).drop("weight")
    assert sample_df.count() == sample_df.intersect(points_df).count() == 4 * 50
    assert_same_rows(
        reports.scatter_sample(features, size=10**6).where("weight = 1").drop("weight"),
        points_df,
    )
