"""Tests for ranking, quantile, binning, density, encoding and profiling operators, using NumPy and pandas as references."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from openbell.operators import binning, encoding, profiling, quantiles, ranks
from openbell.operators.density import kernel_density
from tests.support import LARGE_DATA_CONFIG, index_by_key, configured, to_records, table


@pytest.fixture(scope="module")
def sample():
    """Return skewed data with a hot key and a heavily repeated value, plus single-row, constant and all-null groups."""
    rng = np.random.default_rng(3)
    x = [
        *np.where(rng.random(200) < 0.4, 0, rng.standard_t(2, 200).round(1)),
        *rng.normal(size=41),
    ]
    pdf = pd.DataFrame(
        {
            "g": ["hot"] * 200 + ["other"] * 42 + ["one"] + ["same"] * 3 + ["none"] * 2,
            "x": [*x, None, 7.0, 0.1, 0.1, 0.1, None, None],
        }
    )
    return pdf.assign(
        no=pdf.index, y=(pdf.x.fillna(0) + rng.normal(size=len(pdf))).round()
    )


@pytest.fixture(scope="module")
def rows(spark, sample):
    records = sample.astype(object).where(sample.notna(), None).itertuples(index=False)
    return table(spark, "g string; x double; no bigint; y double", records)


def test_row_numbers(rows, sample, either_size):
    grouped = sample.sort_values(["y", "no"]).groupby("g")
    expected = dict(
        zip(grouped.obj.no, zip(grouped.cumcount() + 1, grouped.y.transform("size")))
    )
    assert (
        index_by_key(
            ranks.with_row_numbers(rows, ["y", "no"], "place", ["g"]),
            "no",
            "place",
            "place_total",
        )
        == expected
    )


def test_row_numbers_distribute_large_group_across_partitions(spark):
    with configured(spark, LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = ranks.with_row_numbers(spark.range(16_000), ["id"], "place")
        partition_counts = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.expr("place = id + 1")))
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 16_000
    assert max(count for _, count in partition_counts) < 16_000 / 10


def test_random_row_numbers_are_independent_of_partitioning(rows, sample):
    baseline = index_by_key(
        ranks.with_random_row_numbers(rows, "no", 1, "place"), "no", "place"
    )
    assert sorted(baseline.values()) == list(range(1, len(sample) + 1))
    assert (
        index_by_key(
            ranks.with_random_row_numbers(rows.repartition(5), "no", 1, "place"),
            "no",
            "place",
        )
        == baseline
    )
    assert (
        index_by_key(
            ranks.with_random_row_numbers(rows, "no", 2, "place"), "no", "place"
        )
        != baseline
    )


def test_group_quantiles(rows, sample, either_size):
    probabilities = {
        "least": 0,
        "low": 0.01,
        "third": Fraction(1, 3),
        "median": 0.5,
        "most": 1,
    }
    actual = index_by_key(
        quantiles.group_quantiles(rows, "x", probabilities, ["g"]),
        "g",
        "n",
        *probabilities,
    )
    groups = sample.dropna().groupby("g").x
    assert actual == {
        g: pytest.approx(
            (len(x), *x.quantile(list(map(float, probabilities.values()))))
        )
        for g, x in groups
    }


def test_quantile_at_data_point_is_exact(spark):
    df = table(spark, "x double; empty double", [(i * 1e-3, None) for i in range(101)])
    actual = quantiles.column_quantiles(df, {"x": [0.07, 0.29, 0.57], "empty": [0.5]})
    assert actual == {"x": [7 * 1e-3, 29 * 1e-3, 57 * 1e-3], "empty": [None]}
    assert quantiles.trim_tails(df, "x", 0.07, 0.29).count() == 23
    assert quantiles.trim_tails(df, "empty", 0.1, 0.9).count() == 0


def test_box_statistics(rows, sample, either_size):
    columns = [
        "n",
        "q1",
        "median_value",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    ]
    actual = index_by_key(quantiles.box_statistics(rows, "x", ["g"]), "g", *columns)
    for group, x in sample.dropna().groupby("g").x:
        q1, median, q3 = x.quantile([0.25, 0.5, 0.75])
        inliers = x[x.between(q1 - 1.5 * (q3 - q1) - 1e-9, q3 + 1.5 * (q3 - q1) + 1e-9)]
        expected = (
            len(x),
            q1,
            median,
            q3,
            min(inliers),
            max(inliers),
            len(x) - len(inliers),
        )
        assert actual.pop(group) == pytest.approx(expected)
    assert not actual


def test_quantile_bins_keep_ties_together(rows, sample, either_size):
    actual = index_by_key(
        binning.with_quantile_bins(rows, "x", 8, ["g"]), "no", "bin_no"
    )
    bin_indexes = (
        sample.dropna()
        .groupby("g")
        .x.transform(lambda x: pd.qcut(x, 8, labels=False, duplicates="drop"))
    )
    assert actual == (bin_indexes.fillna(0) + 1).to_dict()


def test_equal_width_bins(rows, sample):
    binned_df, bins_df = binning.equal_width_bins(rows, "y", 7)
    bin_indexes, edges = pd.cut(sample.y, 7, labels=False, retbins=True)
    assert index_by_key(binned_df, "no", "bin_no") == (bin_indexes + 1).to_dict()
    assert np.array(sorted(bins_df.collect())) == pytest.approx(
        np.column_stack([range(1, 8), edges[:-1], edges[1:]])
    )
    assert [
        df.count() for df in binning.equal_width_bins(rows.where("g = 'same'"), "x", 7)
    ] == [0, 0]


@pytest.mark.parametrize("group", ["other", "same"])
def test_histogram(rows, sample, group):
    actual = (
        binning.histogram(rows.where(F.col("g") == group), "x", 9)
        .orderBy("bin_no")
        .toPandas()
    )
    density, edges = np.histogram(sample[sample.g == group].x.dropna(), 9, density=True)
    assert actual[["bin_low", "bin_high", "density"]].values == pytest.approx(
        np.c_[edges[:-1], edges[1:], density]
    )
    assert binning.histogram(rows.where("g = 'none'"), "x", 9).count() == 0


@pytest.mark.parametrize(("low", "high"), [(0, 1), (0.4, 0.6)])
def test_kernel_density(rows, sample, either_size, low, high):
    quantile_range = {"low": low, "high": high}
    curves = (
        kernel_density(
            rows, "x", ["g"], quantile_range, F.col("low"), F.col("high"), 50
        )
        .orderBy("point_no")
        .toPandas()
    )
    assert set(curves.g) == {"hot", "other"}
    for group, curve in curves.groupby("g"):
        x = sample[sample.g == group].x.dropna()
        grid = np.linspace(*x.quantile([low, high]), 50)
        bandwidth = x.std() * len(x) ** -0.2
        kernels = (
            np.exp(-(((grid[:, None] - x.values) / bandwidth) ** 2) / 2)
            / bandwidth
            / math.sqrt(2 * math.pi)
        )
        assert curve[["x", "density"]].values == pytest.approx(
            np.c_[grid, kernels.mean(axis=1)], rel=1e-10
        )


def test_imputes_nulls_with_group_median_then_global_median(rows, sample, either_size):
    imputed = sample.x.fillna(sample.groupby("g").x.transform("median")).fillna(
        sample.x.median()
    )
    actual = index_by_key(
        encoding.fill_with_group_medians(rows, "x", ["g"]), "no", "x", "x_imputed"
    )
    assert actual == {
        row_id: (pytest.approx(imputed[row_id]), int(pd.isna(sample.x[row_id])))
        for row_id in sample.no
    }


def test_target_encoder_fits_on_training_rows_only(spark, either_size):
    records = [
        (1, "a", 1.0),
        (2, "a", 3.0),
        (3, "A", 5.0),
        (4, None, 7.0),
        (5, "a", 100.0),
        (6, "new", 100.0),
    ]
    df = table(spark, "no int; c string; y double", records)
    encoded_df = df.transform(
        encoding.fit_target_encoder(df.where("no <= 4"), ["c"], "y")
    )
    assert index_by_key(encoded_df, "no", "c_encoded") == {
        1: 2.0,
        2: 2.0,
        3: 5.0,
        4: 4.0,
        5: 2.0,
        6: 4.0,
    }


def test_one_hot_encode_drops_first_level(spark):
    df = table(spark, "c string", [("b",), ("B",), ("a",), (None,)])
    indicators = dict(
        df.select("c", encoding.one_hot_encode(df, "c", "is_", 3)).collect()
    )
    zeros = {"is_a": 0, "is_b": 0}
    assert indicators == {
        "B": zeros,
        None: zeros,
        "a": zeros | {"is_a": 1},
        "b": zeros | {"is_b": 1},
    }
    assert df.select(encoding.one_hot_encode(df, "c", "is_", 2)).first()[0] == {}


def test_missing_value_percentages_round_half_up(spark):
    df = table(
        spark,
        "a string; b double; c int",
        [("", math.nan, None), *[("nan", 1.0, 1)] * 799],
    )
    actual = index_by_key(
        profiling.count_missing_values(df),
        "column_name",
        "n_missing",
        "pct_missing",
        "report_rank",
    )
    assert actual == {"b": (1, 0.13, 1), "c": (1, 0.13, 2), "a": (0, 0.0, 3)}
    assert index_by_key(
        profiling.count_missing_values(df.limit(0)), "column_name", "pct_missing"
    ) == dict.fromkeys("abc")


def test_describe_includes_all_null_columns(spark):
    df = table(spark, "one double; none double", [(2.0, None), (None, None)])
    actual = index_by_key(
        profiling.describe(df, ["one", "none"]),
        "column_name",
        "n",
        "mean_value",
        "std_value",
        "p95",
    )
    assert actual == {"one": (1, 2.0, None, 2.0), "none": (0, None, None, None)}


def test_distinct_estimates_count_empty_strings_but_not_nulls(spark):
    df = table(
        spark,
        "a string; b int; c int",
        [("", 1, None), ("", 2, None), (" ", None, None), (None, 1, None)],
    )
    actual = to_records(
        profiling.estimate_distinct(df, {"a": ["a"], "pair": ["a", "b"], "c": ["c"]})
    )
    assert [tuple(row.values()) for row in actual] == [
        ("a", 3, 2),
        ("pair", 2, 2),
        ("c", 0, 0),
    ]
