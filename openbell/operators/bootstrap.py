"""Bootstrap medians without resampling rows.

Sampling n rows with replacement is equivalent to drawing n uniform variates and reading the sorted
values at those quantiles. The resample's median depends only on the middle order statistics of the
variates, which follow a Beta distribution. Each replicate therefore costs two draws and two lookups
regardless of n, and has exactly the same distribution as a full resample.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.operators.quantiles import quantile
from openbell.operators.ranks import value_distribution
from openbell.sources.literals import literal_table

_DRAWS_SCHEMA = {"replicate": "int", "in_a": "boolean", "index": "bigint"}


def sample_median_indexes(
    n: int, n_replicates: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample each replicate's two middle values, as 0-based indexes into the n sorted values."""
    middle_rank = (n + 1) // 2
    lower = rng.beta(middle_rank, n + 1 - middle_rank, n_replicates)
    upper = (
        lower
        if n % 2
        else lower + (1 - lower) * rng.beta(1, n - middle_rank, n_replicates)
    )
    return np.minimum(np.column_stack([lower, upper]) * n, n - 1).astype(np.int64)


def bootstrap_median_difference(
    df: DataFrame, value_col: str, in_a_col: str, n_replicates: int, seed: int
) -> DataFrame:
    """Bootstrap the median of group A (rows where ``in_a_col`` is true) minus the median of group B (false).

    Returns one row: n_a, n_b, median_a, median_b, difference, p_value (the fraction of replicates at or
    below zero), and the 95% percentile interval ci_low and ci_high.
    """
    spark = df.sparkSession
    distribution = value_distribution(
        df.select(F.col(in_a_col).alias("in_a"), value_col).dropna(),
        value_col,
        ["in_a"],
    )
    group_stats = distribution.groupBy("in_a").agg(F.sum("n"), quantile(0.5)).collect()
    sizes = {group: size for group, size, _ in group_stats}
    medians = {group: median for group, _, median in group_stats}

    rng = np.random.default_rng(seed)
    groups = (True, False) if len(sizes) == 2 else ()
    indexes = {
        group: sample_median_indexes(sizes[group], n_replicates, rng)
        for group in groups
    }
    draws = [
        (replicate, group, index)
        for group in groups
        for replicate, pair in enumerate(indexes[group].tolist())
        for index in pair
    ]
    # All draws fall within a few sqrt(n) of the middle, so only that range is exploded to one row per index.
    index_ranges = literal_table(
        spark,
        [
            (group, int(group_indexes.min()), int(group_indexes.max()))
            for group, group_indexes in indexes.items()
        ],
        {"in_a": "boolean", "first": "bigint", "last": "bigint"},
    )
    middle_values = (
        distribution.join(F.broadcast(index_ranges), "in_a")
        .selectExpr(
            "in_a",
            "value",
            "greatest(n_before, first) as first",
            "least(n_before + n - 1, last) as last",
        )
        .where("first <= last")
        .selectExpr("in_a", "value", "explode(sequence(first, last)) as index")
    )
    differences = (
        middle_values.join(
            literal_table(spark, draws, _DRAWS_SCHEMA), ["in_a", "index"]
        )
        .groupBy("replicate")
        .agg(
            F.expr(
                "avg(value) filter (where in_a) - avg(value) filter (where not in_a)"
            ).alias("difference")
        )
    )

    median_a, median_b = (
        F.lit(medians.get(group)).cast("double") for group in (True, False)
    )
    return value_distribution(differences, "difference").agg(
        F.lit(sizes.get(True, 0)).cast("bigint").alias("n_a"),
        F.lit(sizes.get(False, 0)).cast("bigint").alias("n_b"),
        median_a.alias("median_a"),
        median_b.alias("median_b"),
        (median_a - median_b).alias("difference"),
        F.expr("sum(if(value <= 0, n, 0)) / sum(n)").alias("p_value"),
        quantile(0.025).alias("ci_low"),
        quantile(0.975).alias("ci_high"),
    )
