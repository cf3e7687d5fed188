"""Gaussian kernel density estimation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions.numbers import zero_below
from openbell.operators.joins import lookup_join
from openbell.operators.quantiles import Probability, quantile
from openbell.operators.ranks import value_distribution
from openbell.session import repartition_if_small
from openbell.sources.scratch import checkpoint

MIN_DENSITY = 1e-12

# Truncation radius in bandwidths. Beyond it, the kernel is under 1e-42 of its peak, far below reported precision.
_KERNEL_CUTOFF = 14


def kernel_density(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    quantiles: Mapping[str, Probability],
    grid_start: Column,
    grid_end: Column,
    n_points: int,
) -> DataFrame:
    """Estimate each group's density on an evenly spaced grid, using Scott's rule for the bandwidth.

    ``grid_start`` and ``grid_end`` may reference ``bandwidth`` and the columns named in ``quantiles``.
    The result has point_no, x, density, the group size n and the named quantiles. Groups with fewer
    than two distinct values are omitted.

    Each distinct value contributes only to grid points within the kernel cutoff. The bandwidth shrinks
    as the data grow, so each value affects fewer points on larger inputs.
    """
    distribution = checkpoint(value_distribution(df, value_col, by))
    group_stats = distribution.groupBy(*by).agg(
        F.count("*").alias("_distinct"),
        *[quantile(p).alias(name) for name, p in quantiles.items()]
    )
    bandwidths = df.groupBy(*by).agg(
        F.count(value_col).alias("n"),
        (F.stddev_samp(value_col) * F.count(value_col) ** -0.2).alias("bandwidth"),
    )
    grid_cols = {
        "_start": grid_start,
        "_step": (grid_end - grid_start) / (n_points - 1),
    }
    grids = checkpoint(
        lookup_join(group_stats.where("_distinct > 1"), bandwidths, by).withColumns(
            grid_cols
        )
    )

    bandwidth = F.col("bandwidth")
    last_point = F.lit(n_points - 1)
    x = F.col("_start") + F.col("point_no") * F.col("_step")

    def grid_position(n_bandwidths: int) -> Column:
        return F.try_divide(
            F.col("value") + n_bandwidths * bandwidth - F.col("_start"), F.col("_step")
        )

    lower_index = F.least(
        F.greatest(F.ceil(grid_position(-_KERNEL_CUTOFF)), F.lit(0)), last_point
    )
    upper_index = F.greatest(
        F.least(F.floor(grid_position(_KERNEL_CUTOFF)), last_point), lower_index
    )
    kernel_sums = (
        lookup_join(
            repartition_if_small(distribution, "value"),
            grids.select(*by, "bandwidth", "_start", "_step"),
            by,
            "inner",
        )
        .withColumn(
            "point_no",
            F.explode(F.sequence(lower_index.cast("int"), upper_index.cast("int"))),
        )
        .withColumn("_distance", (x - F.col("value")) / bandwidth)
        .groupBy(*by, "point_no")
        .agg(
            F.sum(
                F.col("n") * F.exp(-F.col("_distance") * F.col("_distance") / 2)
            ).alias("_kernels")
        )
    )
    density = F.coalesce("_kernels", F.lit(0.0)) / (
        F.col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        grids.withColumn("point_no", F.explode(F.sequence(F.lit(0), last_point)))
        .join(kernel_sums, [*by, "point_no"], "left")
        .select(
            *by,
            "point_no",
            x.alias("x"),
            zero_below(density, MIN_DENSITY).alias("density"),
            "n",
            *quantiles
        )
    )
