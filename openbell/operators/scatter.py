"""2D binning and per-group sampling for scatter plots with too many points to draw."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.numbers import clip, zero_if_tiny
from openbell.operators.joins import lookup_join
from openbell.operators.quantiles import Probability, group_quantiles
from openbell.sources.scratch import checkpoint

N_BINS = 60
TAIL_QUANTILES = (0.01, 0.99)

# Prevents floating-point error from moving a value exactly on a bin edge into the adjacent bin.
_EDGE_TOLERANCE = 1e-9


class Grid:
    """Equal-width ``x`` and ``y`` bins for each panel, spanning two exact quantiles of each axis.

    Bins are numbered from 0. Bin -1 is the underflow bin and bin ``n_bins`` the overflow bin, so outliers are
    counted without stretching the axes. Points with a missing ``x`` or ``y`` are dropped.
    """

    def __init__(
        self,
        points_df: DataFrame,
        panel: str,
        x: str,
        y: str,
        n_bins: int = N_BINS,
        tail_quantiles: Sequence[Probability] = TAIL_QUANTILES,
    ):
        self._points = points_df.dropna(subset=[x, y])
        self._panel = panel
        self._n_bins = n_bins
        self._axes = {"x": x, "y": y}
        axis_exprs = [
            F.col(column).cast("double").alias(axis)
            for axis, column in self._axes.items()
        ]
        unpivoted_df = self._points.unpivot([panel], axis_exprs, "axis", "position")
        probabilities = dict(zip(["low", "high"], tail_quantiles))
        self._spans = checkpoint(
            group_quantiles(unpivoted_df, "position", probabilities, [panel, "axis"])
        )

    def edges(self) -> DataFrame:
        """Return bin_low and bin_high per panel, axis and bin_no; null at the unbounded ends of the outer bins."""

        def edge_at(index: Column) -> Column:
            return F.when(
                index.between(0, self._n_bins),
                F.col("low") + index * F.expr("high - low") / self._n_bins,
            )

        bins_df = self._spans.withColumn(
            "bin_no", F.explode(F.sequence(F.lit(-1), F.lit(self._n_bins)))
        )
        edge_exprs = edge_at(F.col("bin_no")).alias("bin_low"), edge_at(
            F.col("bin_no") + 1
        ).alias("bin_high")
        return bins_df.select(self._panel, "axis", "bin_no", *edge_exprs)

    def counts(self, *by: str) -> DataFrame:
        """Return n_points, share of the group, x_mean and y_mean per panel, group and non-empty (x_bin, y_bin) cell."""
        bounds_df = self._spans.groupBy(self._panel).agg(
            *[
                F.max(F.when(F.col("axis") == axis, F.struct("low", "high"))).alias(
                    f"_{axis}"
                )
                for axis in self._axes
            ]
        )
        bin_exprs = [
            self._bin(F.col(name), F.col(f"_{axis}")).alias(f"{axis}_bin")
            for axis, name in self._axes.items()
        ]
        means = {
            f"{axis}_mean": zero_if_tiny(F.avg(name))
            for axis, name in self._axes.items()
        }
        # Each window partition is bounded by the number of grid cells.
        share = F.col("n_points") / F.sum("n_points").over(
            Window.partitionBy(self._panel, *by)
        )
        return (
            lookup_join(self._points, bounds_df, [self._panel])
            .groupBy(self._panel, *by, *bin_exprs)
            .agg(
                F.count("*").alias("n_points"),
                *[mean.alias(name) for name, mean in means.items()],
            )
            .select(
                self._panel,
                *by,
                "x_bin",
                "y_bin",
                "n_points",
                share.alias("share"),
                *means,
            )
        )

    def _bin(self, value: Column, bounds: Column) -> Column:
        low, high = bounds["low"], bounds["high"]
        bin_index = F.floor(
            F.try_divide(value - low, (high - low) / self._n_bins) + _EDGE_TOLERANCE
        )
        return (
            F.when(low - value > _EDGE_TOLERANCE, -1)
            .when(value - high > _EDGE_TOLERANCE, self._n_bins)
            .when(high - low < _EDGE_TOLERANCE, 0)
            .otherwise(clip(bin_index, 0, self._n_bins - 1))
            .cast("int")
        )


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per group, adding each row's sampling weight.

    Selects the rows with the smallest seeded hashes of ``key``. The sample is therefore independent of row order,
    is a superset of any smaller sample, and favours the same keys in all groups.
    """
    group_sizes_df = df.groupBy(F.struct(*by).alias("_group")).agg(
        F.count("*").alias("_n")
    )
    hashed_df = df.withColumns(
        {"_group": F.struct(*by), "_draw": F.xxhash64(F.lit(seed), key)}
    )
    # Pre-filter to about this many rows per group before the shuffle. The chance of too few is below 1 in 10**20.
    n_candidates = sample_size + 10 * math.sqrt(sample_size) + 50
    return (
        lookup_join(hashed_df, group_sizes_df, ["_group"])
        .where((F.col("_draw") / 2.0**64 + 0.5) * F.col("_n") <= n_candidates)
        .withColumn(
            "_place", F.row_number().over(Window.partitionBy(*by).orderBy("_draw", key))
        )
        .where(F.col("_place") <= sample_size)
        .select(
            *df.columns,
            F.greatest(F.col("_n") / sample_size, F.lit(1.0)).alias("weight"),
        )
    )
