"""Quantile bins, equal-width bins and histograms."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.functions.numbers import clip
from openbell.operators.joins import lookup_join
from openbell.operators.quantiles import quantile
from openbell.operators.ranks import value_distribution

# Keeps a value that lies exactly on an edge in the bin that includes that edge, despite floating-point error.
_EDGE_TOLERANCE = 1e-9
# Fraction of the value range by which the first right-closed bin is extended downwards.
_FIRST_BIN_MARGIN = 0.001


def with_quantile_bins(
    df: DataFrame, value_col: str, n_bins: int, by: Sequence[str]
) -> DataFrame:
    """Bin each group by its quantiles, adding a 1-based bin_no and the edges bin_low and bin_high.

    Unlike ``ntile``, this keeps ties in the same bin: duplicate edges are merged, and bins are
    right-closed. Rows with a null value are dropped.
    """
    quantile_edges = F.array_distinct(
        F.array(*[quantile(Fraction(k, n_bins)) for k in range(n_bins + 1)])
    )
    edges_by_group = (
        value_distribution(df, value_col, by)
        .groupBy(*by)
        .agg(quantile_edges.alias("_edges"))
    )
    edges, bin_no = F.col("_edges"), F.col("bin_no")
    return (
        lookup_join(df.dropna(subset=[value_col]), edges_by_group, by)
        .withColumn(
            "bin_no",
            F.greatest(
                F.size(F.filter(edges, lambda edge: edge < F.col(value_col))), F.lit(1)
            ),
        )
        .withColumns(
            {
                "bin_low": edges[bin_no - 1],
                "bin_high": edges[F.least(bin_no, F.size(edges) - 1)],
            }
        )
        .drop("_edges")
    )


def equal_width_bins(
    df: DataFrame, value_col: str, n_bins: int
) -> tuple[DataFrame, DataFrame]:
    """Split a column's range into equal-width, right-closed bins.

    Returns the input with a 1-based bin_no, and a table of all bins: bin_no, bin_low and bin_high.
    Both are empty if the column has fewer than two distinct values.
    """
    low, high = df.agg(F.min(value_col), F.max(value_col)).first()
    if low == high:
        low, high, df, n_bins = 0.0, 1.0, df.limit(0), 0
    width = (high - low) / max(n_bins, 1)
    bin_no = F.col("id").cast("int")
    bins = df.sparkSession.range(1, n_bins + 1, numPartitions=1).select(
        bin_no.alias("bin_no"),
        F.when(bin_no == 1, low - _FIRST_BIN_MARGIN * (high - low))
        .otherwise(low + (bin_no - 1) * width)
        .alias("bin_low"),
        (low + bin_no * width).alias("bin_high"),
    )
    assigned_bin = clip(
        F.ceil((F.col(value_col) - low) / width - _EDGE_TOLERANCE), 1, n_bins
    )
    return df.withColumn("bin_no", assigned_bin.cast("int")), bins


def histogram(df: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """Count values in equal-width, left-closed bins, returning bin_no, bin_low, bin_high, n and density.

    Bins are numbered from 0, and empty bins are kept. A constant column gets a range of width 1.
    """
    df = df.dropna(subset=[value_col])
    total, low, high = df.agg(F.count("*"), F.min(value_col), F.max(value_col)).first()
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    width = (high - low) / n_bins
    assigned_bin = clip(
        F.floor((F.col(value_col) - low) / width + _EDGE_TOLERANCE), 0, n_bins - 1
    )
    counts = df.groupBy(assigned_bin.alias("id")).count()
    bin_no = F.col("id").cast("int")
    n = F.coalesce("count", F.lit(0))
    return (
        df.sparkSession.range(n_bins if total else 0, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            bin_no.alias("bin_no"),
            (low + bin_no * width).alias("bin_low"),
            (low + (bin_no + 1) * width).alias("bin_high"),
            n.alias("n"),
            F.try_divide(n / width, F.lit(total)).alias("density"),
        )
    )
