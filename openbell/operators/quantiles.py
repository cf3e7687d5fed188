"""Exact quantiles, with tail trimming and box plot statistics built on them.

Spark's built-in ``percentile`` buffers all distinct values of a group in one task's memory. Here a
quantile is an ordinary aggregate over a ``value_distribution``, so no group has to fit in memory.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.operators.joins import lookup_join
from openbell.operators.ranks import value_distribution

Probability = Fraction | float

_WHISKER_IQR_FACTOR = 1.5
# Prevents floating-point error from turning a value exactly on a Tukey fence into an outlier.
_FENCE_TOLERANCE = 1e-9


def quantile(probability: Probability, weight: str = "n", over: str = "") -> Column:
    """Build an aggregate that computes a quantile from a ``value_distribution``; null if there are no values.

    Interpolates linearly at position p * (n - 1) of the sorted values. The position is computed
    with integer arithmetic, so a quantile that falls on a value equals it exactly, and downstream
    filters and bins are unaffected by rounding error. Pass an SQL ``over`` clause to use the
    aggregate as a window function.
    """
    fraction = Fraction(str(probability))
    scaled_position = f"{fraction.numerator} * ({weight}_total - 1)"

    def value_at(index: str) -> str:
        return f"double(max(if({weight} > 0 and {weight}_before <= {index}, value, null)) {over})"

    lower = value_at(f"{scaled_position} div {fraction.denominator}")
    upper = value_at(f"{scaled_position} div {fraction.denominator} + 1")
    return F.expr(
        f"{lower} + ({upper} - {lower}) * (max({scaled_position} % {fraction.denominator}) {over} / {fraction.denominator})"
    )


def group_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, Probability],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` and one column per named quantile for each group with non-null values."""
    quantile_exprs = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return (
        value_distribution(df, value, by)
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), *quantile_exprs)
    )


def column_quantiles(
    df: DataFrame, probabilities_by_column: Mapping[str, Sequence[Probability]]
) -> dict[str, list[float | None]]:
    """Collect quantiles of several columns in one pass, for use as literals in later steps."""
    named_probabilities = {
        str(p): p
        for probabilities in probabilities_by_column.values()
        for p in probabilities
    }
    unpivoted_df = df.unpivot([], list(probabilities_by_column), "_column", "_value")
    results = {
        row["_column"]: row.asDict()
        for row in group_quantiles(
            unpivoted_df, "_value", named_probabilities, ["_column"]
        ).collect()
    }
    return {
        column: [
            results.get(column, {}).get(str(p)) for p in probabilities_by_column[column]
        ]
        for column in probabilities_by_column
    }


def trim_tails(
    df: DataFrame, column: str, low: Probability, high: Probability
) -> DataFrame:
    """Keep the rows between the ``low`` and ``high`` quantiles of a column, inclusive."""
    lower_bound, upper_bound = column_quantiles(df, {column: [low, high]})[column]
    return df.where(F.col(column).between(F.lit(lower_bound), F.lit(upper_bound)))


def box_statistics(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return n, q1, median_value, q3, whisker_low, whisker_high and n_outliers for each group.

    The whiskers extend to the most extreme values within 1.5 interquartile ranges of the box.
    """
    distribution_df = value_distribution(df, value, by)
    quartiles = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    quartiles_df = distribution_df.groupBy(*by).agg(
        *[quantile(p).alias(name) for name, p in quartiles.items()]
    )
    fence_offset = _WHISKER_IQR_FACTOR * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        lookup_join(distribution_df, quartiles_df, by)
        .groupBy(*by, *quartiles)
        .agg(
            F.sum("n").alias("n"),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
        .select(*by, "n", *quartiles, "whisker_low", "whisker_high", "n_outliers")
    )
