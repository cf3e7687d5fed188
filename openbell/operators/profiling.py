"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.operators.quantiles import group_quantiles
from openbell.sources.literals import fill_missing_labels

_SUMMARY_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls and NaNs of every column in one scan, and rank the columns by percentage missing."""
    column_stats = [
        F.struct(
            F.lit(position).alias("_position"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count_if(
                F.isnull(name)
                | (F.isnan(name) if data_type in ("double", "float") else False)
            ).alias("n_missing"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    # Integer arithmetic guarantees half-up rounding, which floating point does not.
    basis_points = F.expr("(20000 * n_missing + _rows) div nullif(2 * _rows, 0)")
    return (
        df.agg(F.count("*").alias("_rows"), F.array(*column_stats).alias("_entries"))
        .select("_rows", F.inline("_entries"))
        .withColumn("pct_missing", basis_points / 100)
        .withColumn(
            "report_rank",
            F.row_number().over(Window.orderBy(F.desc("pct_missing"), "_position")),
        )
        .drop("_rows", "_position")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, standard deviation, min, max and exact quantiles."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "_value")
    moments_df = unpivoted_df.groupBy("column_name").agg(
        F.count("_value").alias("n"),
        F.avg("_value").alias("mean_value"),
        F.stddev_samp("_value").alias("std_value"),
    )
    probabilities = {"min_value": 0, **_SUMMARY_QUANTILES, "max_value": 1}
    quantiles_df = group_quantiles(
        unpivoted_df, "_value", probabilities, ["column_name"]
    ).drop("n")
    return fill_missing_labels(
        moments_df.join(quantiles_df, "column_name", "left"),
        "column_name",
        columns,
        counts=["n"],
    )


def estimate_distinct(
    df: DataFrame, column_sets: dict[str, Sequence[str]], weight: str | None = None
) -> DataFrame:
    """Estimate the distinct count of each named set of columns in one scan.

    Returns subject (the set's name), the exact n_values and distinct_estimate. Rows with a null in any
    column of a set are ignored for that set. ``weight`` names a column holding each row's frequency.
    """
    estimates = []
    for subject, columns in column_sets.items():
        # Hash first so that the sketch can count multi-column values and empty strings.
        value_hash = F.when(
            ~F.array_contains(F.array(*map(F.isnull, columns)), True),
            F.xxhash64(*columns),
        )
        n_values = F.sum(F.when(value_hash.isNotNull(), F.col(weight) if weight else 1))
        estimates.append(
            F.struct(
                F.lit(subject).alias("subject"),
                F.coalesce(n_values, F.lit(0)).alias("n_values"),
                F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _SKETCH_BITS)).alias(
                    "distinct_estimate"
                ),
            )
        )
    return df.agg(F.array(*estimates).alias("_entries")).select(F.inline("_entries"))
