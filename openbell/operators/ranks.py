"""Skew-resistant running totals, row numbers and ranks over groups of any size.

A plain window processes each group in a single task. These operators range-partition the rows into
roughly equal partitions instead, so a group with a third of the rows gets a third of the tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from openbell.operators.joins import broadcast_if_small, lookup_join
from openbell.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame, order: Sequence[str], weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``.

    ``order`` must be unique within each group. Each range partition is summed independently and then
    offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable when the DataFrame is reused.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    if partitioned_df.rdd.getNumPartitions() <= 1:
        # Spark has determined that the data fits in one partition, so no offsets or further shuffle are needed.
        return (
            partitioned_df.coalesce(1)
            .withColumns(
                _running_total_columns(
                    weights, Window.partitionBy("_range", *by), order
                )
            )
            .drop("_range")
        )

    partitioned_df = partitioned_df.withColumn("_slice", F.struct(*by, "_range"))
    subtotals_df = partitioned_df.groupBy(*by, "_range", "_slice").agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    offset_exprs = _running_total_columns(weights, Window.partitionBy(*by), ["_range"])
    offsets_df = subtotals_df.select(
        "_slice", *[total.alias(name) for name, total in offset_exprs.items()]
    )
    range_window = Window.partitionBy("_range", *by).orderBy(*order)
    return (
        partitioned_df.join(broadcast_if_small(offsets_df), "_slice")
        .repartitionById(partitioned_df.rdd.getNumPartitions(), F.col("_range"))
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_before")
                + _exclusive_running_sum(name, range_window)
                for name in weights
            }
        )
        .drop("_range", "_slice")
    )


def _exclusive_running_sum(weight: str, window: WindowSpec) -> Column:
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(weight)


def _running_total_columns(
    weights: Sequence[str], group_window: WindowSpec, order: Sequence[str]
) -> dict[str, Column]:
    running_sums = {
        f"{weight}_before": _exclusive_running_sum(weight, group_window.orderBy(*order))
        for weight in weights
    }
    return running_sums | {
        f"{weight}_total": F.sum(weight).over(group_window) for weight in weights
    }


def with_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``, and the group size as ``<output_col>_total``."""
    totals_df = with_running_totals(
        df.withColumn(output_col, F.lit(1)), order, [output_col], by
    )
    return totals_df.withColumn(output_col, F.col(f"{output_col}_before") + 1).drop(
        f"{output_col}_before"
    )


def with_random_row_numbers(
    df: DataFrame, key: str, seed: int, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows in a pseudo-random order that depends only on key, group, seed and ``output_col``."""
    hashed_df = df.withColumn(
        "_draw", F.xxhash64(F.lit(seed), F.lit(output_col), *by, key)
    )
    return with_row_numbers(hashed_df, ["_draw", key], output_col, by).drop("_draw")


def value_distribution(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct non-null values with their counts: value, n, n_before and n_total.

    Equal values are pre-aggregated before the shuffle, so ties reduce the data instead of causing skew.
    """
    counts_df = (
        df.dropna(subset=[value])
        .groupBy(*by, F.col(value).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return with_running_totals(counts_df, ["value"], ["n"], by)


def average_rank() -> Column:
    """Return the 1-based average rank of the tied values in a ``value_distribution`` row."""
    return F.col("n_before") + (F.col("n") + 1) / 2


def with_average_ranks(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_rank`` within the group for each column; ties share their average rank."""
    unpivoted_df = df.unpivot(list(by), list(columns), "_column", "_value")
    distribution_df = value_distribution(unpivoted_df, "_value", [*by, "_column"])
    for name in columns:
        column_distribution_df = distribution_df.where(F.col("_column") == name)
        ranks_df = column_distribution_df.select(
            *by, F.col("value").alias(name), average_rank().alias(f"{name}_rank")
        )
        df = lookup_join(df, ranks_df, [*by, name])
    return df
