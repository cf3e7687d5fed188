"""Distributed lag over documents ordered by doc_id, without sorting the corpus in a single partition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openbell.llm.columns import packed, get_unused_column_name, text_or_empty
from openbell.operators.ranks import with_running_totals

RANGE_BYTES = 32 * 2**20
# Capped because every range's upper bound is sent to all tasks. Beyond this limit, ranges get larger instead.
MAX_RANGES = 500_000

_ROW_BYTES = 64
_MIN_ID = -(2**63)


def _compute_range_bounds(sizes: DataFrame, range_bytes: int) -> np.ndarray:
    """Split (id, size) rows into id ranges of roughly equal size and return their sorted, inclusive upper bounds."""
    parallelism = sizes.sparkSession.sparkContext.defaultParallelism
    running_totals = with_running_totals(
        sizes.groupBy("id").agg(F.sum("size").alias("size")), ["id"], ["size"]
    )
    n_ranges = (
        f"least(greatest(size_total div {range_bytes}, {parallelism}), {MAX_RANGES})"
    )
    upper_bounds = running_totals.groupBy(
        F.expr(f"floor(size_before / size_total * {n_ranges})")
    ).agg(F.max("id").alias("id"))
    return np.sort(upper_bounds.select("id").toArrow()["id"].to_numpy())


def with_previous_value(
    docs: DataFrame,
    value: Column,
    name: str = "previous",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value`` in doc_id order, wrapping from the first row to the last.

    A single row gets its own value. Null doc_ids sort first and ties are broken by text, so duplicate rows are
    adjacent. Rows are range-partitioned by id into about ``range_bytes`` of text each, and the boundary rows of each
    range are replicated to the next. The texts are therefore shuffled once, and long texts do not skew the tasks.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MIN_ID)).alias("id")
    bounds = _compute_range_bounds(
        docs.select(
            sort_key, (F.octet_length(text_or_empty()) + _ROW_BYTES).alias("size")
        ),
        range_bytes,
    )
    n_ranges = max(len(bounds), 1)

    @F.arrow_udf("struct<own bigint, above bigint>")
    def assign_ranges(ids: pa.Array) -> pa.Array:
        range_indices = [
            bounds.searchsorted(ids.to_numpy(), side) for side in ("left", "right")
        ]
        return pa.StructArray.from_arrays(range_indices, ["own", "above"])

    range_col = get_unused_column_name(docs, "range")
    is_original_col = get_unused_column_name(docs, "is_own")
    partitioned = (
        packed(docs, assign_ranges(sort_key).alias("ranges"))
        .withColumn("range", F.explode(F.sequence("ranges.own", "ranges.above")))
        .select(
            "row.*",
            F.expr("range = ranges.own").alias(is_original_col),
            F.expr(f"int(range % {n_ranges})").alias(range_col),
        )
        .repartitionById(n_ranges, F.col(range_col))
    )
    window = Window.partitionBy(range_col).orderBy(is_original_col, "doc_id", "text")
    return (
        partitioned.withColumn(name, F.lag(value).over(window))
        .where(F.col(is_original_col))
        .drop(range_col, is_original_col)
    )
