"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key in the given sort order. Null keys are treated as equal.

    Spark plans this filter as a window group limit on both sides of the shuffle. Each task therefore
    shuffles at most one row per key, regardless of the number of duplicates, and column pruning still applies.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")
