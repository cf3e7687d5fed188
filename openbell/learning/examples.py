"""Training examples, cross-validation folds and holdout splits."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions.numbers import clip
from openbell.operators.ranks import with_row_numbers, with_random_row_numbers


@dataclass(frozen=True)
class Split:
    """The ``part`` numbers used to train a model and to validate it."""

    training: Sequence[int]
    validation: Sequence[int] = ()


def build_feature_array(features: Sequence[str]) -> Column:
    """Assemble feature columns into an array of doubles, in the order the model expects."""
    return F.array(*features).cast("array<double>")


def to_single_precision(features: Column | str) -> Column:
    """Cast features to float32 so rounding noise cannot decide a tree split. Out-of-range values are clipped."""
    float32_max = float(np.finfo(np.float32).max)
    return F.transform(
        features, lambda value: clip(value, -float32_max, float32_max).cast("float")
    )


def to_examples(
    df: DataFrame, key: str, features: Sequence[str], target: str, part: Column
) -> DataFrame:
    """Convert a DataFrame without nulls to the examples schema: key, part, features and target."""
    return df.select(
        F.col(key).alias("key"),
        part.cast("int").alias("part"),
        build_feature_array(features).alias("features"),
        F.col(target).cast("double").alias("target"),
    )


def to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a batch of equal-length Arrow arrays to a NumPy matrix."""
    combined = (
        arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    )
    return combined.flatten().to_numpy().reshape(-1, width)


def with_time_folds(
    df: DataFrame, date_column: str, key: str, n_folds: int
) -> DataFrame:
    """Add a chronological seq_no and split the latest rows into ``n_folds`` equal-sized validation folds.

    validation_fold is 0 for the earliest rows, which are used only for training and include any remainder.
    """
    fold_size = F.expr(f"nullif(seq_no_total div {n_folds + 1}, 0)")
    n_later_folds = F.call_function(
        "div", F.col("seq_no_total") - F.col("seq_no"), fold_size
    )
    fold = F.greatest(n_folds - n_later_folds, F.lit(0)).cast("int")
    return (
        with_row_numbers(df, [date_column, key], "seq_no")
        .withColumn("validation_fold", fold)
        .drop("seq_no_total")
    )


def build_time_fold_column(
    df: DataFrame, date_column: str, key: str, n_folds: int
) -> Column:
    """Express the validation_fold of ``with_time_folds`` as fold boundary comparisons, so only sort keys are shuffled."""
    folds_df = with_time_folds(
        df.select(date_column, key), date_column, key, n_folds
    ).where("validation_fold > 0")
    fold_starts = [
        start
        for _, start in folds_df.groupBy("validation_fold")
        .agg(F.min(F.struct(date_column, key)))
        .collect()
    ]
    boundary_checks = [
        (F.col(date_column) > day)
        | ((F.col(date_column) == day) & (F.col(key) >= min_key))
        for day, min_key in fold_starts
    ]
    return sum((check.cast("int") for check in boundary_checks), F.lit(0))


def expanding_window_splits(n_folds: int) -> list[Split]:
    """Return splits that validate on each time fold and train on all earlier folds."""
    return [Split(range(fold), [fold]) for fold in range(1, n_folds + 1)]


def with_shuffled_folds(df: DataFrame, key: str, n_folds: int, seed: int) -> DataFrame:
    """Randomly assign rows to folds numbered from 1, with sizes differing by at most one."""
    numbered_df = with_random_row_numbers(df, key, seed, "fold").drop("fold_total")
    return numbered_df.withColumn(
        "fold", ((F.col("fold") - 1) % n_folds + 1).cast("int")
    )


def k_fold_splits(n_folds: int) -> list[Split]:
    """Return splits that validate on each shuffled fold and train on all the others."""
    folds = range(1, n_folds + 1)
    return [
        Split([other for other in folds if other != fold], [fold]) for fold in folds
    ]


def with_holdout(df: DataFrame, key: str, every_n: int, seed: int) -> DataFrame:
    """Flag a random 1/``every_n`` of the rows as holdout, rounding the row count up."""
    numbered_df = with_random_row_numbers(df, key, seed, "holdout").drop(
        "holdout_total"
    )
    return numbered_df.withColumn("holdout", (F.col("holdout") - 1) % every_n == 0)
