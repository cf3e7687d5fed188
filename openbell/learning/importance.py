"""Permutation importance: the drop in a model's R2 when one feature is randomly permuted."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.learning.metrics import r_squared
from openbell.operators.ranks import with_row_numbers, with_random_row_numbers

# Takes a DataFrame, a feature array column and an output column name, and adds the predictions under that name.
Predictor = Callable[[DataFrame, Column, str], DataFrame]


def permutation_importance(
    examples: DataFrame,
    features: Sequence[str],
    predict: Predictor,
    n_repeats: int,
    seed: int,
) -> DataFrame:
    """Return base_r2 per feature, with the importance_mean and importance_std of the R2 drop across repeats.

    Each repeat assigns new random row numbers and joins them to the original ones to get the replacement
    values. This is an exact permutation of all rows, and a single join covers every feature.
    The result is empty if the target is constant.
    """
    labelled_df = examples.selectExpr("key", "features", "target as actual")
    baseline_df = with_row_numbers(
        predict(labelled_df, F.col("features"), "predicted"), ["key"], "place"
    )
    base_r2, variance, n_rows = baseline_df.agg(
        r_squared(), F.var_pop("actual"), F.count("*")
    ).first()
    if base_r2 is None:
        baseline_df = baseline_df.limit(0)

    repeated_df = baseline_df.selectExpr(
        "key", "features as lent", f"explode(sequence(1, {n_repeats})) as repeat"
    )
    permuted_df = with_random_row_numbers(
        repeated_df, "key", seed, "place", ["repeat"]
    ).select("repeat", "place", "lent")
    permuted_features = F.concat(
        F.slice("features", 1, F.col("position")),
        F.array("borrowed"),
        F.slice("features", F.col("position") + 2, len(features)),
    )
    # Subtract errors row by row, so a feature that changes no prediction scores exactly 0.
    error_increase = (F.col("actual") - F.col("shuffled")) ** 2 - (
        F.col("actual") - F.col("predicted")
    ) ** 2
    replacements_df = (
        baseline_df.join(permuted_df, "place")
        .repartition(max(baseline_df.rdd.getNumPartitions() * n_repeats, 1), "place")
        .select(
            "repeat",
            "features",
            "actual",
            "predicted",
            F.posexplode("lent").alias("position", "borrowed"),
        )
    )
    # Skip unchanged values, which add no error. Keep the first row so every feature appears in the result.
    changed_df = replacements_df.where(
        ~F.get("features", "position").eqNullSafe(F.col("borrowed"))
        | (F.col("place") == 1)
    )
    return (
        predict(changed_df, permuted_features, "shuffled")
        .groupBy("position", "repeat")
        .agg(
            F.try_divide(F.sum(error_increase), n_rows * F.lit(variance)).alias("drop")
        )
        .groupBy(F.get(F.lit(list(features)), "position").alias("feature"))
        .agg(
            F.lit(base_r2).cast("double").alias("base_r2"),
            F.avg("drop").alias("importance_mean"),
            F.stddev_pop("drop").alias("importance_std"),
        )
    )
