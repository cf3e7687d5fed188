"""Shapley values for a tree model, estimated by permutation sampling.

Each permutation starts from a background row and substitutes the explained row's features one at a time.
A feature's marginal contribution is the change in the prediction at its step. All rows share the same few
permutations, and the prediction changes only when a step enters or exits a leaf. Rows that satisfy the same
split conditions of a leaf therefore get the same contributions from it, so the intermediate rows never have
to be scored or shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.learning.boosting import BoostedTrees
from openbell.learning.examples import to_matrix, to_single_precision
from openbell.learning.histograms import N_BINS, binned, descend
from openbell.learning.trees import with_predictions
from openbell.operators.ranks import with_row_numbers
from openbell.session import repartition_if_small

N_BACKGROUND_ROWS = 32


def _round_features_to_float32() -> Column:
    return to_single_precision("features").cast("array<double>")


def _select_background(
    model: BoostedTrees, train_df: DataFrame, n_rows: int
) -> tuple[float, list[list[float]]]:
    """Return the mean training prediction and the features of ``n_rows`` rows evenly spaced by prediction rank."""
    scored_df = with_predictions(model, train_df, "features").select("key", "predicted")
    ranked_df = with_row_numbers(scored_df, ["predicted", "key"], "place")
    base_value, row_count = ranked_df.agg(F.avg("predicted"), F.count("*")).first()
    ranks = [1 + (2 * i + 1) * row_count // (2 * n_rows) for i in range(n_rows)]
    key_by_rank = dict(
        ranked_df.where(F.col("place").isin(ranks)).select("place", "key").collect()
    )
    features_by_key = dict(
        train_df.where(F.col("key").isin(*key_by_rank.values()))
        .select("key", _round_features_to_float32())
        .collect()
    )
    return base_value, [features_by_key[key_by_rank[rank]] for rank in ranks]


def _sample_permutations(
    background_rows: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each permutation's background row and the step at which it substitutes each feature.

    Each background row gets a random permutation and its reverse (antithetic sampling) to reduce variance.
    """
    rng = np.random.default_rng(seed)
    permutations = [rng.permutation(len(row)) for row in background_rows]
    return background_rows.repeat(2, axis=0), np.array(
        [order.argsort() for perm in permutations for order in (perm, perm[::-1])]
    )


def _iter_leaves(tree: np.ndarray) -> Iterator[tuple]:
    """Yield each non-root leaf's value, the features on its path, and their inclusive lower and upper bin bounds."""
    bounds_by_node = {0: {}}
    for node_id, (feature, split_bin, left, value) in enumerate(
        tree[["feature", "cut", "left", "value"]].tolist()
    ):
        bounds = bounds_by_node.pop(node_id)
        if left != node_id:
            low, high = bounds.get(feature, (0, N_BINS))
            bounds_by_node |= {
                left: bounds | {feature: (low, split_bin)},
                left + 1: bounds | {feature: (split_bin + 1, high)},
            }
        elif bounds:
            yield value, list(bounds), *np.transpose(list(bounds.values()))


def _compute_leaf_weights(
    row_mask: np.ndarray, background_mask: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return a leaf's weight for each row and each feature on its path.

    The weight is the fraction of permutations that enter the leaf at that feature's step, minus the fraction
    that exit it. ``row_mask`` and ``background_mask`` flag which of the leaf's bounds are satisfied by each
    explained row and by each permutation's background row.
    """
    _, first_indices, pattern_ids = np.unique(
        row_mask @ 2 ** np.arange(row_mask.shape[1]),
        return_index=True,
        return_inverse=True,
    )
    patterns = row_mask[first_indices, None]
    is_earlier = steps[:, None, :] < steps[:, :, None]
    others_in_bounds = np.where(
        is_earlier, patterns[:, :, None], background_mask[:, None]
    ) | np.eye(row_mask.shape[1], dtype=bool)
    return (
        (patterns.astype(int) - background_mask) * others_in_bounds.all(axis=-1)
    ).mean(axis=1)[pattern_ids]


def shapley_values(
    model: BoostedTrees,
    df: DataFrame,
    train_df: DataFrame,
    seed: int,
    n_background_rows: int = N_BACKGROUND_ROWS,
) -> DataFrame:
    """Estimate Shapley values for a DataFrame with ``key`` and ``features`` columns.

    Returns one row per key and feature, with columns key, position (the feature index), contribution and
    base_value.

    base_value is the mean prediction over ``train_df``. The small residual between it and the mean background
    prediction is distributed in proportion to feature importance, so base_value plus a row's contributions
    equals its prediction, and a feature that the model never uses gets 0.
    """
    base_value, background_rows = _select_background(model, train_df, n_background_rows)
    bin_edges = model.edges
    leaves = [leaf for tree in model.nodes for leaf in _iter_leaves(tree)]
    background_bins, steps = _sample_permutations(
        binned(np.array(background_rows), bin_edges), seed
    )
    background_mean = sum(
        tree["value"][descend(tree, background_bins)].mean() for tree in model.nodes
    )
    bias_correction = model.featureImportances.toArray() * (
        background_mean - base_value
    )

    @F.arrow_udf("array<double>")
    def compute_contributions(feature_arrays: pa.Array) -> pa.Array:
        row_bins = binned(to_matrix(feature_arrays, len(bin_edges)), bin_edges)
        contributions = np.tile(bias_correction[:, None], len(row_bins))
        for value, features, low, high in leaves:
            row_mask, background_mask = (
                (low <= bins[:, features]) & (bins[:, features] <= high)
                for bins in (row_bins, background_bins)
            )
            contributions[features] += (
                value
                * _compute_leaf_weights(row_mask, background_mask, steps[:, features]).T
            )
        return pa.ListArray.from_arrays(
            np.arange(len(row_bins) + 1, dtype=np.int32) * len(bin_edges),
            contributions.T.ravel(),
        )

    contributions_df = repartition_if_small(
        df.select("key", "features"), "key"
    ).withColumn("all", compute_contributions(_round_features_to_float32()))
    exploded_col = F.posexplode_outer("all").alias("position", "contribution")
    return contributions_df.select(
        "key", exploded_col, F.lit(base_value).alias("base_value")
    )
