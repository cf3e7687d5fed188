"""Brute-force reference implementations of the statistics, following their textbook definitions."""

import math

import numpy as np
import pandas as pd


def ranks(values) -> np.ndarray:
    return pd.Series(values).rank().to_numpy()


def spearman(x, y) -> float:
    return np.corrcoef(ranks(x), ranks(y))[0, 1]


def integrate_upper_tail(log_density, start: float) -> float:
    """Integrate a density from ``start`` to infinity."""
    log_offsets = np.linspace(-30, 30, 200_001)
    return float(
        np.trapezoid(
            np.exp(log_density(start + np.exp(log_offsets)) + log_offsets), log_offsets
        )
    )


def normal_tail(z: float) -> float:
    return integrate_upper_tail(lambda x: -x * x / 2 - math.log(2 * math.pi) / 2, z)


def t_upper_tail(t: float, df: float) -> float:
    log_norm = (
        math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(df * math.pi) / 2
    )
    return integrate_upper_tail(
        lambda x: log_norm - (df + 1) / 2 * np.log1p(x * x / df), t
    )


def correlation_tail(r: float, n: int) -> float:
    return t_upper_tail(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)


def chi_square_tail(statistic: float, df: float) -> float:
    log_norm = -df / 2 * math.log(2) - math.lgamma(df / 2)
    return integrate_upper_tail(
        lambda x: log_norm + (df / 2 - 1) * np.log(x) - x / 2, statistic
    )


def f_tail(f: float, d1: float, d2: float) -> float:
    log_norm = (
        math.lgamma((d1 + d2) / 2)
        - math.lgamma(d1 / 2)
        - math.lgamma(d2 / 2)
        + d1 / 2 * math.log(d1 / d2)
    )
    return integrate_upper_tail(
        lambda x: log_norm
        + (d1 / 2 - 1) * np.log(x)
        - (d1 + d2) / 2 * np.log1p(d1 * x / d2),
        f,
    )


def kolmogorov_tail(x: float) -> float:
    return 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 2000)
    )


def two_sample_tests(a, b) -> dict[str, float]:
    """Compute Mann-Whitney U over all pairs, and Kolmogorov-Smirnov by comparing the ECDFs at every value."""
    a, b = np.asarray(a), np.asarray(b)
    n_pairs, n = len(a) * len(b), len(a) + len(b)
    u = (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2
    values, tie_counts = np.unique(np.concatenate([a, b]), return_counts=True)
    u_std = math.sqrt(
        n_pairs / 12 * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
    )
    ks_statistic = max(
        abs((a <= value).mean() - (b <= value).mean()) for value in values
    )
    return {
        "n_a": len(a),
        "n_b": len(b),
        "median_a": np.median(a),
        "median_b": np.median(b),
        "u_statistic": u,
        "p_greater": normal_tail((u - n_pairs / 2 - 0.5) / u_std),
        "p_two_sided": min(1.0, 2 * normal_tail((abs(u - n_pairs / 2) - 0.5) / u_std)),
        "rank_biserial": 2 * u / n_pairs - 1,
        "ks_statistic": ks_statistic,
        "ks_p_value": kolmogorov_tail(ks_statistic * math.sqrt(n_pairs / n)),
    }


def kruskal_wallis(groups) -> dict[str, float]:
    values = np.concatenate(groups)
    n = len(values)
    tie_counts = np.unique(values, return_counts=True)[1]
    ranks_by_group = np.split(
        ranks(values), np.cumsum([len(group) for group in groups])[:-1]
    )
    h = 12 / (n * (n + 1)) * sum(
        group_ranks.sum() ** 2 / len(group_ranks) for group_ranks in ranks_by_group
    ) - 3 * (n + 1)
    h /= 1 - (tie_counts**3 - tie_counts).sum() / (n**3 - n)
    return {"statistic": h, "p_value": chi_square_tail(h, len(groups) - 1)}


def levene(groups) -> dict[str, float]:
    deviations = [np.abs(group - np.median(group)) for group in map(np.asarray, groups)]
    pooled = np.concatenate(deviations)
    k = len(groups)
    ms_between = sum(len(z) * (z.mean() - pooled.mean()) ** 2 for z in deviations) / (
        k - 1
    )
    ms_within = sum(((z - z.mean()) ** 2).sum() for z in deviations) / (len(pooled) - k)
    return {
        "statistic": ms_between / ms_within,
        "p_value": f_tail(ms_between / ms_within, k - 1, len(pooled) - k),
    }


def bootstrap_median_differences(a, b, n_resamples: int) -> np.ndarray:
    rng = np.random.default_rng(7)
    medians = [
        np.median(rng.choice(group, (n_resamples, len(group))), axis=1)
        for group in (a, b)
    ]
    return medians[0] - medians[1]


def ridge(x: np.ndarray, y: np.ndarray, alpha: float):
    """Fit ridge regression by least squares on a penalty-augmented design matrix, and return the prediction function."""
    x_augmented = np.vstack([x - x.mean(axis=0), math.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        x_augmented, np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    )[0]
    return lambda x_new: y.mean() + (x_new - x.mean(axis=0)) @ weights


def fit_predict_tree(
    x: np.ndarray, y: np.ndarray, max_depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search, and return its in-sample predictions."""
    best_error = y.var() * len(y) - 1e-9
    best_left_mask = None
    for feature in x.T if max_depth else ():
        for threshold in np.unique(feature):
            left_mask = feature <= threshold
            if min(left_mask.sum(), (~left_mask).sum()) >= min_leaf_rows:
                error = (
                    y[left_mask].var() * left_mask.sum()
                    + y[~left_mask].var() * (~left_mask).sum()
                )
                if error < best_error:
                    best_error = error - 1e-9
                    best_left_mask = left_mask
    predictions = np.full(len(y), y.mean())
    for mask in () if best_left_mask is None else (best_left_mask, ~best_left_mask):
        predictions[mask] = fit_predict_tree(
            x[mask], y[mask], max_depth - 1, min_leaf_rows
        )
    return predictions
