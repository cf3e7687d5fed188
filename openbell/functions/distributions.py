"""Upper-tail probabilities (survival functions) for the significance tests.

Small tails are computed directly rather than as 1 - CDF, so that very small p-values do not lose
precision. The continued fractions are from Abramowitz and Stegun, 6.5.31 and 26.5.8.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

MIN_PROBABILITY = 1e-300

_TOLERANCE = 1e-15
_MAX_TERMS = 1_000_000


def p_value(tail_fn: Callable[..., float], *arg_cols: Column) -> Column:
    """Compute a p-value per row by applying ``tail_fn`` to ``arg_cols``. Return null if any argument is null."""

    @F.pandas_udf(DoubleType())
    def tail_probability(batch: pd.DataFrame) -> pd.Series:
        complete_rows = batch.dropna()
        p_values = [
            clamp_underflow(tail_fn(*row))
            for row in complete_rows.itertuples(index=False)
        ]
        return pd.Series(p_values, complete_rows.index, float).reindex(batch.index)

    aliased_cols = [
        col.cast("double").alias(f"argument_{i}") for i, col in enumerate(arg_cols)
    ]
    return tail_probability(F.struct(*aliased_cols))


def clamp_underflow(probability: float) -> float:
    """Flush probabilities below ``MIN_PROBABILITY``, which are close to floating-point underflow, to zero."""
    return 0.0 if probability < MIN_PROBABILITY else probability


def normal_tail(z: float) -> float:
    """Return P(Z > z) for a standard normal Z."""
    return math.erfc(z / math.sqrt(2)) / 2


def doubled_normal_tail(z: float) -> float:
    """Return 2 * P(Z > z), capped at 1: the two-sided p-value of a continuity-corrected z statistic."""
    return min(1.0, 2 * normal_tail(z))


def two_sided_correlation_tail(r: float, n: float) -> float:
    """Return P(|R| > |r|) for n independent pairs, using Student's t with n - 2 degrees of freedom."""
    if abs(r) > 1 - 10 * _TOLERANCE:
        return 0.0
    return _regularised_incomplete_beta((n - 2) / 2, 0.5, (1 - r) * (1 + r), r * r)


def correlation_tail(r: float, n: float) -> float:
    """Return the one-sided P(R > r) for n independent pairs, which exceeds 0.5 for negative r."""
    one_sided_p = two_sided_correlation_tail(r, n) / 2
    return one_sided_p if r >= 0 else 1 - one_sided_p


def f_tail(f: float, df_between: float, df_within: float) -> float:
    """Return P(F > f) for the F distribution."""
    denom = df_within + df_between * f
    return _regularised_incomplete_beta(
        df_within / 2, df_between / 2, df_within / denom, df_between * f / denom
    )


def chi_square_tail(statistic: float, df: float) -> float:
    """Return P(X > statistic) for a chi-square X with ``df`` degrees of freedom."""
    if statistic <= 0:
        return 1.0
    a, x = df / 2, statistic / 2
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x >= a + 1:
        return scale / _continued_fraction(
            x + 1 - a, ((k * (a - k), x + 1 - a + 2 * k) for k in itertools.count(1))
        )
    terms = itertools.accumulate(
        itertools.count(1), lambda term, k: term * x / (a + k), initial=1.0
    )
    return 1 - scale / a * math.fsum(
        itertools.takewhile(lambda term: term > _TOLERANCE / 100, terms)
    )


def kolmogorov_tail(x: float) -> float:
    """Return P(K > x) for the limiting Kolmogorov distribution, using whichever series converges faster at x."""
    if x <= 0:
        return 1.0
    if x < 1:
        return 1 - math.sqrt(2 * math.pi) / x * sum(
            math.exp(-((k * math.pi / x) ** 2) / 8) for k in (1, 3, 5, 7)
        )
    return 2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 7))


def _regularised_incomplete_beta(
    a: float, b: float, x: float, one_minus_x: float
) -> float:
    """Evaluate the regularised incomplete beta function at x. ``one_minus_x`` is passed in to avoid rounding error."""
    if x <= 0 or one_minus_x <= 0:
        return 0.0 if x <= 0 else 1.0
    if x * (b + 1) > one_minus_x * (a + 1):
        return 1 - _regularised_incomplete_beta(b, a, one_minus_x, x)

    def generate_terms() -> Iterator[tuple[float, float]]:
        for m in itertools.count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    log_scale = (
        a * math.log(x)
        + b * math.log(one_minus_x)
        + math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
    )
    return math.exp(log_scale) / a / _continued_fraction(1.0, generate_terms())


def _continued_fraction(start: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate start + a1 / (b1 + a2 / (b2 + ...)) from the (a, b) pairs, using Lentz's method."""
    value, c, d = start, start, 0.0
    for a, b in itertools.islice(terms, _MAX_TERMS):
        c = b + a / c or MIN_PROBABILITY
        d = 1 / (b + a * d or MIN_PROBABILITY)
        value *= c * d
        if abs(c * d - 1) < _TOLERANCE:
            break
    return value
