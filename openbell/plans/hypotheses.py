"""Hypothesis tests of first-day returns, run on the feature table.

``target`` is the name of the return column, and ``alpha`` is the significance level.
"""

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from openbell.functions import distributions
from openbell.functions.distributions import p_value
from openbell.learning.examples import to_examples
from openbell.learning.linear import LinearModel, cross_products
from openbell.operators.bootstrap import bootstrap_median_difference
from openbell.operators.correlation import spearman
from openbell.operators.quantiles import column_quantiles
from openbell.operators.significance import compare_two_samples, kruskal_wallis, levene
from openbell.plans.cleaning import TARGET
from openbell.plans.prospectuses import UNIQUENESS
from openbell.plans.reports import COMPARISON_DECIMALS, RETURN_COLUMN
from openbell.session import run_concurrently
from openbell.sources.literals import fill_missing_labels, literal_table
from openbell.sources.scratch import checkpoint

log = logging.getLogger(__name__)

SIGNIFICANCE_LEVEL = 0.05
# Matches lower-cased sector names that count as technology.
TECH_SECTOR_PATTERN = "tech|software|semiconductor|internet|information"
BOOTSTRAP_REPLICATES = 10_000
BOOTSTRAP_SEED = 42
TERCILES = ("low", "mid", "high")

# Regressors of the restricted linear model, followed by those that the full model adds.
FINANCIAL_REGRESSORS = [
    "log_offer_size",
    "underwriter_rank",
    "top_tier_underwriter",
    "vix_at_pricing",
    "nasdaq_30d_return",
    "hot_market_dummy",
    "ipo_year",
    "ipo_quarter",
    "sector_encoded",
]
TEXT_REGRESSORS = [
    "lm_negative_ratio",
    "lm_uncertainty_ratio",
    "lm_litigious_ratio",
    "lm_positive_ratio",
    "fog_index_mda",
    UNIQUENESS,
    "risk_factors_word_count",
    "total_prospectus_word_count",
]
SMALL_SAMPLE_THRESHOLD = 50

# Columns tested for rank correlation with the return.
RANK_CORRELATION_COLUMNS = [
    "lm_negative_ratio",
    "lm_positive_ratio",
    "lm_uncertainty_ratio",
    "gunning_fog",
    UNIQUENESS,
    "vix_at_pricing",
]
MIN_CORRELATION_ROWS = 5

_PERFECT_FIT_THRESHOLD = 1 - 1e-12
_LIKELIHOOD_RATIO_SCHEMA = (
    {
        "n": "bigint",
        "few_rows": "boolean",
        "statistic": "double",
        "df_diff": "int",
        "p_value": "double",
    }
    | {
        f"{model_name}_{metric}": "double"
        for metric in ("adj_r2", "aic", "bic")
        for model_name in ("fin", "full")
    }
    | {"reject_h0": "boolean"}
)
RESULTS_SCHEMA = (
    {"hypothesis": "string", "description": "string", "n": "bigint"}
    | dict.fromkeys(
        ["statistic", "p_value", "effect_size", "ci_low", "ci_high"], "double"
    )
    | {"reject_h0": "boolean"}
)


@dataclass(frozen=True)
class Hypothesis:
    """A description of a hypothesis test, and the result columns that hold its sample sizes."""

    null: str
    alternative: str
    test: str
    size_columns: tuple[str, ...] = ("n",)

    def __str__(self) -> str:
        return f"Null: {self.null}. Alternative: {self.alternative}. Test: {self.test}."


HYPOTHESES = {
    "H1": Hypothesis(
        "technology listings earn the same first-day returns as the others",
        "they earn more",
        "one-sided Mann-Whitney U",
        ("n_tech", "n_other"),
    ),
    "H2": Hypothesis(
        "the median return is the same in hot and cold markets",
        "it is higher in hot markets",
        "bootstrap of the difference between the medians",
        ("n_hot", "n_cold"),
    ),
    "H3": Hypothesis(
        "negative prospectus tone is unrelated to the return",
        "more negative tone goes with higher returns",
        "one-sided Spearman correlation",
    ),
    "H4": Hypothesis(
        "returns spread equally at low, middle and high market volatility",
        "their spread differs",
        "median-centred Levene",
    ),
    "H5": Hypothesis(
        "returns spread equally under top-tier and other underwriters",
        "their spread differs",
        "median-centred Levene",
        ("n_top", "n_other"),
    ),
    "H6": Hypothesis(
        "text features add nothing to a linear model on financial features",
        "they improve its fit",
        "likelihood ratio of the nested least-squares fits",
    ),
}


def _with_reject_h0(result: DataFrame, alpha: float) -> DataFrame:
    return result.withColumn("reject_h0", F.col("p_value") < alpha)


def _combine_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two single-row results into one row."""
    unioned = left.unionByName(right, allowMissingColumns=True)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def _with_terciles(features: DataFrame, column: str, target: str) -> DataFrame:
    """Bucket non-null rows into terciles of ``column``; values equal to a cut point go in the lower tercile."""
    sample = checkpoint(features.select(column, target).dropna())
    cut_points = column_quantiles(sample, {column: [Fraction(1, 3), Fraction(2, 3)]})[
        column
    ]
    tercile_index = sum(
        (F.col(column) > F.lit(cut_point)).cast("int") for cut_point in cut_points
    )
    return sample.withColumn("tercile", F.get(F.lit(list(TERCILES)), tercile_index))


def run_tech_returns_test(
    features: DataFrame, target: str = TARGET, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test H1. effect_size is 1 - 2U / (n_tech * n_other), so it is negative when technology returns are higher."""
    sample = features.select(
        F.lower("sector").rlike(TECH_SECTOR_PATTERN).alias("is_tech"), target
    )
    result = compare_two_samples(sample, target, "is_tech").selectExpr(
        "n_a as n_tech",
        "n_b as n_other",
        "median_a as tech_median",
        "median_b as other_median",
        "u_statistic as statistic",
        "p_greater as p_value",
        "0 - rank_biserial as effect_size",
        "ks_statistic",
        "ks_p_value",
    )
    return _with_reject_h0(result, alpha)


def run_hot_market_test(
    features: DataFrame,
    target: str = TARGET,
    alpha: float = SIGNIFICANCE_LEVEL,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = BOOTSTRAP_SEED,
) -> DataFrame:
    """Test H2, with a 95% confidence interval for the hot-market median minus the cold-market median."""
    sample = features.select((F.col("hot_market_dummy") == 1).alias("is_hot"), target)
    column_renames = {
        "n_a": "n_hot",
        "n_b": "n_cold",
        "median_a": "hot_median",
        "median_b": "cold_median",
        "difference": "statistic",
    }
    result = bootstrap_median_difference(sample, target, "is_hot", replicates, seed)
    return _with_reject_h0(result.withColumnsRenamed(column_renames), alpha)


def run_negative_tone_test(
    features: DataFrame, target: str = TARGET, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test H3, with a Kruskal-Wallis test across tone terciles as a non-directional robustness check."""
    sample = _with_terciles(features, "lm_negative_ratio", target)
    rho = F.when(F.col("n") >= 3, F.col("spearman_rho"))
    correlation = spearman(sample, "lm_negative_ratio", target).select(
        "n",
        rho.alias("statistic"),
        p_value(distributions.correlation_tail, rho, F.col("n")).alias("p_value"),
    )
    return _with_reject_h0(
        _combine_results(
            correlation,
            kruskal_wallis(sample, target, "tercile").toDF(
                "kw_statistic", "kw_p_value"
            ),
        ),
        alpha,
    )


def run_volatility_variance_test(
    features: DataFrame, target: str = TARGET, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test H4, reporting each tercile's size and sample standard deviation."""
    sample = _with_terciles(features, "vix_at_pricing", target)
    returns = {
        name: F.when(F.col("tercile") == name, F.col(target)) for name in TERCILES
    }
    group_stats = sample.agg(
        F.count("*").alias("n"),
        *[F.count(returns[name]).alias(f"n_{name}") for name in TERCILES],
        *[F.stddev_samp(returns[name]).alias(f"std_{name}") for name in TERCILES],
    )
    return _with_reject_h0(
        _combine_results(group_stats, levene(sample, target, "tercile")), alpha
    )


def run_underwriter_variance_test(
    features: DataFrame, target: str = TARGET, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test H5, reporting each tier's size and population standard deviation."""
    sample = features.select(
        F.when(F.col("top_tier_underwriter") == 1, "top")
        .otherwise("other")
        .alias("tier"),
        target,
    )
    returns = {
        name: F.when(F.col("tier") == name, F.col(target)) for name in ("top", "other")
    }
    group_stats = sample.agg(
        *[F.count(returns[name]).alias(f"n_{name}") for name in returns],
        *[F.stddev_pop(returns[name]).alias(f"{name}_std") for name in returns],
    )
    return _with_reject_h0(
        _combine_results(group_stats, levene(sample, target, "tier")), alpha
    )


def run_text_likelihood_ratio_test(
    features: DataFrame,
    text_features: DataFrame,
    target: str = TARGET,
    alpha: float = SIGNIFICANCE_LEVEL,
    financial: Sequence[str] = FINANCIAL_REGRESSORS,
    textual: Sequence[str] = TEXT_REGRESSORS,
) -> tuple[DataFrame, dict[str, LinearModel]]:
    """Test H6. Return the result row and, if there are enough rows, the fitted 'fin' and 'full' models.

    ``financial`` lists columns of ``features``, and ``textual`` lists columns of ``text_features``.
    """
    regressors = {"fin": list(financial), "full": [*financial, *textual]}
    selected_text_features = text_features.select("listing_id", *textual)
    sample = (
        features.select("listing_id", target, *financial)
        .join(selected_text_features, "listing_id")
        .dropna()
    )
    examples = checkpoint(
        to_examples(sample, "listing_id", regressors["full"], target, F.lit(0))
    )
    sufficient_stats = cross_products(examples, regressors["full"])
    n = sufficient_stats.count([0])
    if n < SMALL_SAMPLE_THRESHOLD:
        log.warning(
            "Only %d listings have all regressors; the likelihood ratio test is unreliable.",
            n,
        )

    result = {"n": n, "few_rows": n < SMALL_SAMPLE_THRESHOLD}
    models = {
        name: sufficient_stats.fit([0], columns)
        for name, columns in regressors.items()
        if n > len(regressors["full"]) + 1
    }
    r2 = {
        name: sufficient_stats.r_squared(model, [0]) for name, model in models.items()
    }
    if (
        r2.get("full") is not None
        and r2["full"] < _PERFECT_FIT_THRESHOLD
        and models["full"].rank > models["fin"].rank
    ):
        deviance = {}
        for name, model in models.items():
            deviance[name] = n * (
                math.log(2 * math.pi * sufficient_stats.squared_error(model, [0]) / n)
                + 1
            )
            result[f"{name}_adj_r2"] = 1 - (1 - r2[name]) * (n - 1) / (n - model.rank)
            result[f"{name}_aic"] = deviance[name] + 2 * model.rank
            result[f"{name}_bic"] = deviance[name] + math.log(n) * model.rank
        statistic = deviance["fin"] - deviance["full"]
        df_diff = models["full"].rank - models["fin"].rank
        lr_p_value = distributions.clamp_underflow(
            distributions.chi_square_tail(statistic, df_diff)
        )
        result |= {
            "statistic": statistic,
            "df_diff": df_diff,
            "p_value": lr_p_value,
            "reject_h0": lr_p_value < alpha,
        }
    return (
        literal_table(features.sparkSession, [result], _LIKELIHOOD_RATIO_SCHEMA),
        models,
    )


def group_comparisons(features: DataFrame) -> DataFrame:
    """Run two-sided Mann-Whitney tests of the raw return for five groups, each against all other listings."""
    group_conditions = {
        "technology": F.col("sector") == "Technology",
        "healthcare": F.col("sector") == "Healthcare",
        "spac": F.col("sector") == "SPAC",
        "hot_market": F.col("hot_market_dummy") == 1,
        "top_tier": F.col("top_tier_underwriter") == 1,
    }
    unpivoted = features.withColumns(group_conditions).unpivot(
        [RETURN_COLUMN], list(group_conditions), "comparison", "in_group"
    )
    results = compare_two_samples(
        unpivoted, RETURN_COLUMN, "in_group", ["comparison"]
    ).selectExpr(
        "comparison",
        "n_a",
        "n_b",
        "median_a",
        "median_b",
        "u_statistic",
        "p_two_sided as p_value",
    )
    return fill_missing_labels(
        results, "comparison", group_conditions, counts=["n_a", "n_b"]
    )


def rank_correlations(features: DataFrame) -> DataFrame:
    """Run two-sided Spearman tests of the raw return against the text features and market volatility."""
    rounded = features.withColumn(UNIQUENESS, F.round(UNIQUENESS, COMPARISON_DECIMALS))
    unpivoted = checkpoint(
        rounded.unpivot(
            [RETURN_COLUMN], RANK_CORRELATION_COLUMNS, "feature", "x"
        ).dropna()
    )
    rho = F.when(F.col("n") >= MIN_CORRELATION_ROWS, F.col("spearman_rho"))
    two_sided_p_value = p_value(
        distributions.two_sided_correlation_tail, rho, F.col("n")
    )
    results = spearman(unpivoted, "x", RETURN_COLUMN, ["feature"]).withColumns(
        {"spearman_rho": rho, "p_value": two_sided_p_value}
    )
    return fill_missing_labels(
        results, "feature", RANK_CORRELATION_COLUMNS, counts=["n"]
    )


def run_all(
    features: DataFrame,
    text_features: DataFrame,
    target: str = TARGET,
    alpha: float = SIGNIFICANCE_LEVEL,
    financial: Sequence[str] = FINANCIAL_REGRESSORS,
    textual: Sequence[str] = TEXT_REGRESSORS,
) -> DataFrame:
    """Run the six tests concurrently and return one row per test, with nulls for values that cannot be computed."""
    tests = {
        "H1": lambda: run_tech_returns_test(features, target, alpha),
        "H2": lambda: run_hot_market_test(features, target, alpha),
        "H3": lambda: run_negative_tone_test(features, target, alpha).withColumn(
            "effect_size", F.col("statistic")
        ),
        "H4": lambda: run_volatility_variance_test(features, target, alpha),
        "H5": lambda: run_underwriter_variance_test(features, target, alpha),
        "H6": lambda: run_text_likelihood_ratio_test(
            features, text_features, target, alpha, financial, textual
        )[0],
    }
    results = run_concurrently(
        features.sparkSession,
        *[lambda test=test: test().first().asDict() for test in tests.values()],
    )
    rows = [
        result
        | {
            "hypothesis": name,
            "description": str(hypothesis),
            "n": sum(result[column] for column in hypothesis.size_columns),
        }
        for (name, hypothesis), result in zip(HYPOTHESES.items(), results)
    ]
    return literal_table(features.sparkSession, rows, RESULTS_SCHEMA)


def format_report(results: Iterable[Row]) -> str:
    """Format the rows from ``run_all`` as a plain-text report."""

    def format_number(value: float | None) -> str:
        return "n/a" if value is None else f"{value:.4g}"

    decisions = {
        True: "reject the null hypothesis",
        False: "keep the null hypothesis",
        None: "cannot be tested",
    }
    sections = []
    for result in results:
        hypothesis = HYPOTHESES[result.hypothesis]
        fields = {
            "Null": hypothesis.null,
            "Alternative": hypothesis.alternative,
            "Test": f"{hypothesis.test}, {result.n:,} listings",
            "Statistic": format_number(result.statistic),
            "p-value": format_number(result.p_value),
            "Effect size": format_number(result.effect_size),
            "95% interval": (
                "n/a"
                if result.ci_low is None
                else f"{format_number(result.ci_low)} to {format_number(result.ci_high)}"
            ),
            "Decision": decisions[result.reject_h0],
        }
        sections.append(
            "\n".join(
                [
                    result.hypothesis,
                    *[f"  {label:<13} {text}" for label, text in fields.items()],
                ]
            )
        )
    return "\n\n".join(sections)
