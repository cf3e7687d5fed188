"""Hypothesis tests for differences between groups. Statistics are exact; p-values are asymptotic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions import distributions
from openbell.functions.distributions import p_value
from openbell.operators.joins import lookup_join
from openbell.operators.quantiles import group_quantiles, quantile
from openbell.operators.ranks import with_running_totals, with_average_ranks

# Relative tolerance within which absolute deviations from the median are treated as equal.
_ROUNDING_TOLERANCE = 1e-12


def compare_two_samples(
    rows: DataFrame, value: str, in_a: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Mann-Whitney U and Kolmogorov-Smirnov tests on rows where ``in_a`` is true (a) versus false (b).

    Returns n_a, n_b, median_a, median_b, u_statistic, p_greater, p_two_sided, rank_biserial (positive
    if a tends to be greater), ks_statistic and ks_p_value. All are derived from the cumulative counts of
    both samples over the distinct values, so computing U needs no cross join.
    """
    counts_df = (
        rows.dropna(subset=[value, in_a])
        .groupBy(*by, F.col(value).alias("value"))
        .agg(F.count_if(in_a).alias("a"), F.count_if(~F.col(in_a)).alias("b"))
    )
    tie_count = (F.col("a") + F.col("b")).cast("double")

    def ecdf(sample: str) -> Column:
        return F.try_divide(
            F.col(f"{sample}_before") + F.col(sample), F.col(f"{sample}_total")
        )

    summary_df = (
        with_running_totals(counts_df, ["value"], ["a", "b"], by)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("a"), F.lit(0)).alias("n_a"),
            F.coalesce(F.sum("b"), F.lit(0)).alias("n_b"),
            quantile(0.5, "a").alias("median_a"),
            quantile(0.5, "b").alias("median_b"),
            F.sum(F.col("a") * (F.col("b_before") + F.col("b") / 2)).alias("_wins"),
            F.sum(tie_count * tie_count * tie_count - tie_count).alias("_ties"),
            F.count("*").alias("_distinct"),
            F.max(F.abs(ecdf("a") - ecdf("b"))).alias("ks_statistic"),
        )
    )

    n = (F.col("n_a") + F.col("n_b")).cast("double")
    n_pairs = F.nullif(F.col("n_a").cast("double") * F.col("n_b"), F.lit(0.0))
    u = F.when(n_pairs.isNotNull(), F.col("_wins"))
    u_stddev = F.when(
        F.col("_distinct") > 1,
        F.sqrt(n_pairs / 12 * (n + 1 - F.try_divide("_ties", n * (n - 1)))),
    )
    u_centred = u - n_pairs / 2
    return summary_df.select(
        *by,
        "n_a",
        "n_b",
        "median_a",
        "median_b",
        u.alias("u_statistic"),
        p_value(
            distributions.normal_tail, F.try_divide(u_centred - 0.5, u_stddev)
        ).alias("p_greater"),
        p_value(
            distributions.doubled_normal_tail,
            F.try_divide(F.abs(u_centred) - 0.5, u_stddev),
        ).alias("p_two_sided"),
        (2 * u / n_pairs - 1).alias("rank_biserial"),
        "ks_statistic",
        p_value(
            distributions.kolmogorov_tail,
            F.col("ks_statistic") * F.sqrt(F.try_divide(n_pairs, n)),
        ).alias("ks_p_value"),
    )


def _anova_sums_of_squares(rows: DataFrame, value: Column, group: str) -> DataFrame:
    """Return one row with n, n_groups, the between- and within-group sums of squares, and whether values vary."""
    group_stats_df = rows.groupBy(group).agg(
        F.count("*").alias("size"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
    )
    return group_stats_df.selectExpr(
        "*", "sum(size * mean) over () / sum(size) over () as grand_mean"
    ).agg(
        F.sum("size").alias("n"),
        F.count("*").alias("n_groups"),
        F.expr("sum(size * pow(mean - grand_mean, 2))").alias("between"),
        F.expr("sum(size * variance)").alias("within"),
        F.expr("min(least) < max(most)").alias("varies"),
        F.bool_or(
            F.col("most") - F.col("least") > _ROUNDING_TOLERANCE * F.abs("most")
        ).alias("varies_within"),
    )


def kruskal_wallis(rows: DataFrame, value: str, group: str) -> DataFrame:
    """Run the Kruskal-Wallis test on a few groups, returning one row with the tie-corrected statistic and p_value.

    H is n - 1 times the proportion of rank variance explained by the groups. Both columns are
    null if there are fewer than two groups or the value is constant.
    """
    ranked_df = with_average_ranks(rows.select(group, value).dropna(), [value])
    anova_df = _anova_sums_of_squares(ranked_df, F.col(f"{value}_rank"), group)
    explained_ratio = F.try_divide("between", F.col("between") + F.col("within"))
    h = F.when(
        (F.col("n_groups") > 1) & F.col("varies"), (F.col("n") - 1) * explained_ratio
    )
    tail_probability = p_value(distributions.chi_square_tail, h, F.col("n_groups") - 1)
    return anova_df.select(h.alias("statistic"), tail_probability.alias("p_value"))


def levene(rows: DataFrame, value: str, group: str) -> DataFrame:
    """Run Levene's test for equal variances on a few groups, returning one row with statistic and p_value.

    Uses the median-centred (Brown-Forsythe) variant, which is robust to heavy tails. Both columns are null if
    there are fewer than two groups, or if the absolute deviations from the median are constant within every group.
    """
    rows = rows.select(group, value).dropna()
    medians_df = group_quantiles(rows, value, {"_median": 0.5}, [group]).drop("n")
    anova_df = _anova_sums_of_squares(
        lookup_join(rows, medians_df, [group]),
        F.abs(F.col(value) - F.col("_median")),
        group,
    )
    dof_between = F.col("n_groups") - 1
    dof_within = F.col("n") - F.col("n_groups")
    f = F.when(
        F.col("varies_within"),
        F.try_divide(F.col("between") * dof_within, F.col("within") * dof_between),
    )
    return anova_df.select(
        f.alias("statistic"),
        p_value(distributions.f_tail, f, dof_between, dof_within).alias("p_value"),
    )
