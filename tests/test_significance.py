"""Check the significance tests, and the study's hypothesis tests built on them, against reference implementations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from openbell.operators import bootstrap, significance
from openbell.plans import hypotheses
from openbell.plans.cleaning import TARGET
from tests import brute_force
from tests.support import index_by_key, to_records, table


def approx_equal(expected):
    return pytest.approx(expected, rel=1e-7, abs=1e-300)


def make_grouped_samples(spark, *groups):
    rows = [(i, i == 0, value) for i, group in enumerate(groups) for value in group]
    return table(spark, "g int; in_a boolean; x double", [*rows, (0, True, None)])


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    return [
        rng.normal(mean, std, n).round()
        for mean, std, n in [(1, 2, 60), (0, 1, 151), (0, 3, 20)]
    ]


def test_two_sample_tests_match_reference(spark, either_size, groups):
    (actual,) = to_records(
        significance.compare_two_samples(
            make_grouped_samples(spark, *groups[:2]), "x", "in_a"
        )
    )
    assert actual == approx_equal(brute_force.two_sample_tests(*groups[:2]))


def test_two_sample_tests_handle_degenerate_samples(spark):
    def get_non_null_stats(*samples):
        (result,) = to_records(
            significance.compare_two_samples(
                make_grouped_samples(spark, *samples), "x", "in_a"
            )
        )
        return {name: value for name, value in result.items() if value is not None}

    assert get_non_null_stats([], []) == {"n_a": 0, "n_b": 0}
    assert get_non_null_stats([], [1.0, 2.0]) == {"n_a": 0, "n_b": 2, "median_b": 1.5}
    all_tied = get_non_null_stats([1.0], [1.0, 1.0])
    assert (all_tied["u_statistic"], all_tied["ks_p_value"]) == (1.0, 1.0)
    assert "p_greater" not in all_tied


@pytest.mark.parametrize("name", ["kruskal_wallis", "levene"])
def test_multi_group_tests_match_reference(spark, either_size, groups, name):
    (actual,) = to_records(
        getattr(significance, name)(make_grouped_samples(spark, *groups), "x", "g")
    )
    assert actual == approx_equal(getattr(brute_force, name)(groups))


@pytest.mark.parametrize(
    ("test", "samples"),
    [
        (significance.kruskal_wallis, [[1.0, 2.0]]),
        (significance.kruskal_wallis, [[1.0, 1.0], [1.0]]),
        (significance.levene, [[1.0, 2.0, 4.0]]),
        (significance.levene, [[0.1, 0.7], [0.3, 1.9], [5.0]]),
        (significance.levene, []),
    ],
)
def test_multi_group_tests_return_null_for_degenerate_groups(spark, test, samples):
    assert test(make_grouped_samples(spark, *samples), "x", "g").collect() == [
        (None, None)
    ]


@pytest.mark.parametrize("n", [1, 2, 4, 5])
def test_sampled_median_indexes_match_exact_bootstrap_distribution(n):
    resamples = np.sort(np.indices([n] * n).reshape(n, -1).T)
    expected = (
        np.bincount(
            resamples[:, (n - 1) // 2] * n + resamples[:, n // 2], minlength=n * n
        )
        / n**n
    )
    median_indexes = bootstrap.sample_median_indexes(
        n, 200_000, np.random.default_rng(0)
    )
    assert np.bincount(
        median_indexes @ [n, 1], minlength=n * n
    ) / 200_000 == pytest.approx(expected, abs=0.004)


def assert_matches_full_bootstrap(actual: dict, a, b) -> None:
    differences = brute_force.bootstrap_median_differences(a, b, 40_000)
    ci_low_min, ci_low_max, ci_high_min, ci_high_max = np.quantile(
        differences, [0.015, 0.035, 0.965, 0.985]
    )
    assert actual["p_value"] == pytest.approx((differences <= 0).mean(), abs=0.02)
    assert ci_low_min - 1e-12 <= actual["ci_low"] <= ci_low_max + 1e-12
    assert ci_high_min - 1e-12 <= actual["ci_high"] <= ci_high_max + 1e-12


def test_bootstrap_matches_reference(spark, either_size):
    rng = np.random.default_rng(6)
    a = rng.normal(0.2, 1, 80).round(2)
    b = rng.normal(0, 1, 131).round(2)
    (actual,) = to_records(
        bootstrap.bootstrap_median_difference(
            make_grouped_samples(spark, a, b), "x", "in_a", 10_000, 42
        )
    )
    assert (actual["n_a"], actual["n_b"], actual["difference"]) == approx_equal(
        (80, 131, np.median(a) - np.median(b))
    )
    assert_matches_full_bootstrap(actual, a, b)


def test_bootstrap_handles_empty_group(spark):
    result_df = bootstrap.bootstrap_median_difference(
        make_grouped_samples(spark, [1.0, 3.0]), "x", "in_a", 100, 42
    )
    assert result_df.collect() == [(2, 0, 2.0, None, None, None, None, None)]


@pytest.fixture(scope="module")
def listings(features):
    return features.toPandas()


def split_into_terciles(listings, column):
    pdf = listings.dropna(subset=[column])
    terciles = sum(
        pdf[column] > cutoff + 1e-15 for cutoff in pdf[column].quantile([1 / 3, 2 / 3])
    )
    return pdf, [group.values for _, group in pdf[TARGET].groupby(terciles)]


def test_tech_returns(features, listings):
    is_tech = listings.sector.str.lower().str.contains(hypotheses.TECH_SECTOR_PATTERN)
    expected = brute_force.two_sample_tests(
        listings[TARGET][is_tech], listings[TARGET][~is_tech]
    )
    del expected["p_two_sided"]
    expected["rank_biserial"] *= -1
    assert tuple(hypotheses.run_tech_returns_test(features).first()) == approx_equal(
        (*expected.values(), expected["p_greater"] < 0.05)
    )


def test_hot_market_returns(features, listings):
    hot, cold = (
        listings[TARGET][listings.hot_market_dummy == flag].values for flag in (1, 0)
    )
    (actual,) = to_records(hypotheses.run_hot_market_test(features))
    assert (actual["n_hot"], actual["statistic"]) == approx_equal(
        (len(hot), np.median(hot) - np.median(cold))
    )
    assert_matches_full_bootstrap(actual, hot, cold)
    assert to_records(hypotheses.run_hot_market_test(features.repartition(3))) == [
        actual
    ]


def test_negative_tone(features, listings):
    pdf, groups = split_into_terciles(listings, "lm_negative_ratio")
    rho = brute_force.spearman(pdf.lm_negative_ratio, pdf[TARGET])
    p_value = brute_force.correlation_tail(rho, len(pdf))
    expected = (
        len(pdf),
        rho,
        p_value,
        *brute_force.kruskal_wallis(groups).values(),
        p_value < 0.05,
    )
    assert tuple(hypotheses.run_negative_tone_test(features).first()) == approx_equal(
        expected
    )


def test_volatility_variance(features, listings):
    pdf, groups = split_into_terciles(listings, "vix_at_pricing")
    statistic, p_value = brute_force.levene(groups).values()
    expected = (
        len(pdf),
        *map(len, groups),
        *[group.std(ddof=1) for group in groups],
        statistic,
        p_value,
        p_value < 0.05,
    )
    assert tuple(
        hypotheses.run_volatility_variance_test(features).first()
    ) == approx_equal(expected)


def test_underwriter_variance(features, listings):
    groups = [
        listings[TARGET][listings.top_tier_underwriter == flag].values
        for flag in (1, 0)
    ]
    statistic, p_value = brute_force.levene(groups).values()
    expected = (
        *map(len, groups),
        *[group.std() for group in groups],
        statistic,
        p_value,
        p_value < 0.05,
    )
    assert tuple(
        hypotheses.run_underwriter_variance_test(features).first()
    ) == approx_equal(expected)


@pytest.mark.parametrize("dependent", [False, True])
def test_text_likelihood_ratio(features, text_features, dependent):
    if dependent:
        text_features = text_features.withColumn(
            "fog_index_mda", 3 * F.col("lm_negative_ratio") + 1
        )
    financial_df = features.select(
        "listing_id", TARGET, *hypotheses.FINANCIAL_REGRESSORS
    )
    pdf = financial_df.join(
        text_features.select("listing_id", *hypotheses.TEXT_REGRESSORS), "listing_id"
    ).toPandas()
    y = pdf.dropna().values[:, 1]
    x = pdf.dropna().values[:, 2:]
    n, expected, log_likelihood = len(y), {}, {}
    for name, n_features, k in [("fin", 9, 10), ("full", 17, 18 - dependent)]:
        x_scaled = x[:, :n_features] / x[:, :n_features].std(axis=0)
        mse = ((y - brute_force.ridge(x_scaled, y, 0)(x_scaled)) ** 2).mean()
        log_likelihood[name] = -n / 2 * (math.log(2 * math.pi * mse) + 1)
        expected[f"{name}_adj_r2"] = 1 - mse / y.var() * (n - 1) / (n - k)
        expected[f"{name}_aic"] = 2 * k - 2 * log_likelihood[name]
        expected[f"{name}_bic"] = k * math.log(n) - 2 * log_likelihood[name]
    statistic = 2 * (log_likelihood["full"] - log_likelihood["fin"])
    p_value = brute_force.chi_square_tail(statistic, 8 - dependent)
    expected |= {
        "n": n,
        "few_rows": False,
        "statistic": statistic,
        "df_diff": 8 - dependent,
        "p_value": p_value,
    }

    result_df, models = hypotheses.run_text_likelihood_ratio_test(
        features, text_features
    )
    assert to_records(result_df) == [
        approx_equal(expected | {"reject_h0": p_value < 0.05})
    ]
    assert [len(model.weights) for model in models.values()] == [9, 17]


def test_likelihood_ratio_is_null_for_perfect_fit(features, text_features):
    result_df, _ = hypotheses.run_text_likelihood_ratio_test(
        features.withColumn(TARGET, F.col("ipo_year") / 7), text_features
    )
    assert [
        name for name, value in to_records(result_df)[0].items() if value is not None
    ] == ["n", "few_rows"]


def test_group_comparisons(features, listings):
    group_masks = {
        "technology": listings.sector == "Technology",
        "healthcare": listings.sector == "Healthcare",
        "spac": listings.sector == "SPAC",
        "hot_market": listings.hot_market_dummy == 1,
        "top_tier": listings.top_tier_underwriter == 1,
    }
    columns = ["n_a", "n_b", "median_a", "median_b", "u_statistic"]
    actual = index_by_key(
        hypotheses.group_comparisons(features), "comparison", *columns, "p_value"
    )
    for name, mask in group_masks.items():
        expected = brute_force.two_sample_tests(
            listings.underpricing[mask], listings.underpricing[~mask]
        )
        assert actual[name] == approx_equal(
            tuple(expected[column] for column in [*columns, "p_two_sided"])
        )


def test_rank_correlations(features, listings):
    actual = index_by_key(
        hypotheses.rank_correlations(features),
        "feature",
        "n",
        "spearman_rho",
        "p_value",
    )
    for name in hypotheses.RANK_CORRELATION_COLUMNS:
        pdf = listings.round({"prospectus_uniqueness": 9}).dropna(subset=[name])
        rho = brute_force.spearman(pdf[name], pdf.underpricing)
        assert actual[name] == approx_equal(
            (len(pdf), rho, 2 * brute_force.correlation_tail(abs(rho), len(pdf)))
        )


def test_run_all_with_custom_target_and_alpha(features, text_features, listings):
    results_df = hypotheses.run_all(
        features.drop(TARGET), text_features, "underpricing", alpha=0
    )
    groups = [
        listings.underpricing[listings.top_tier_underwriter == flag].values
        for flag in (1, 0)
    ]
    assert index_by_key(results_df, "hypothesis", "statistic")["H5"] == approx_equal(
        brute_force.levene(groups)["statistic"]
    )
    assert index_by_key(results_df, "hypothesis", "reject_h0") == dict.fromkeys(
        hypotheses.HYPOTHESES, False
    )


def test_run_all_returns_one_row_per_hypothesis_on_empty_input(features, text_features):
    results_df = hypotheses.run_all(features.limit(0), text_features)
    assert index_by_key(
        results_df, "hypothesis", "n", "statistic", "reject_h0"
    ) == dict.fromkeys(hypotheses.HYPOTHESES, (0, None, None))
    assert hypotheses.format_report(results_df.collect()).count("cannot be tested") == 6
