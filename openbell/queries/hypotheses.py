"""Queries that run statistical significance tests."""

from pyspark.sql import DataFrame, SparkSession

from openbell.plans import hypotheses
from openbell.plans.calendar import DEAL_KEY
from openbell.plans.cleaning import TARGET
from openbell.plans.features import add_text_features
from openbell.plans.reports import RETURN_COLUMN
from openbell.queries.features import feature_columns
from openbell.sources.raw import RawTables


def tech_return_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether technology listings have higher first-day returns than other listings."""
    return hypotheses.run_tech_returns_test(
        feature_columns(spark, data_dir, "sector", TARGET)
    )


def hot_market_bootstrap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the median return is higher in hot markets, with a 95% confidence interval for the difference."""
    return hypotheses.run_hot_market_test(
        feature_columns(spark, data_dir, "hot_market_dummy", TARGET)
    )


def negative_tone_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether more negative prospectus tone is associated with higher returns."""
    return hypotheses.run_negative_tone_test(
        feature_columns(spark, data_dir, "lm_negative_ratio", TARGET)
    )


def vix_variance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether return variance differs across terciles of market volatility."""
    return hypotheses.run_volatility_variance_test(
        feature_columns(spark, data_dir, "vix_at_pricing", TARGET)
    )


def underwriter_variance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether return variance differs between top-tier and other underwriters."""
    return hypotheses.run_underwriter_variance_test(
        feature_columns(spark, data_dir, "top_tier_underwriter", TARGET)
    )


def text_likelihood_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether text features improve a linear model of the return over financial features alone."""
    columns = [
        "listing_id",
        *DEAL_KEY,
        "sector",
        TARGET,
        *hypotheses.FINANCIAL_REGRESSORS,
    ]
    features = feature_columns(spark, data_dir, *columns)
    return hypotheses.run_text_likelihood_ratio_test(
        features, add_text_features(features, RawTables(spark, data_dir))
    )[0]


def group_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-sided Mann-Whitney tests of the return across five binary splits of the listings."""
    columns = ["sector", "hot_market_dummy", "top_tier_underwriter", RETURN_COLUMN]
    return hypotheses.group_comparisons(feature_columns(spark, data_dir, *columns))


def rank_correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Spearman correlation tests of the return against five text features and market volatility."""
    return hypotheses.rank_correlations(
        feature_columns(
            spark, data_dir, RETURN_COLUMN, *hypotheses.RANK_CORRELATION_COLUMNS
        )
    )
