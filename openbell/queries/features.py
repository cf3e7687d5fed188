"""Queries for individual groups of listing features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.operators.encoding import fit_target_encoder
from openbell.plans import cleaning, estimates, features, market, master, sectors
from openbell.plans.cleaning import TARGET_ENCODED_COLUMNS, TARGET
from openbell.plans.market import MARKET_FEATURES
from openbell.plans.models import train_test_label
from openbell.sources.raw import RawTables


def feature_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the requested columns of the feature table, or all columns if none are specified."""
    return features.build_feature_table(
        RawTables(spark, data_dir), columns or features.FEATURES_SCHEMA
    )


def classify_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's sector and its source: the deal's own label, a rule or the default."""
    tables = RawTables(spark, data_dir)
    classified = sectors.classify(
        master.build_deals(tables["listings"]), tables["sector_rules"]
    )
    return classified.select("listing_id", "ticker", "sector", "decided_by")


def impute_feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing underwriter ranks with sector medians and missing market features with global medians."""
    base_cols = ["listing_id", "sector", "underwriter_rank"]
    imputed = features.impute_missing_features(
        feature_columns(spark, data_dir, *base_cols, *MARKET_FEATURES)
    )
    return imputed.select(*base_cols, "underwriter_rank_imputed", *MARKET_FEATURES)


def exchange_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each listing's exchange in long format, dropping the first category."""
    listings = feature_columns(spark, data_dir, "listing_id", "exchange_name")
    return listings.select(
        "listing_id",
        F.explode(cleaning.one_hot_encode_exchange(listings)).alias(
            "indicator", "flag"
        ),
    )


def train_only_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode categorical columns, fitting on the training period only to avoid leaking test returns."""
    category_cols = list(TARGET_ENCODED_COLUMNS.values())
    listings = feature_columns(
        spark, data_dir, "listing_id", "ipo_date", TARGET, *category_cols
    )
    listings = listings.withColumn("split", train_test_label())
    encode = fit_target_encoder(
        listings.where("split = 'train'"), category_cols, TARGET
    )
    return listings.transform(encode).select(
        "listing_id", "split", *TARGET_ENCODED_COLUMNS
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's year, quarter, month, weekday, quarter-end flag and days from filing to pricing."""
    return feature_columns(
        spark, data_dir, "listing_id", "ipo_date", *features.CALENDAR_FEATURES
    )


def market_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the composite index's daily log return, rolling return and rolling volatility."""
    return market.rolling_stats(
        market.build_daily_series(RawTables(spark, data_dir)["index_closes"])
    )


def market_features_at_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market features as of each listing date, falling back to the latest prior trading day."""
    series = market.build_daily_series(RawTables(spark, data_dir)["index_closes"])
    listings = feature_columns(spark, data_dir, "listing_id", "ipo_date")
    enriched = listings.transform(market.market_state(listings, series))
    return enriched.select(*listings.columns, "market_date", *MARKET_FEATURES)


def hot_market_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings whose trailing 90-day listing count is in the top tercile."""
    listings = feature_columns(spark, data_dir, "listing_id", "ipo_date")
    flagged = listings.transform(market.hot_market(listings))
    return flagged.select(
        *listings.columns, "trailing_count", "threshold", "hot_market_dummy"
    )


def deal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's log sizes, underwriter rank, top-tier flag and SPAC flag."""
    return feature_columns(spark, data_dir, "listing_id", *features.DEAL_FEATURES)


def approx_winsorised_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorise returns at the approximate 1st and 99th percentiles, which avoids shuffling the values."""
    return estimates.winsorised_returns(
        feature_columns(spark, data_dir, "listing_id", "underpricing")
    )
