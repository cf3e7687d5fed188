"""Queries that produce the data for individual report figures."""

from pyspark.sql import DataFrame, SparkSession

from openbell.operators.scatter import N_BINS
from openbell.plans import estimates, master, quality, reports, underwriters
from openbell.plans.calendar import DEAL_KEY
from openbell.plans.cleaning import TARGET
from openbell.plans.features import add_text_features
from openbell.plans.reports import RETURN_COLUMN
from openbell.queries.features import feature_columns
from openbell.sources.raw import RawTables
from openbell.sources.scratch import stage


def feature_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feature table's size, years and text coverage. Raises if a sector is a placeholder value."""
    return quality.validate(feature_columns(spark, data_dir, *quality.CHECKED_COLUMNS))


def feature_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that violate each data quality rule of the feature table."""
    return quality.count_feature_violations(stage(feature_columns(spark, data_dir)))


def return_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of first-day returns, with and without the extreme tails."""
    return reports.return_histograms(feature_columns(spark, data_dir, RETURN_COLUMN))


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve of first-day returns."""
    return reports.return_density(feature_columns(spark, data_dir, RETURN_COLUMN))


def describe_returns_and_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion and quantiles of the raw and winsorized returns and four tone ratios."""
    return reports.describe_returns_and_tone(
        feature_columns(spark, data_dir, *reports.SUMMARY_COLUMNS)
    )


def sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per sector and rank the sectors by count."""
    return reports.sector_counts(feature_columns(spark, data_dir, "sector"))


def sector_year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and median winsorized return by sector and year."""
    return reports.sector_year_medians(
        feature_columns(spark, data_dir, "sector", "ipo_year", TARGET)
    )


def approx_sector_year_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate return quartiles by sector and year."""
    return estimates.sector_year_quartiles(
        feature_columns(spark, data_dir, "sector", "ipo_year", RETURN_COLUMN)
    )


def sector_return_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the winsorized return by sector."""
    return reports.sector_boxes(
        feature_columns(spark, data_dir, "sector", TARGET), TARGET
    )


def sector_tone_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of negative prospectus tone by sector."""
    return reports.sector_boxes(
        feature_columns(spark, data_dir, "sector", "lm_negative_ratio"),
        "lm_negative_ratio",
    )


def monthly_volume_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and median first-day return by month."""
    return reports.monthly_volume_returns(
        feature_columns(spark, data_dir, "ipo_date", RETURN_COLUMN)
    )


def year_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings on a year-by-month grid."""
    return reports.year_month_volume(
        feature_columns(spark, data_dir, "ipo_year", "ipo_month")
    )


def hot_cold_sector_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median returns of the eight largest sectors in hot and cold markets."""
    return reports.hot_cold_sector_medians(
        feature_columns(spark, data_dir, "sector", "hot_market_dummy", TARGET)
    )


def extreme_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen and bottom fifteen listings by first-day return."""
    columns = ["listing_id", "ticker", "company_name", "sector", RETURN_COLUMN]
    return reports.extreme_listings(feature_columns(spark, data_dir, *columns))


def tone_decile_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns by decile of four tone ratios, with a rank correlation for each ratio."""
    return reports.tone_decile_curves(
        feature_columns(spark, data_dir, RETURN_COLUMN, *reports.MAIN_TONE_COLUMNS)
    )


def vix_decile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median return by decile of market volatility at pricing."""
    return reports.vix_decile_curve(
        feature_columns(spark, data_dir, RETURN_COLUMN, "vix_at_pricing")
    )


def fog_decile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns by decile of prospectus readability (Gunning fog index)."""
    return reports.fog_decile_curve(
        feature_columns(spark, data_dir, RETURN_COLUMN, "gunning_fog")
    )


def text_feature_bin_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median return in twenty quantile bins of risk section length, two tone ratios and uniqueness."""
    listings = feature_columns(
        spark, data_dir, "listing_id", *DEAL_KEY, "sector", RETURN_COLUMN
    )
    text_features = add_text_features(listings, RawTables(spark, data_dir))
    return reports.text_feature_bin_medians(
        text_features.join(listings.select("listing_id", RETURN_COLUMN), "listing_id")
    )


def offer_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median return in fifteen equal-width bins of log offer size."""
    return reports.offer_size_curve(
        feature_columns(spark, data_dir, "offer_size_m", RETURN_COLUMN)
    )


def underwriter_tier_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves and quartiles of the return for top-tier and other underwriters."""
    return reports.underwriter_tier_violins(
        feature_columns(spark, data_dir, "top_tier_underwriter", RETURN_COLUMN)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the return and fifteen deal, market and text columns."""
    return reports.feature_correlations(
        feature_columns(spark, data_dir, *reports.CORRELATION_COLUMNS)
    )


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty numeric columns most correlated with the return, and their pairwise correlations."""
    return reports.top_correlated_features(stage(feature_columns(spark, data_dir)))


def predictor_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points without missing values for the scatter and pair plots of the main predictors."""
    columns = ["listing_id", "hot_market_dummy", *reports.SCATTER_COLUMNS]
    return reports.predictor_scatter_points(feature_columns(spark, data_dir, *columns))


def _load_scatter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_columns(
        spark,
        data_dir,
        "listing_id",
        RETURN_COLUMN,
        "offer_size_m",
        "vix_at_pricing",
        "hot_market_dummy",
    )


def listing_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings' points for the scatter plots of return against offer size and market volatility."""
    return reports.listing_scatter_points(_load_scatter_columns(spark, data_dir))


def scatter_density_grid(
    spark: SparkSession, data_dir: str, n_bins: int = N_BINS
) -> DataFrame:
    """Bin the scatter points into a 2D histogram per panel and market, so plotting scales to any row count."""
    return reports.scatter_grid(_load_scatter_columns(spark, data_dir), n_bins).counts(
        "market"
    )


def scatter_grid_edges(
    spark: SparkSession, data_dir: str, n_bins: int = N_BINS
) -> DataFrame:
    """Return the bin edges of the density grid for each panel and axis."""
    return reports.scatter_grid(_load_scatter_columns(spark, data_dir), n_bins).edges()


def scatter_point_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = reports.SAMPLED_POINTS,
    seed: int = reports.SAMPLE_SEED,
) -> DataFrame:
    """Return a seeded sample of scatter points per panel and market, to overlay on the density grid."""
    return reports.scatter_sample(_load_scatter_columns(spark, data_dir), size, seed)


def underwriter_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank underwriters by annual proceeds, with deal count, median return and money left on the table."""
    return underwriters.build_league_table(
        master.build_deals(RawTables(spark, data_dir)["listings"])
    )
