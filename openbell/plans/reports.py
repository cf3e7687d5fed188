"""Report tables for the study's figures. Each function reads only the columns it needs from the feature table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from openbell.operators.binning import equal_width_bins, histogram, with_quantile_bins
from openbell.operators.correlation import (
    column_correlations,
    correlation_matrix,
    spearman,
)
from openbell.operators.density import kernel_density
from openbell.operators.profiling import describe
from openbell.operators.quantiles import box_statistics, group_quantiles, trim_tails
from openbell.operators.ranks import with_row_numbers
from openbell.operators.scatter import N_BINS, Grid, sample_per_group
from openbell.plans.cleaning import TARGET
from openbell.plans.market import MARKET_FEATURES
from openbell.plans.prospectuses import UNIQUENESS
from openbell.session import run_concurrently
from openbell.sources.scratch import checkpoint

RETURN_COLUMN = "underpricing"
# Columns shown in the summary table and in the tone, correlation, scatter and bin figures.
MAIN_TONE_COLUMNS = [
    "lm_negative_ratio",
    "lm_positive_ratio",
    "lm_uncertainty_ratio",
    "lm_litigious_ratio",
]
SUMMARY_COLUMNS = [RETURN_COLUMN, TARGET, *MAIN_TONE_COLUMNS]
CORRELATION_COLUMNS = [
    RETURN_COLUMN,
    TARGET,
    "offer_price",
    *MARKET_FEATURES,
    "hot_market_dummy",
    "is_spac",
    "ipo_year",
    *MAIN_TONE_COLUMNS,
    "gunning_fog",
    UNIQUENESS,
    "word_count",
]
SCATTER_COLUMNS = [
    RETURN_COLUMN,
    "lm_negative_ratio",
    "log_offer_size",
    "vix_at_pricing",
    UNIQUENESS,
    "nasdaq_30d_return",
]
BINNED_TEXT_FEATURES = [
    "risk_factors_word_count",
    "lm_negative_ratio",
    "lm_uncertainty_ratio",
    UNIQUENESS,
]
SAMPLED_POINTS, SAMPLE_SEED = 500, 42

# The order in which the figures show sectors.
SECTOR_DISPLAY_ORDER = [
    "Healthcare",
    "Technology",
    "Financials",
    "SPAC",
    "Communication Services",
    "Consumer Discretionary",
    "Consumer Staples",
    "Energy",
    "Industrials",
    "Materials",
    "Real Estate",
]
MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Round computed values to this many decimals before comparing, so floating-point error cannot affect ordering.
COMPARISON_DECIMALS = 9

_MEDIAN = {"median_return": 0.5}
_QUARTILES = {"q25": 0.25, "median_return": 0.5, "q75": 0.75}


def _report_rank(*order: Column | str) -> Column:
    """Rank rows over an unpartitioned window. Use only on reports already limited to a fixed row count."""
    return F.row_number().over(Window.orderBy(*order))


def _rank_sectors(report: DataFrame, metric: Column, output_col: str) -> DataFrame:
    """Rank sectors by a metric in ascending order. Sector labels are free text, so their cardinality is unbounded."""
    ranked = with_row_numbers(
        report.withColumn("_measure", metric), ["_measure", "sector"], output_col
    )
    return ranked.select(*report.columns, F.col(output_col).cast("int"))


def return_histograms(features: DataFrame) -> DataFrame:
    """Build return histograms: 80 bins over all values, and 60 bins after trimming 1% from each tail."""
    full = histogram(features, RETURN_COLUMN, 80).select(
        F.lit("full").alias("panel"), "*"
    )
    trimmed = histogram(
        trim_tails(features, RETURN_COLUMN, 0.01, 0.99), RETURN_COLUMN, 60
    ).withColumn("panel", F.lit("trimmed"))
    return full.unionByName(trimmed).withColumnRenamed("n", "n_listings")


def return_density(features: DataFrame, n_points: int = 300) -> DataFrame:
    """Evaluate the kernel density estimate of returns over the middle 99% of values."""
    returns = features.select(F.lit(RETURN_COLUMN).alias("curve"), RETURN_COLUMN)
    quantile_bounds = {"low": 0.005, "high": 0.995}
    curve = kernel_density(
        returns,
        RETURN_COLUMN,
        ["curve"],
        quantile_bounds,
        F.col("low"),
        F.col("high"),
        n_points,
    )
    return curve.select("point_no", "x", "density")


def underwriter_tier_violins(features: DataFrame, n_points: int = 100) -> DataFrame:
    """Compute the density and quartiles of returns for top-tier and other underwriters."""
    tier = (
        F.when(F.col("top_tier_underwriter") == 1, "top")
        .otherwise("other")
        .alias("tier")
    )
    quantiles = {"least": 0, "q1": 0.25, "median_return": 0.5, "q3": 0.75, "most": 1}
    x_min = F.expr("least - 2 * bandwidth")
    x_max = F.expr("most + 2 * bandwidth")
    curves = kernel_density(
        features.select(tier, RETURN_COLUMN),
        RETURN_COLUMN,
        ["tier"],
        quantiles,
        x_min,
        x_max,
        n_points,
    )
    return curves.drop("least", "most").withColumnRenamed("n", "n_listings")


def describe_returns_and_tone(features: DataFrame) -> DataFrame:
    """Compute summary statistics for raw returns, winsorised returns and the four main tone ratios."""
    return describe(features, SUMMARY_COLUMNS)


def sector_counts(features: DataFrame) -> DataFrame:
    """Count listings per sector, adding each sector's rank by count and its display order, if it has one."""
    display_order = F.nullif(
        F.array_position(F.lit(SECTOR_DISPLAY_ORDER), F.col("sector")), F.lit(0)
    )
    counts = features.groupBy("sector").agg(F.count("*").alias("n_listings"))
    ranked = _rank_sectors(counts, -F.col("n_listings"), "count_rank")
    return ranked.withColumn("display_order", display_order.cast("int"))


def sector_year_medians(features: DataFrame) -> DataFrame:
    """Compute the listing count and median winsorised return for every sector-year pair, including empty ones."""
    medians = group_quantiles(features, TARGET, _MEDIAN, ["sector", "ipo_year"])
    years = medians.agg(F.collect_set("ipo_year")).scalar()
    grid = (
        medians.select("sector")
        .distinct()
        .withColumn("years", years)
        .selectExpr("sector", "explode(years) ipo_year")
    )
    return (
        grid.join(medians, ["sector", "ipo_year"], "left")
        .fillna(0, ["n"])
        .withColumnRenamed("n", "n_listings")
    )


def sector_boxes(features: DataFrame, column: str) -> DataFrame:
    """Compute box plot statistics for a column per sector, ranked by median."""
    box_stats = box_statistics(features, column, ["sector"]).withColumnRenamed(
        "n", "n_listings"
    )
    return _rank_sectors(
        box_stats, F.round("median_value", COMPARISON_DECIMALS), "median_rank"
    )


def monthly_volume_returns(features: DataFrame) -> DataFrame:
    """Compute the listing count and median return per month."""
    monthly = features.withColumn("month_start", F.trunc("ipo_date", "month"))
    return group_quantiles(
        monthly, RETURN_COLUMN, _MEDIAN, ["month_start"]
    ).withColumnRenamed("n", "n_listings")


def year_month_volume(features: DataFrame) -> DataFrame:
    """Count listings per year, pivoted to one column per month."""
    month_counts = [
        F.count_if(F.col("ipo_month") == month).alias(f"n_{name}")
        for month, name in enumerate(MONTHS, start=1)
    ]
    return features.groupBy("ipo_year").agg(*month_counts)


def hot_cold_sector_medians(features: DataFrame, n_sectors: int = 8) -> DataFrame:
    """Compute the median winsorised return of the largest sectors in cold and hot markets."""
    regimes = {
        "cold": F.col("hot_market_dummy") == 0,
        "hot": F.col("hot_market_dummy") == 1,
    }
    return (
        group_quantiles(features, TARGET, _MEDIAN, ["sector", "hot_market_dummy"])
        .groupBy("sector")
        .agg(
            *[
                F.sum(F.when(in_regime, F.col("n")).otherwise(0)).alias(f"n_{name}")
                for name, in_regime in regimes.items()
            ],
            *[
                F.max(F.when(in_regime, F.col("median_return"))).alias(f"{name}_median")
                for name, in_regime in regimes.items()
            ],
        )
        .orderBy(F.desc(F.col("n_cold") + F.col("n_hot")), "sector")
        .limit(n_sectors)
        .withColumn(
            "hot_rank",
            _report_rank(
                F.round("hot_median", COMPARISON_DECIMALS).asc_nulls_last(), "sector"
            ),
        )
    )


def extreme_listings(features: DataFrame, n_listings: int = 15) -> DataFrame:
    """Return the top and bottom ``n_listings`` listings by return."""
    listings = features.select(
        "listing_id", "ticker", "company_name", "sector", RETURN_COLUMN
    ).dropna(subset=[RETURN_COLUMN])

    def select_top_n(label: str, order: Column) -> DataFrame:
        top_n = listings.orderBy(order, "listing_id").limit(n_listings)
        return top_n.select(
            F.lit(label).alias("side"),
            _report_rank(order, "listing_id").alias("place"),
            "*",
        )

    return select_top_n("top", F.desc(RETURN_COLUMN)).unionByName(
        select_top_n("bottom", F.asc(RETURN_COLUMN))
    )


def _points(features: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Unpivot predictors to (return, feature, x) rows, so all curves are computed in the same passes over the data."""
    return features.unpivot([RETURN_COLUMN], list(predictors), "feature", "x").dropna()


def _trimmed_points(
    features: DataFrame, predictors: Sequence[str], low: float, high: float
) -> DataFrame:
    complete_rows = checkpoint(features.select(RETURN_COLUMN, *predictors).dropna())
    return _points(trim_tails(complete_rows, RETURN_COLUMN, low, high), predictors)


def _decile_curves(points: DataFrame) -> DataFrame:
    binned = with_quantile_bins(points, "x", 10, ["feature"])
    bin_stats = binned.groupBy("feature", "bin_no").agg(
        F.count("*").alias("n_listings"), F.avg("x").alias("x_mean")
    )
    quartiles = group_quantiles(
        binned, RETURN_COLUMN, _QUARTILES, ["feature", "bin_no"]
    ).drop("n")
    return bin_stats.join(quartiles, ["feature", "bin_no"])


def tone_decile_curves(features: DataFrame) -> DataFrame:
    """Compute return quartiles per decile of each main tone ratio, using the middle 80% of returns."""
    points = _trimmed_points(features, MAIN_TONE_COLUMNS, 0.1, 0.9)
    curves, correlations = run_concurrently(
        points.sparkSession,
        lambda: _decile_curves(points),
        lambda: spearman(points, "x", RETURN_COLUMN, ["feature"]),
    )
    return curves.join(correlations.drop("n"), "feature")


def vix_decile_curve(features: DataFrame) -> DataFrame:
    """Compute the median return per VIX decile, using the middle 90% of returns."""
    return _decile_curves(
        _trimmed_points(features, ["vix_at_pricing"], 0.05, 0.95)
    ).drop("feature", "q25", "q75")


def fog_decile_curve(features: DataFrame) -> DataFrame:
    """Compute return quartiles per decile of the Gunning fog index, using the middle 90% of returns."""
    return _decile_curves(_trimmed_points(features, ["gunning_fog"], 0.05, 0.95)).drop(
        "feature"
    )


def text_feature_bin_medians(text_features: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute the median return per quantile bin for each column in ``BINNED_TEXT_FEATURES``."""
    rounded = text_features.withColumn(
        UNIQUENESS, F.round(UNIQUENESS, COMPARISON_DECIMALS)
    )
    points = checkpoint(_points(rounded, BINNED_TEXT_FEATURES))
    bin_cols = ["feature", "bin_no", "bin_low", "bin_high"]
    medians = group_quantiles(
        with_quantile_bins(points, "x", n_bins, ["feature"]),
        RETURN_COLUMN,
        _MEDIAN,
        bin_cols,
    )
    return medians.selectExpr(
        *bin_cols,
        "(bin_low + bin_high) / 2 as x_mid",
        "n as n_listings",
        "median_return",
    )


def offer_size_curve(features: DataFrame, n_bins: int = 15) -> DataFrame:
    """Compute the median return per equal-width bin of log10 offer size."""
    log_sizes = features.where("offer_size_m > 0").select(
        F.log10("offer_size_m").alias("x"), RETURN_COLUMN
    )
    binned, bins = equal_width_bins(log_sizes, "x", n_bins)
    return bins.join(
        group_quantiles(binned, RETURN_COLUMN, _MEDIAN, ["bin_no"]), "bin_no", "left"
    ).selectExpr(
        *bins.columns,
        "(bin_low + bin_high) / 2 as x_mid",
        "coalesce(n, 0) as n_listings",
        "median_return",
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the return and the main deal, market and text columns."""
    return correlation_matrix(features, CORRELATION_COLUMNS)


def top_correlated_features(features: DataFrame, n_features: int = 20) -> DataFrame:
    """Compute the correlation matrix of the return (rank 0) and the numeric columns most correlated with it."""
    numeric_cols = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]
    top_correlations = (
        column_correlations(
            features,
            [
                (name, RETURN_COLUMN)
                for name in numeric_cols
                if name not in ("listing_id", RETURN_COLUMN)
            ],
        )
        .dropna()
        .orderBy(
            F.desc(F.round(F.abs("correlation"), COMPARISON_DECIMALS)), "feature_a"
        )
        .take(n_features)
    )
    ranked_features = [RETURN_COLUMN, *[row["feature_a"] for row in top_correlations]]
    rank_cols = [
        (F.array_position(F.lit(ranked_features), F.col(f"feature_{suffix}")) - 1)
        .cast("int")
        .alias(f"rank_{suffix}")
        for suffix in "ab"
    ]
    return correlation_matrix(features, ranked_features).select(
        "feature_a", "feature_b", *rank_cols, "correlation"
    )


def _market_regime() -> Column:
    return (
        F.when(F.col("hot_market_dummy") == 1, "Hot").otherwise("Cold").alias("market")
    )


def predictor_scatter_points(features: DataFrame) -> DataFrame:
    """Return listings with no nulls in ``SCATTER_COLUMNS``, labelled by market regime."""
    return features.dropna(subset=SCATTER_COLUMNS).select(
        "listing_id", _market_regime(), *SCATTER_COLUMNS
    )


def listing_scatter_points(features: DataFrame) -> DataFrame:
    """Build scatter points of each listing's return against log10 offer size and VIX, dropping null x values."""
    panels = {
        "offer_size": F.log10("offer_size_m"),
        "volatility": F.col("vix_at_pricing"),
    }
    wide = features.withColumns(panels).select(
        "listing_id", RETURN_COLUMN, _market_regime(), *panels
    )
    points = wide.unpivot(
        ["listing_id", RETURN_COLUMN, "market"], list(panels), "panel", "x"
    )
    return points.dropna(subset=["x"]).select(
        "panel", "listing_id", "x", RETURN_COLUMN, "market"
    )


def scatter_grid(features: DataFrame, n_bins: int = N_BINS) -> Grid:
    """Build a grid per ``listing_scatter_points`` panel, shared by both market regimes so they are comparable."""
    return Grid(
        checkpoint(listing_scatter_points(features)),
        "panel",
        "x",
        RETURN_COLUMN,
        n_bins,
    )


def scatter_sample(
    features: DataFrame, size: int = SAMPLED_POINTS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample up to ``size`` rows of ``listing_scatter_points`` per panel and market regime, with sampling weights."""
    return sample_per_group(
        checkpoint(listing_scatter_points(features)),
        ["panel", "market"],
        "listing_id",
        size,
        seed,
    )
