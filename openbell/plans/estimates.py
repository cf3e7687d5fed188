"""Sketch-based approximate statistics, computed in one scan with fixed memory and a small known error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.functions.numbers import clip
from openbell.functions.text import is_token
from openbell.operators.profiling import estimate_distinct
from openbell.operators.terms import count_terms_per_batch
from openbell.plans.cleaning import WINSOR_QUANTILES

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_CATEGORICAL_COLUMNS = [
    "ticker",
    "company_name",
    "exchange_name",
    "lead_underwriter",
    "sector",
    "industry",
]


def winsorised_returns(
    listings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Clip returns to approximate winsorising bounds and flag the clipped rows."""
    bounds = listings.agg(
        F.percentile_approx("underpricing", list(WINSOR_QUANTILES), accuracy)
    ).first()[0]
    lower_bound, upper_bound = bounds or (None, None)
    clipped = clip(F.col("underpricing"), lower_bound, upper_bound)
    return listings.select(
        "listing_id",
        "underpricing",
        F.lit(lower_bound).cast("double").alias("lower_bound"),
        F.lit(upper_bound).cast("double").alias("upper_bound"),
        clipped.alias("clipped_return"),
        (clipped != F.col("underpricing")).alias("in_tail"),
    )


def sector_year_quartiles(
    features: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute listing counts and approximate return quartiles per sector and year."""
    quartiles = F.percentile_approx("underpricing", [0.25, 0.5, 0.75], accuracy)
    return features.groupBy("sector", "ipo_year").agg(
        F.count("*").alias("n_listings"),
        *[
            quartiles[index].alias(name)
            for index, name in enumerate(["q1", "median_return", "q3"])
        ],
    )


def estimate_distinct_counts(
    listings: DataFrame, bars: DataFrame, files: DataFrame
) -> DataFrame:
    """Estimate distinct counts of categories, tickers, ticker-date pairs and tokens in the raw inputs."""
    term_counts = count_terms_per_batch(files, "body", is_token)
    return (
        estimate_distinct(listings, {name: [name] for name in _CATEGORICAL_COLUMNS})
        .unionByName(
            estimate_distinct(
                bars, {"bar_ticker": ["ticker"], "bar_day": ["ticker", "trade_date"]}
            )
        )
        .unionByName(
            estimate_distinct(term_counts, {"token": ["term"]}, weight="total_count")
        )
    )
