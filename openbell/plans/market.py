"""Daily market features: index levels, momentum, volatility and listing activity.

Every window here runs over a table already aggregated to one row per day, so its size is bounded by
the number of days rather than the input volume.
"""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.operators.joins import Step, prepare_as_of_lookup, prepare_lookup
from openbell.operators.quantiles import quantile
from openbell.plans.prices import latest_closes

INDEX_SYMBOLS = {"vix_close": "^VOL", "nasdaq_close": "^CMP"}
SERIES_START = date(2018, 10, 1)
SERIES_END = date(2024, 12, 31)
MARKET_SERIES_SCHEMA = {"trade_date": "date"} | dict.fromkeys(INDEX_SYMBOLS, "double")

LOOKBACK_ROWS = 30
TRADING_DAYS_PER_YEAR = 252
MARKET_FEATURES = dict.fromkeys(
    ["vix_at_pricing", "nasdaq_30d_return", "nasdaq_30d_volatility"], "double"
)

HOT_WINDOW_DAYS = 90
HOT_QUANTILE = Fraction(2, 3)


def build_daily_series(
    index_closes: DataFrame, start: date = SERIES_START, end: date = SERIES_END
) -> DataFrame:
    """Pivot both indexes into columns, with one row per day in [``start``, ``end``) on which either has a close."""
    trade_date = F.col("trade_date")
    symbol = F.col("symbol")
    filtered = index_closes.where(
        symbol.isin(*INDEX_SYMBOLS.values())
        & (trade_date >= start)
        & (trade_date < end)
    )
    close_columns = [
        F.max(F.when(symbol == code, F.col("close_price"))).alias(name)
        for name, code in INDEX_SYMBOLS.items()
    ]
    return latest_closes(filtered, "symbol").groupBy("trade_date").agg(*close_columns)


def rolling_stats(series: DataFrame, lookback: int = LOOKBACK_ROWS) -> DataFrame:
    """Compute the composite's daily log return, and its rolling sum and annualised volatility over full windows."""
    date_window = Window.orderBy("trade_date")
    trailing_window = date_window.rowsBetween(1 - lookback, Window.currentRow)
    close = F.when(F.col("nasdaq_close") > 0, F.col("nasdaq_close"))
    has_full_window = F.count("log_return").over(trailing_window) == lookback
    volatility = F.stddev_samp("log_return").over(trailing_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return series.withColumn(
        "log_return", F.log(close / F.lag(close).over(date_window))
    ).select(
        "trade_date",
        "vix_close",
        "log_return",
        F.when(has_full_window, F.sum("log_return").over(trailing_window)).alias(
            "nasdaq_30d_return"
        ),
        F.when(has_full_window, volatility).alias("nasdaq_30d_volatility"),
    )


def market_state(
    listings: DataFrame, series: DataFrame, lookback: int = LOOKBACK_ROWS
) -> Step:
    """Return a step that as-of joins the market features on ipo_date, with the matched trading day as market_date."""
    daily_features = rolling_stats(series, lookback).withColumnsRenamed(
        {"trade_date": "market_date", "vix_close": "vix_at_pricing"}
    )
    return prepare_as_of_lookup(
        listings,
        daily_features.select("market_date", *MARKET_FEATURES),
        "ipo_date",
        "market_date",
    )


def daily_listing_counts(listings: DataFrame) -> DataFrame:
    """Count listings per ipo_date as n_listings. Also supports streaming DataFrames."""
    return listings.groupBy("ipo_date").agg(F.count("*").alias("n_listings"))


def with_trailing_counts(
    daily_counts: DataFrame, days: int = HOT_WINDOW_DAYS
) -> DataFrame:
    """Add trailing_count: the number of listings on each date and in the ``days`` days before it."""
    window = Window.orderBy(F.unix_date("ipo_date")).rangeBetween(
        -days, Window.currentRow
    )
    return daily_counts.withColumn("trailing_count", F.sum("n_listings").over(window))


def market_activity(
    listings: DataFrame,
    days: int = HOT_WINDOW_DAYS,
    hot_quantile: Fraction = HOT_QUANTILE,
) -> DataFrame:
    """Return n_listings and trailing_count per ipo_date, with its ``hot_quantile`` over all listings as threshold."""
    cumulative_window = Window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_trailing_counts(
            daily_listing_counts(listings.dropna(subset=["ipo_date"])), days
        )
        .selectExpr(
            "*",
            "trailing_count as value",
            "n_listings as n",
            "sum(n_listings) over () as n_total",
        )
        .withColumn("n_before", F.sum("n").over(cumulative_window) - F.col("n"))
        .select(
            "ipo_date",
            "n_listings",
            "trailing_count",
            quantile(hot_quantile, over="over ()").alias("threshold"),
        )
    )


def hot_market(
    listings: DataFrame,
    days: int = HOT_WINDOW_DAYS,
    hot_quantile: Fraction = HOT_QUANTILE,
) -> Step:
    """Return a step that adds trailing_count and threshold from ``market_activity``, plus hot_market_dummy."""
    activity = market_activity(listings, days, hot_quantile).drop("n_listings")
    hot_market_flag = F.when(
        F.col("trailing_count") >= F.col("threshold"), 1
    ).otherwise(0)
    with_activity = prepare_lookup(activity, ["ipo_date"])
    return lambda df: with_activity(df).withColumn("hot_market_dummy", hot_market_flag)
