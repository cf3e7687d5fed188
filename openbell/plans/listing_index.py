"""Build a daily equal-weighted index of listings in their first weeks of trading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.numbers import relative_change, zero_if_tiny
from openbell.plans.prices import (
    LISTING_KEY_SCHEMA,
    filter_priced_deals,
    stored_windows,
)

STARTING_LEVEL = 100.0


def daily_returns(deals: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute each listing's daily_return between consecutive positive stored closes, including across date gaps."""
    price_windows = stored_windows(
        filter_priced_deals(deals).select(*LISTING_KEY_SCHEMA),
        closes.where("close_price > 0"),
    )
    # Include ticker in the partition keys so the window reuses the stored table's bucketing.
    listing_window = Window.partitionBy("ticker", "listing_id").orderBy("trade_date")
    return (
        price_windows.where("day_offset >= 0")
        .withColumn("previous_date", F.lag("trade_date").over(listing_window))
        .withColumn(
            "daily_return",
            relative_change(
                F.col("close_price"), F.lag("close_price").over(listing_window)
            ),
        )
        .select("listing_id", "previous_date", "trade_date", "daily_return")
        .dropna(subset=["previous_date"])
    )


def equal_weight_index(returns: DataFrame, market_series: DataFrame) -> DataFrame:
    """Aggregate ``daily_returns`` by trade date into n_listings, mean_return, index_level, drawdown and mean_excess.

    The index level compounds the mean returns. Drawdown is measured from the running peak, including the starting
    level. Excess return is a listing's return minus the NASDAQ Composite return between the same two dates, and is
    defined only if the composite has a positive close on both.

    Returns are pre-aggregated by date pair, so the input size of the market joins and window functions is bounded
    by the calendar rather than by the number of listings.
    """
    aggregations = F.count("*").alias("n"), F.sum("daily_return").alias("sum")
    period_totals = returns.groupBy("previous_date", "trade_date").agg(*aggregations)
    for date_column, close_column in [
        ("previous_date", "market_before"),
        ("trade_date", "market_after"),
    ]:
        market_closes = market_series.where("nasdaq_close > 0").selectExpr(
            f"trade_date as {date_column}", f"nasdaq_close as {close_column}"
        )
        period_totals = period_totals.join(market_closes, date_column, "left")
    market_return = relative_change(F.col("market_after"), F.col("market_before"))
    mean_excess = F.sum(F.col("sum") - F.col("n") * market_return) / F.sum(
        F.when(market_return.isNotNull(), F.col("n"))
    )
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_peak = F.greatest(
        F.max("index_level").over(cumulative_window), F.lit(STARTING_LEVEL)
    )
    return (
        period_totals.groupBy("trade_date")
        .agg(
            F.sum("n").alias("n_listings"),
            (F.sum("sum") / F.sum("n")).alias("mean"),
            mean_excess.alias("excess"),
        )
        .withColumn(
            "index_level",
            STARTING_LEVEL * F.product(1 + F.col("mean")).over(cumulative_window),
        )
        .select(
            "trade_date",
            "n_listings",
            zero_if_tiny(F.col("mean")).alias("mean_return"),
            "index_level",
            zero_if_tiny(1 - F.col("index_level") / running_peak).alias("drawdown"),
            zero_if_tiny(F.col("excess")).alias("mean_excess"),
        )
    )
