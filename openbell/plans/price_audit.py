"""Audit price bar completeness over each listing's first weeks against the trading calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.numbers import is_finite
from openbell.operators.joins import day_range_join, lookup_join
from openbell.plans.prices import LAST_OFFSET, LISTING_KEY_SCHEMA, filter_priced_deals
from openbell.sources.scratch import checkpoint, stage

_COUNT_COLUMNS = ["expected_days", "quoted_days", "zero_days", "revised_days"]


def audit_windows(
    deals: DataFrame, bars: DataFrame, index_closes: DataFrame
) -> DataFrame:
    """Count the expected, quoted and anomalous trading days in each priced deal's window.

    A trading day is any date on which an index has a row. zero_days counts days that closed at 0, and revised_days
    those fetched with conflicting closes. late_days and stopped_days count trading days without a close before the
    first quote and after the last, and longest_gap is the longest run between quotes; all three are null without quotes.
    """
    listings = stage(filter_priced_deals(deals).select(*LISTING_KEY_SCHEMA))
    # The unpartitioned window is safe because it only has one row per trading day.
    trading_days = index_closes.select("trade_date").dropna().distinct()
    trading_days = checkpoint(
        trading_days.withColumn(
            "day_no", F.row_number().over(Window.orderBy("trade_date"))
        )
    )
    expected_coverage = (
        day_range_join(
            listings.select("ipo_date").distinct(),
            trading_days,
            "ipo_date",
            "trade_date",
            [],
            0,
            LAST_OFFSET,
        )
        .groupBy("ipo_date")
        .agg(
            F.min("day_no").alias("first_day"),
            F.max("day_no").alias("last_day"),
            F.count("*").alias("expected_days"),
        )
    )
    close_flags = (
        bars.where(is_finite("close_price"))
        .groupBy("ticker", "trade_date")
        .agg(
            (F.max(F.struct("fetched_at", "close_price"))["close_price"] == 0).alias(
                "is_zero"
            ),
            (F.min("close_price") < F.max("close_price")).alias("is_revised"),
        )
    )
    window_flags = day_range_join(
        listings, close_flags, "ipo_date", "trade_date", ["ticker"], 0, LAST_OFFSET
    )
    actual_coverage = (
        lookup_join(window_flags, trading_days, ["trade_date"], "inner")
        .groupBy("listing_id")
        .agg(
            F.sort_array(F.collect_list("day_no")).alias("quoted"),
            F.count("*").alias("quoted_days"),
            F.count_if("is_zero").alias("zero_days"),
            F.count_if("is_revised").alias("revised_days"),
        )
    )
    gaps = F.transform(
        "quoted",
        lambda day_no, i: F.coalesce(day_no - F.get("quoted", i - 1) - 1, F.lit(0)),
    )
    return (
        lookup_join(listings, expected_coverage, ["ipo_date"])
        .join(actual_coverage, "listing_id", "left")
        .select(
            *LISTING_KEY_SCHEMA,
            *[
                F.coalesce(name, F.lit(0)).cast("int").alias(name)
                for name in _COUNT_COLUMNS
            ],
            (F.array_min("quoted") - F.col("first_day")).alias("late_days"),
            (F.col("last_day") - F.array_max("quoted")).alias("stopped_days"),
            F.array_max(gaps).alias("longest_gap"),
        )
    )
