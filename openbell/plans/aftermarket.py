"""Aftermarket performance of new listings in the weeks after their first close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.numbers import relative_change
from openbell.operators.joins import lookup_join
from openbell.operators.quantiles import group_quantiles


def excess_return_curve(
    price_windows_df: DataFrame, market_series_df: DataFrame
) -> DataFrame:
    """Compute quartiles of excess return over the Nasdaq Composite since the first close, by days since listing.

    A listing is included on a given day only if it and the index both have a close on that day and on its first day.
    """
    index_df = market_series_df.select("trade_date", "nasdaq_close")
    closes_df = lookup_join(
        price_windows_df.where("day_offset >= 0"), index_df, ["trade_date"]
    )
    listing_window = Window.partitionBy("listing_id").orderBy("day_offset")
    stock_return, market_return = (
        relative_change(F.col(c), F.first(c).over(listing_window))
        for c in ("close_price", "nasdaq_close")
    )
    quartiles = {"q25": 0.25, "median_excess_return": 0.5, "q75": 0.75}
    curve_df = group_quantiles(
        closes_df.withColumn("excess", stock_return - market_return),
        "excess",
        quartiles,
        ["day_offset"],
    )
    return curve_df.withColumnRenamed("n", "n_listings")
