"""Compute closing prices and returns in each listing's event window from raw daily bars."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions.numbers import is_finite, relative_change
from openbell.operators.joins import day_range_join

CLOSES_SCHEMA = {
    "ticker": "string",
    "trade_date": "date",
    "close_price": "double",
    "fetched_at": "timestamp",
}
LISTING_KEY_SCHEMA = {"listing_id": "bigint", "ticker": "string", "ipo_date": "date"}
PRICE_METRICS_SCHEMA = LISTING_KEY_SCHEMA | {
    "first_day_close": "double",
    "underpricing": "double",
    "first_week_return": "double",
    "first_month_return": "double",
    "status": "string",
}
STATUSES = ["ok", "no_ipo_date_close", "no_data"]

# Event window bounds, in calendar days from the listing date.
FIRST_OFFSET, LAST_OFFSET = -3, 44
# Anchor bars are the inputs to a listing's metrics. Each is the first bar in the window at or after its offset.
ANCHOR_OFFSETS = {
    "window_bar": FIRST_OFFSET,
    "day_bar": 0,
    "week_bar": 7,
    "month_bar": 30,
}
# Anchor structs sort by earliest day, then latest fetch, then highest close, so min() selects the preferred one.
ANCHORS_SCHEMA = dict.fromkeys(
    ANCHOR_OFFSETS, "struct<day: int, minus_fetch: bigint, minus_close: double>"
)

# Joins deals to their closes: ``price_windows`` for raw bars, or ``stored_windows`` for bucketed closes.
WindowJoin = Callable[[DataFrame, DataFrame], DataFrame]


def latest_closes(bars: DataFrame, instrument: str = "ticker") -> DataFrame:
    """Deduplicate to the latest fetched finite close per instrument and day, breaking ties by highest price."""
    return (
        bars.where(is_finite("close_price"))
        .groupBy(instrument, "trade_date")
        .agg(F.max(F.struct("fetched_at", "close_price")).alias("latest"))
        .select(instrument, "trade_date", "latest.close_price", "latest.fetched_at")
    )


def filter_priced_deals(deals: DataFrame) -> DataFrame:
    """Keep deals with a non-null ipo_date and offer_price, both of which the price metrics require."""
    return deals.dropna(subset=["ipo_date", "offer_price"])


def price_windows(deals: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each deal to the closes in its event window, adding day_offset from the listing date."""
    return day_range_join(
        deals,
        latest_closes(bars),
        "ipo_date",
        "trade_date",
        ["ticker"],
        FIRST_OFFSET,
        LAST_OFFSET,
    )


def stored_windows(deals: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute ``price_windows`` from stored ``latest_closes`` bucketed by ticker, without shuffling the closes.

    A ticker has at most one close per day, so join fan-out is bounded by the calendar, not the polling frequency.
    """
    joined = deals.join(closes, "ticker").withColumn(
        "day_offset", F.datediff("trade_date", "ipo_date")
    )
    return joined.where(F.col("day_offset").between(FIRST_OFFSET, LAST_OFFSET))


def with_anchor_bars(
    deals: DataFrame, bars: DataFrame, window_join: WindowJoin = price_windows
) -> DataFrame:
    """Add the anchor bars to each deal, dropping deals with no bar in their event window.

    A window has one close per day, so the day alone identifies an anchor. Aggregating numeric columns lets Spark
    use hash aggregation with one entry per deal, whereas min() over structs would first sort all bars in a task.
    """

    def build_anchor(offset: int) -> Column:
        eligible_day = F.when(F.col("day_offset") >= offset, F.col("day_offset"))
        bar = F.struct(
            F.min(eligible_day).alias("day"),
            F.min_by(-F.unix_micros("fetched_at"), eligible_day).alias("minus_fetch"),
            F.min_by(-F.col("close_price"), eligible_day).alias("minus_close"),
        )
        return F.when(F.min(eligible_day).isNotNull(), bar)

    anchors = [
        build_anchor(offset).alias(name) for name, offset in ANCHOR_OFFSETS.items()
    ]
    return window_join(deals, bars).groupBy(*deals.columns).agg(*anchors)


def select_best_anchors(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Select the preferred anchors per key. Also merges anchors computed from separate batches of bars."""
    return candidates.groupBy(*key).agg(
        *[F.min(name).alias(name) for name in ANCHOR_OFFSETS]
    )


def with_metrics(anchored_deals: DataFrame) -> DataFrame:
    """Derive first_day_close, the three returns and status from the anchors and offer_price."""

    def get_close(anchor: str) -> Column:
        return -F.col(anchor)["minus_close"]

    first_close = get_close("day_bar")
    offer_price = F.col("offer_price")
    status = (
        F.when(F.isnull("window_bar"), "no_data")
        .when(F.isnull("day_bar"), "no_ipo_date_close")
        .otherwise("ok")
    )
    return anchored_deals.withColumns(
        {
            "first_day_close": first_close,
            "underpricing": F.when(
                offer_price > 0, relative_change(first_close, offer_price)
            ),
            "first_week_return": relative_change(get_close("week_bar"), first_close),
            "first_month_return": relative_change(get_close("month_bar"), first_close),
            "status": status,
        }
    )


def price_metrics(
    deals: DataFrame, bars: DataFrame, window_join: WindowJoin = price_windows
) -> DataFrame:
    """Compute price metrics for every priced deal, keeping the calendar's reported return as calendar_return."""
    priced = filter_priced_deals(deals).select(
        *LISTING_KEY_SCHEMA,
        "offer_price",
        F.col("underpricing").alias("calendar_return")
    )
    anchored_deals = priced.join(
        with_anchor_bars(priced.select(*LISTING_KEY_SCHEMA), bars, window_join),
        list(LISTING_KEY_SCHEMA),
        "left",
    )
    return with_metrics(anchored_deals).select(*PRICE_METRICS_SCHEMA, "calendar_return")


def reconcile_returns(metrics: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Reconcile bar and calendar returns, preferring the bars because the calendar may quote a later price."""
    price_return = F.col("underpricing")
    calendar_return = F.col("calendar_return")
    gap = price_return - calendar_return
    return metrics.select(
        "listing_id",
        "ticker",
        price_return.alias("price_return"),
        calendar_return,
        F.coalesce(price_return, calendar_return).alias("best_return"),
        F.when(F.abs(gap) < tolerance, 0.0).otherwise(gap).alias("gap"),
        F.when(price_return.isNotNull(), "prices")
        .when(calendar_return.isNotNull(), "calendar")
        .otherwise("none")
        .alias("return_source"),
    )
