"""Stream writers that maintain a stored table. The caller sets the checkpoint location and trigger and starts the query.

Late data is always accepted, so there are no watermarks, and the stored table holds the state. Each merge
keeps the top-ranked row per key under a total order, so the result is unaffected by batch boundaries,
arrival order or batches replayed after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from openbell.functions.strings import ticker_key
from openbell.plans import calendar, market, prices, tone
from openbell.sources.schemas import RAW_SCHEMAS
from openbell.sources.scratch import stage
from openbell.sources.store import UpsertTable, PartitionOverwriteTable, SnapshotTable

_PRICED_DEAL_SCHEMA = prices.LISTING_KEY_SCHEMA | {"offer_price": "double"}

LATEST_CLOSES_SCHEMA = RAW_SCHEMAS["price_bars"]
LISTING_RETURNS_SCHEMA = (
    prices.PRICE_METRICS_SCHEMA | _PRICED_DEAL_SCHEMA | prices.ANCHORS_SCHEMA
)
PROSPECTUS_SCORES_SCHEMA = (
    {"file_name": "string"} | tone.TONE_SCHEMA | {"gunning_fog": "double"}
)
LISTING_COUNTS_SCHEMA = {
    "ipo_date": "date",
    "n_listings": "bigint",
    "trailing_count": "bigint",
}


def get_closes_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for ``upsert_latest_closes``."""
    return UpsertTable(
        spark,
        path,
        LATEST_CLOSES_SCHEMA,
        "trade_date",
        prices.latest_closes,
        key=["ticker", "trade_date"],
    )


def upsert_latest_closes(bars_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Upsert the latest close for each ticker and day."""
    return bars_df.writeStream.foreachBatch(lambda batch_df, _: table.upsert(batch_df))


def get_returns_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for ``upsert_listing_returns``."""

    def merge(candidates_df: DataFrame) -> DataFrame:
        return prices.with_metrics(
            prices.select_best_anchors(candidates_df, list(_PRICED_DEAL_SCHEMA))
        )

    return UpsertTable(spark, path, LISTING_RETURNS_SCHEMA, "ipo_date", merge)


def upsert_listing_returns(
    bars_df: DataFrame, deals_df: DataFrame, table: UpsertTable
) -> DataStreamWriter:
    """Upsert each deal's price metrics. Its four anchor bars are stored with it, so no other price history is needed."""
    priced_deals_df = stage(
        prices.filter_priced_deals(deals_df).select(*_PRICED_DEAL_SCHEMA)
    )

    def upsert_metrics(anchors_df: DataFrame) -> None:
        table.upsert(prices.with_metrics(anchors_df))

    if not table.exists():
        upsert_metrics(
            priced_deals_df.withColumns(
                {
                    name: F.lit(None).cast(sql_type)
                    for name, sql_type in prices.ANCHORS_SCHEMA.items()
                }
            )
        )
    return bars_df.writeStream.foreachBatch(
        lambda batch_df, _: upsert_metrics(
            prices.with_anchor_bars(priced_deals_df, batch_df)
        )
    )


def get_calendar_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for ``upsert_listing_calendar``."""
    return UpsertTable(
        spark,
        path,
        calendar.SOURCED_CALENDAR_SCHEMA,
        "ipo_date",
        calendar.first_mentions,
    )


def upsert_listing_calendar(
    pages_df: DataFrame, table: UpsertTable
) -> DataStreamWriter:
    """Upsert calendar rows. A row from a late-arriving page replaces the stored one if it is earlier in scrape order."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(calendar.listing_calendar(calendar.parse_calendar_rows(batch_df)))

    return pages_df.writeStream.foreachBatch(upsert_batch)


def append_prospectus_scores(
    files_df: DataFrame, dictionary_df: DataFrame, table: PartitionOverwriteTable
) -> DataStreamWriter:
    """Append each text's tone and readability scores. Each batch overwrites its own partition, so replays are idempotent."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_partition(
            str(batch_id), tone.compute_text_scores(batch_df, dictionary_df)
        )

    return files_df.writeStream.foreachBatch(write_batch)


def write_trailing_listing_counts(
    listings_df: DataFrame, table: SnapshotTable
) -> DataStreamWriter:
    """Write the daily and trailing deal counts.

    Deals are deduplicated in Spark's partitioned state store. The output has only one row per day,
    so each batch overwrites it in full, and a late deal updates every day it affects.
    """
    deals_df = (
        listings_df.select(ticker_key("ticker").alias("ticker"), "ipo_date")
        .dropna()
        .dropDuplicates()
    )

    def overwrite_counts(daily_counts_df: DataFrame, _: int) -> None:
        table.replace(market.with_trailing_counts(daily_counts_df))

    return (
        market.daily_listing_counts(deals_df)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_counts)
    )
