"""Jobs that ingest scraped pages, filings and price bars into tables."""

import itertools
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.jobs.workspace import Workspace
from openbell.operators.joins import broadcast_if_small
from openbell.operators.tallies import Tally
from openbell.plans import calendar, filings, market, master, prices, text_files
from openbell.plans.calendar import DEAL_KEY
from openbell.plans.text_files import FULL_TEXT, MDA, RISK_FACTORS, file_name
from openbell.sources.scratch import stage

log = logging.getLogger(__name__)

FILING_STATUSES = ["ok", "cached", "cik_not_found", "no_filing", "download_error"]

_GROUPS_PER_LINE = 50


def log_value_counts(rows: DataFrame, column: str, title: str) -> None:
    """Log the row count for each value of a column, most frequent first, split across log lines as needed."""
    if log.isEnabledFor(logging.INFO):
        counts = (
            rows.groupBy(column)
            .count()
            .orderBy(F.desc("count"), column)
            .toLocalIterator()
        )
        while batch := list(itertools.islice(counts, _GROUPS_PER_LINE)):
            log.info(
                "%s: %s",
                title,
                ", ".join(f"{value} {count:,}" for value, count in batch),
            )


def _limit_listings(deals: DataFrame, max_listings: int | None) -> DataFrame:
    return (
        deals
        if max_listings is None
        else deals.orderBy("listing_id").limit(max_listings)
    )


def build_listing_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the saved calendar pages into a typed, deduplicated calendar and write it as CSV."""
    workspace = Workspace(spark, data_dir, output_dir)
    source_stamps = workspace.raw.stamps("calendar_pages")
    pages = workspace.raw["calendar_pages"]
    parsed_df = stage(calendar.parse_calendar_rows(pages))
    log_value_counts(parsed_df, "scrape_year", "Rows parsed per year")
    log_value_counts(
        pages.join(parsed_df, "page_id", "left_anti"),
        "scrape_year",
        "Pages without a table of listings per year",
    )
    return workspace.calendar.replace(
        calendar.listing_calendar(parsed_df), source_stamps
    )


def load_or_build_calendar(workspace: Workspace) -> DataFrame:
    """Read the calendar, building it first if it is missing or the pages have changed."""
    build = partial(workspace.run, build_listing_calendar)
    return workspace.calendar.read_or_build(
        build, partial(workspace.raw.stamps, "calendar_pages")
    )


def merge_calendar_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the scraped calendar into the stored listings and return each row with its change type.

    Inserted deals have a null listing_id in the result; their newly assigned IDs appear only in the stored table.
    That table also flags changed rows as pending until ``merge_master_listings`` applies them.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    if not (workspace.master.exists() or workspace.refreshed.exists()):
        initial_deals = master.build_deals(workspace.raw.or_empty("listings"))
        workspace.refreshed.replace(
            initial_deals.selectExpr("*", "'unchanged' as change", "false as pending")
        )
    refreshed = master.assign_new_ids(
        stage(
            master.upsert_calendar(
                workspace.inputs()["listings"], load_or_build_calendar(workspace)
            )
        )
    )
    already_pending = workspace.pending_changes().selectExpr(
        "listing_id", "true as pending"
    )
    is_pending = F.coalesce("pending", F.col("change") != "unchanged")
    merged = workspace.refreshed.replace(
        refreshed.join(already_pending, "listing_id", "left").withColumn(
            "pending", is_pending
        )
    )
    return merged.withColumn(
        "listing_id", F.when(F.col("change") != "inserted", F.col("listing_id"))
    ).drop("pending")


def attach_filings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    max_listings: int | None = None,
) -> DataFrame:
    """Store the text and sections of each listing's latest prospectus, and write a status summary as CSV.

    Listings whose full text is already stored are skipped unless ``force`` is set, so reruns are
    incremental. A listing that cannot be processed gets a status with the failure reason.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    tables = workspace.inputs()
    deals = _limit_listings(
        master.build_deals(tables["listings"]).dropna(subset=["ipo_date"]), max_listings
    )
    registrations = filings.get_latest_registrations(
        deals,
        filings.build_issuer_lookup(tables["issuer_directory"]),
        filings.parse_index_entries(tables["filing_indexes"]),
    )
    stored_names = tables["prospectus_files"].select(
        "file_name", F.lit(not force).alias("cached")
    )
    listings = stage(
        registrations.withColumn("file_name", file_name(FULL_TEXT))
        .join(stored_names, "file_name", "left")
        .fillna(False)
    )

    new_texts = workspace.texts.add(
        _extract_listing_texts(listings.where("not cached"), tables["filing_documents"])
    )
    summary = _summarise_filings(
        listings.join(
            text_files.section_lengths(new_texts, F.col("n_chars")), DEAL_KEY, "left"
        )
    )
    status_tally = Tally.of_values("status", FILING_STATUSES)
    written_df = workspace.publish("filing_summary", status_tally.watch(summary), "csv")
    log.info("Listings per filing status: %s", status_tally)
    return written_df


def _extract_listing_texts(listings: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the full text, risk factors and MD&A as (file_name, body) rows for each listing with a downloaded document.

    Every step is keyed by url, so the documents are shuffled once, then parsed and written without another
    shuffle. When the requested listings are small enough to broadcast, other documents are dropped before the shuffle.
    """
    listing_urls = broadcast_if_small(listings.select(*DEAL_KEY, "url").dropna())
    downloads = filings.get_latest_downloads(
        documents.join(listing_urls, "url", "left_semi")
    )
    texts = filings.with_sections(
        filings.extract_plain_text(downloads.join(listing_urls, "url"), DEAL_KEY)
    )
    section_columns = {
        FULL_TEXT: "plain_text",
        RISK_FACTORS: "risk_factors",
        MDA: "mda",
    }
    text_by_file_name = F.map_from_arrays(
        F.array(*map(file_name, section_columns)), F.array(*section_columns.values())
    )
    return texts.select(F.explode(text_by_file_name).alias("file_name", "body"))


def _summarise_filings(listings: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("cached"), "cached")
        .when(F.isnull("cik"), "cik_not_found")
        .when(F.isnull("filing_date"), "no_filing")
        .when(F.isnull("full_chars"), "download_error")
        .otherwise("ok")
    )
    return listings.withColumn("status", status).selectExpr(
        "listing_id",
        *DEAL_KEY,
        "status",
        "if(cached, null, cik) as cik",
        "if(status = 'ok', filing_date, null) as filing_date",
        "if(status = 'ok', form_type, null) as form_type",
        "if(status in ('ok', 'cached'), file_name, null) as full_text_path",
        *text_files.SECTION_LENGTHS,
    )


def store_closes(workspace: Workspace) -> DataFrame:
    """Write the latest close per ticker and day, bucketed by ticker and sorted by date, and return the stored table."""
    source_stamps = workspace.raw.stamps("price_bars")
    return workspace.closes.replace(
        prices.latest_closes(workspace.raw["price_bars"]), source_stamps
    )


def load_or_build_closes(workspace: Workspace) -> DataFrame:
    """Read the closes table, building it first if it is missing or the price bars have changed."""
    build = partial(store_closes, workspace)
    return workspace.closes.read_or_build(
        build, partial(workspace.raw.stamps, "price_bars")
    )


def listing_price_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_listings: int | None = None,
) -> DataFrame:
    """Compute each listing's first close and its day, week and month returns, and write them as CSV.

    If the output folder has a closes table, it is refreshed as needed and used to avoid shuffling the price bars.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    tables = workspace.inputs()
    status_tally = Tally.of_values("status", prices.STATUSES)
    deals = _limit_listings(
        prices.filter_priced_deals(master.build_deals(tables["listings"])), max_listings
    )
    if workspace.closes.exists():
        metrics = prices.price_metrics(
            deals, load_or_build_closes(workspace), prices.stored_windows
        )
    else:
        metrics = prices.price_metrics(deals, tables["price_bars"])
    written_df = workspace.publish(
        "price_metrics",
        status_tally.watch(metrics.select(*prices.PRICE_METRICS_SCHEMA)),
        "csv",
    )
    log.info("Listings per price status: %s", status_tally)
    return written_df


def build_market_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the volatility and composite index feeds into one daily table and write it as CSV."""
    workspace = Workspace(spark, data_dir, output_dir)
    source_stamps = workspace.raw.stamps("index_closes")
    return workspace.market.replace(
        market.build_daily_series(workspace.raw["index_closes"]), source_stamps
    )


def load_or_build_market_series(workspace: Workspace) -> DataFrame | None:
    """Read the market series, building it first if missing or stale. Return None if neither it nor the feeds exist."""
    if not (workspace.market.exists() or "index_closes" in workspace.raw):
        return None
    build = partial(workspace.run, build_market_series)
    return workspace.market.read_or_build(
        build, partial(workspace.raw.stamps, "index_closes")
    )
