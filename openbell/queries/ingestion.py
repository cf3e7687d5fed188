"""Queries over the scraped pages, filings and price bars."""

from pyspark.sql import DataFrame, SparkSession

from openbell.operators.profiling import count_missing_values
from openbell.plans import (
    aftermarket,
    calendar,
    estimates,
    filings,
    market,
    master,
    price_audit,
    prices,
    text_files,
)
from openbell.sources.raw import RawTables


def calendar_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data cells from all calendar pages, each labeled with its column header."""
    return calendar.extract_table_cells(RawTables(spark, data_dir)["calendar_pages"])


def calendar_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all calendar rows into a common typed schema, with a status that flags invalid rows."""
    return calendar.parse_calendar_rows(RawTables(spark, data_dir)["calendar_pages"])


def ticker_issuer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-digit CIK and issuer name for each ticker in the issuer directory."""
    return filings.build_issuer_lookup(RawTables(spark, data_dir)["issuer_directory"])


def filing_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per filing in each issuer's latest filing index."""
    return filings.parse_index_entries(RawTables(spark, data_dir)["filing_indexes"])


def latest_filing_before_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest registration filed before its first trading day, with the document URL."""
    deals = master.build_deals(RawTables(spark, data_dir)["listings"])
    issuers = ticker_issuer_lookup(spark, data_dir)
    entries = filing_index_entries(spark, data_dir)
    return filings.get_latest_registrations(deals, issuers, entries)


def filing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly listing coverage at each step from ticker lookup to prospectus download."""
    downloads = filings.get_latest_downloads(
        RawTables(spark, data_dir)["filing_documents"]
    )
    return filings.coverage(latest_filing_before_listing(spark, data_dir), downloads)


def filing_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from each downloaded prospectus."""
    return filings.extract_plain_text(
        filings.get_latest_downloads(RawTables(spark, data_dir)["filing_documents"])
    )


def filing_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the risk factors and MD&A sections from each downloaded prospectus."""
    return filings.with_sections(filing_plain_text(spark, data_dir)).select(
        "url", *filings.SECTION_PATTERNS
    )


def prospectus_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored text files for each deal, including those that match no listing."""
    tables = RawTables(spark, data_dir)
    return text_files.build_file_inventory(
        tables["prospectus_files"], master.build_deals(tables["listings"])
    )


def listing_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event panel of daily closing prices around each listing, by day offset from the listing date."""
    tables = RawTables(spark, data_dir)
    windows = prices.price_windows(
        prices.filter_priced_deals(master.build_deals(tables["listings"])),
        tables["price_bars"],
    )
    return windows.select(
        *prices.LISTING_KEY_SCHEMA, "trade_date", "day_offset", "close_price"
    )


def price_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each listing's first weeks of price bars for late starts, gaps, early ends and revised closes."""
    tables = RawTables(spark, data_dir)
    return price_audit.audit_windows(
        master.build_deals(tables["listings"]),
        tables["price_bars"],
        tables["index_closes"],
    )


def aftermarket_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of the excess return over the composite index for each day after listing."""
    index_series = market.build_daily_series(RawTables(spark, data_dir)["index_closes"])
    return aftermarket.excess_return_curve(
        listing_price_windows(spark, data_dir), index_series
    )


def reconcile_first_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the calendar's quoted return with the one computed from price bars, and select the preferred value."""
    tables = RawTables(spark, data_dir)
    return prices.reconcile_returns(
        prices.price_metrics(
            master.build_deals(tables["listings"]), tables["price_bars"]
        )
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw listings."""
    return count_missing_values(RawTables(spark, data_dir)["listings"])


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of categories, tickers, price bars and words, to guide encoding and sizing."""
    tables = RawTables(spark, data_dir)
    return estimates.estimate_distinct_counts(
        tables["listings"], tables["price_bars"], tables["prospectus_files"]
    )
