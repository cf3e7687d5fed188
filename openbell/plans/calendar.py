"""Parse scraped calendar pages into a typed listing calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions.dates import parse_date
from openbell.functions.markup import (
    extract_cell_texts,
    extract_table,
    extract_elements,
    extract_row_texts,
)
from openbell.functions.numbers import parse_amount
from openbell.functions.strings import empty_to_null
from openbell.operators.dedup import first_per_key
from openbell.sources.schemas import LISTINGS_SCHEMA

DEAL_KEY = ["ticker", "ipo_date"]
CALENDAR_SCHEMA = {
    name: sql_type
    for name, sql_type in LISTINGS_SCHEMA.items()
    if name not in ("listing_id", "filing_date")
}
SOURCED_CALENDAR_SCHEMA = CALENDAR_SCHEMA | {"page_id": "bigint", "row_no": "int"}

DATA_TABLE_ID = "main-table"

# Header aliases for each column across the calendar's page layouts.
HEADER_ALIASES = {
    "ticker": ["Symbol", "Ticker"],
    "company_name": ["Company", "Company Name"],
    "ipo_date": ["IPO Date", "Date"],
    "offer_price": ["Price", "IPO Price", "Offer Price"],
    "shares_offered": ["Shares", "Shares Offered"],
    "offer_size_m": ["$ Raised", "Amount Raised ($M)"],
    "first_day_return_pct": ["Return", "1st Day Return"],
    "exchange_name": ["Exchange"],
    "lead_underwriter": ["Underwriter", "Lead Underwriter"],
    "sector": ["Sector"],
    "industry": ["Industry"],
}

_PARSERS = {"string": empty_to_null, "double": parse_amount, "date": parse_date}


def _extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract each table data row with its cells, the page's headers and a ragged flag for mismatched lengths.

    Headers and cells are decoded in one step. A second step would start a second Python worker per task, which
    stays in the executor's worker pool and grows in memory as later jobs send it text.
    """
    tables = pages.select(
        "page_id", "scrape_year", extract_table("html", DATA_TABLE_ID).alias("table")
    )
    thead = F.coalesce(F.get(extract_elements("table", "thead"), 0), F.lit(""))
    return (
        tables.withColumns(
            {
                "headers": extract_cell_texts(thead, "th"),
                "rows": extract_row_texts("table", "td"),
            }
        )
        .select(
            "page_id",
            "scrape_year",
            "headers",
            F.posexplode("rows").alias("row_no", "cells"),
        )
        .where("row_no > 0")
        .where(F.size("cells") > 0)
        .withColumn("ragged", F.size("cells") != F.size("headers"))
    )


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per data cell, named by its header, or by its position if the row is ragged."""
    column_name = F.when(F.col("ragged"), F.concat(F.lit("col_"), "col_no")).otherwise(
        F.get("headers", "col_no")
    )
    return (
        _extract_table_rows(pages)
        .select(
            "page_id",
            "row_no",
            "headers",
            "ragged",
            F.posexplode("cells").alias("col_no", "cell_text"),
        )
        .select(
            "page_id",
            "row_no",
            "col_no",
            column_name.alias("column_name"),
            "cell_text",
            "ragged",
        )
    )


def parse_calendar_rows(pages: DataFrame) -> DataFrame:
    """Parse every table row into the calendar schema, with a status of ok, ragged or no_ticker.

    Cells stay in one array per row, which avoids a shuffle to regroup them.
    """

    def find_header_index(column: str) -> Column:
        """Return the zero-based index of the column's leftmost header alias, or null if the page has none."""
        positions = F.array(
            *[F.array_position("headers", header) for header in HEADER_ALIASES[column]]
        )
        return (F.array_min(F.array_remove(positions, 0)) - 1).cast("int")

    raw_values = {
        column: F.when(~F.col("ragged"), F.get("cells", find_header_index(column)))
        for column in HEADER_ALIASES
    }
    parsed_values = {
        column: _PARSERS[CALENDAR_SCHEMA[column]](F.col(column))
        for column in HEADER_ALIASES
    }
    implied_size = F.col("offer_price") * F.col("shares_offered") / 1e6
    offer_size = F.when(
        find_header_index("offer_size_m").isNull(), implied_size
    ).otherwise(F.col("offer_size_m"))
    status = (
        F.when(F.col("ragged"), "ragged")
        .when(F.isnull("ticker"), "no_ticker")
        .otherwise("ok")
    )
    return (
        _extract_table_rows(pages)
        .withColumns(raw_values)
        .withColumns(parsed_values)
        .withColumn("offer_size_m", offer_size)
        .select("page_id", "row_no", status.alias("status"), *CALENDAR_SCHEMA)
    )


def first_mentions(rows: DataFrame) -> DataFrame:
    """Deduplicate deals, keeping the first row by scrape year, page and row number regardless of input order."""
    return first_per_key(rows, DEAL_KEY, ["scrape_year", "page_id", "row_no"])


def listing_calendar(parsed_rows: DataFrame) -> DataFrame:
    """Return one row per deal from the valid output of ``parse_calendar_rows``, with its source page and row."""
    return first_mentions(
        parsed_rows.where("status = 'ok'").select(*SOURCED_CALENDAR_SCHEMA)
    )
