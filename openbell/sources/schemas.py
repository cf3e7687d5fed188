"""Declared schemas of the raw inputs.

A schema is a plain mapping from column name to SQL type, so schemas can be merged with ``|`` and
``df.select(*schema)`` puts columns in their declared order.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

LISTINGS_SCHEMA = {
    "listing_id": "bigint",
    "ticker": "string",
    "company_name": "string",
    "ipo_date": "date",
    "filing_date": "date",
    "offer_price": "double",
    "shares_offered": "double",
    "offer_size_m": "double",
    "first_day_return_pct": "double",
    "exchange_name": "string",
    "lead_underwriter": "string",
    "sector": "string",
    "industry": "string",
    "scrape_year": "int",
}

RAW_SCHEMAS: Mapping[str, Schema] = {
    "listings": LISTINGS_SCHEMA,
    "calendar_pages": {
        "page_id": "bigint",
        "scrape_year": "int",
        "url": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
    "price_bars": {
        "ticker": "string",
        "trade_date": "date",
        "close_price": "double",
        "fetched_at": "timestamp",
    },
    "issuer_directory": {"chunk_id": "bigint", "body": "string"},
    "filing_indexes": {"cik": "string", "fetched_at": "timestamp", "body": "string"},
    "filing_documents": {
        "url": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "html": "string",
    },
    "prospectus_files": {
        "file_name": "string",
        "modified_at": "timestamp",
        "body": "string",
    },
    "index_closes": {
        "symbol": "string",
        "trade_date": "date",
        "close_price": "double",
        "fetched_at": "timestamp",
    },
    "underwriter_ranks": {"underwriter": "string", "prestige_rank": "int"},
    "tone_dictionary": {
        "word": "string",
        "negative": "int",
        "positive": "int",
        "uncertainty": "int",
        "litigious": "int",
        "constraining": "int",
        "modal": "int",
        "strong_modal": "int",
        "weak_modal": "int",
    },
    "sector_rules": {
        "rule_id": "bigint",
        "layer": "string",
        "match_text": "string",
        "sector": "string",
    },
    "stop_words": {"word": "string"},
}

# Full OHLCV schema of the source price bars; the study itself needs only closing prices.
FULL_PRICE_BARS_SCHEMA = (
    {"ticker": "string", "trade_date": "date"}
    | dict.fromkeys(["open_price", "high_price", "low_price", "close_price"], "double")
    | {"volume": "bigint", "fetched_at": "timestamp"}
)
DELIVERED_SCHEMAS: Mapping[str, Schema] = {
    **RAW_SCHEMAS,
    "price_bars": FULL_PRICE_BARS_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
