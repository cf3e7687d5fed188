"""Resolve each listing's issuer and latest registration filing, and extract the filing's text and sections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.functions.dates import parse_iso_date
from openbell.functions.markup import is_json_object, parse_json_object, plain_text
from openbell.functions.text import extract_sections
from openbell.operators.dedup import first_per_key
from openbell.operators.joins import prepare_as_of_lookup, lookup_join
from openbell.sources.scratch import checkpoint

CIK_DIGITS = 10
# IPO registration forms for domestic and foreign issuers, and their amendments.
REGISTRATION_FORMS = ["S-1", "S-1/A", "F-1", "F-1/A"]
ARCHIVE_URL = "https://filings.example/data"

# Start and end heading patterns for each prospectus section.
SECTION_PATTERNS = {
    "risk_factors": (
        r"(?:ITEM\s+1A\.?\s*)?RISK\s+FACTORS",
        r"ITEM\s+[2-9]|MANAGEMENT.{0,10}S?\s+DISCUSSION",
    ),
    "mda": (r"MANAGEMENT.{0,10}S?\s+DISCUSSION\s+AND\s+ANALYSIS", r"ITEM\s+[3-9]"),
}
# Start headings within the first TABLE_OF_CONTENTS_CHARS characters are table of contents entries.
# End headings within MIN_SECTION_CHARS of the section start are cross-references.
TABLE_OF_CONTENTS_CHARS = 10_000
MIN_SECTION_CHARS = 1_000

# Maps each parallel array in a filing index to its output column.
_INDEX_ARRAYS = {
    "form": "form_type",
    "filingDate": "filing_date",
    "accessionNumber": "accession_number",
    "primaryDocument": "primary_doc",
}


def build_issuer_lookup(directory: DataFrame) -> DataFrame:
    """Return ticker, cik and title from the first valid entry for each upper-cased ticker."""
    entries = directory.select(
        "chunk_id",
        F.posexplode(parse_json_object("body", "map<string, variant>")).alias(
            "position", "label", "entry"
        ),
    )
    # Serialise fields back to JSON to distinguish strings from numbers.
    valid_entries = entries.selectExpr(
        "chunk_id",
        "position",
        "if(startswith(to_json(entry:ticker), '\"'), upper(entry:ticker::string), null) as ticker",
        "to_json(entry:cik_str) as cik",
        "entry:title::string as title",
    ).where(
        F.col("ticker").isNotNull() & F.col("cik").rlike(rf"^\d{{1,{CIK_DIGITS}}}$")
    )
    deduplicated = first_per_key(valid_entries, ["ticker"], ["chunk_id", "position"])
    return deduplicated.select(
        "ticker", F.lpad("cik", CIK_DIGITS, "0").alias("cik"), "title"
    )


def parse_index_entries(indexes: DataFrame) -> DataFrame:
    """Explode each issuer's latest parseable index into one row per filing, truncating to the shortest array."""
    latest_indexes = first_per_key(
        indexes.where(is_json_object("body")), ["cik"], [F.desc("fetched_at")]
    )
    array_fields_ddl = ", ".join(f"{name}: array<string>" for name in _INDEX_ARRAYS)
    recent_filings = F.from_json(
        "body", f"filings struct<recent: struct<{array_fields_ddl}>>"
    )["filings"]["recent"]
    array_columns = [F.col("recent")[name] for name in _INDEX_ARRAYS]
    min_length = F.least(
        *[F.coalesce(F.array_size(column), F.lit(0)) for column in array_columns]
    )
    zipped = F.arrays_zip(
        *[
            column.alias(name)
            for column, name in zip(array_columns, _INDEX_ARRAYS.values())
        ]
    )
    return (
        latest_indexes.select("cik", recent_filings.alias("recent"))
        .select(
            "cik",
            F.posexplode(F.slice(zipped, 1, min_length)).alias("entry_no", "entry"),
        )
        .select("cik", "entry_no", "entry.*")
        .withColumn("filing_date", parse_iso_date(F.col("filing_date")))
    )


def get_latest_registrations(
    deals: DataFrame,
    issuers: DataFrame,
    entries: DataFrame,
    archive_url: str = ARCHIVE_URL,
) -> DataFrame:
    """For each deal with an IPO date, return the issuer's latest registration filed before that date and its URL."""
    registrations = entries.where(F.col("form_type").isin(REGISTRATION_FORMS))
    daily_registrations = first_per_key(
        registrations, ["cik", "filing_date"], ["entry_no"]
    ).drop("entry_no")
    dated_deals = deals.select("listing_id", "ticker", "ipo_date").dropna(
        subset=["ipo_date"]
    )
    deals_with_issuer = checkpoint(
        dated_deals.join(issuers.select("ticker", "cik"), "ticker", "left")
    )
    url = F.concat(
        F.lit(f"{archive_url}/"),
        F.col("cik").cast("bigint").cast("string"),
        F.lit("/"),
        F.replace("accession_number", F.lit("-")),
        F.lit("/"),
        "primary_doc",
    )
    join_latest_filing = prepare_as_of_lookup(
        deals_with_issuer,
        daily_registrations,
        "ipo_date",
        "filing_date",
        ["cik"],
        same_day=False,
    )
    deals_with_filing = deals_with_issuer.transform(join_latest_filing)
    return deals_with_filing.select(
        "listing_id",
        "ticker",
        "ipo_date",
        "cik",
        *_INDEX_ARRAYS.values(),
        url.alias("url"),
    )


def get_latest_downloads(documents: DataFrame) -> DataFrame:
    """Return the latest successful download for each URL."""
    return first_per_key(
        documents.where("http_status = 200 and html is not null"),
        ["url"],
        [F.desc("fetched_at")],
    )


def coverage(registrations: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count listings per IPO year: in total, and with an issuer, a registration and a downloaded document."""
    joined = lookup_join(registrations, downloads.select("url", "fetched_at"), ["url"])
    count_columns = {
        "n_listings": "*",
        "n_with_issuer": "cik",
        "n_with_filing": "filing_date",
        "n_downloaded": "fetched_at",
    }
    by_year = joined.groupBy(F.year("ipo_date").alias("ipo_year"))
    return by_year.agg(
        *[F.count(column).alias(name) for name, column in count_columns.items()]
    )


def extract_plain_text(
    downloads: DataFrame, key: Sequence[str] = ("url",)
) -> DataFrame:
    """Convert each download's HTML to text, returning the key columns, plain_text and n_chars."""
    texts = downloads.select(*key, plain_text("html").alias("plain_text"))
    return texts.withColumn("n_chars", F.length("plain_text").cast("bigint"))


def with_sections(texts: DataFrame) -> DataFrame:
    """Add risk_factors and mda, extracted from plain_text; a section is empty if its heading is missing."""
    extracted = texts.withColumn(
        "_sections",
        extract_sections(
            "plain_text", SECTION_PATTERNS, TABLE_OF_CONTENTS_CHARS, MIN_SECTION_CHARS
        ),
    )
    return extracted.withColumns(
        {name: F.col("_sections")[name] for name in SECTION_PATTERNS}
    ).drop("_sections")
