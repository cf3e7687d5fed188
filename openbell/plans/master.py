"""Build the master listings table, with one normalised row per deal, and upsert new calendar data into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.functions.numbers import finite
from openbell.functions.strings import ticker_key, tidy
from openbell.operators.dedup import first_per_key
from openbell.operators.ranks import with_row_numbers
from openbell.plans import text_files
from openbell.plans.calendar import CALENDAR_SCHEMA, DEAL_KEY
from openbell.sources.schemas import LISTINGS_SCHEMA

TEXT_PATHS = {
    "full_text_path": text_files.FULL_TEXT,
    "risk_factors_path": text_files.RISK_FACTORS,
    "mda_path": text_files.MDA,
}
MASTER_SCHEMA = (
    LISTINGS_SCHEMA
    | {"underpricing": "double", "first_day_close": "double"}
    | dict.fromkeys(TEXT_PATHS, "string")
)
REFRESHED_SCHEMA = LISTINGS_SCHEMA | {"change": "string"}

_NORMALISERS = {"string": tidy, "double": finite}


def build_deals(listings: DataFrame) -> DataFrame:
    """Deduplicate deals by lowest listing_id, normalise values, and derive underpricing and first_day_close."""
    keyed = (
        listings.select(*LISTINGS_SCHEMA)
        .withColumn("ticker", ticker_key("ticker"))
        .dropna(subset=["ticker"])
    )
    normalised_columns = {
        name: _NORMALISERS[sql_type](F.col(name))
        for name, sql_type in LISTINGS_SCHEMA.items()
        if sql_type in _NORMALISERS and name != "ticker"
    }
    return (
        first_per_key(keyed, DEAL_KEY, ["listing_id"])
        .withColumns(normalised_columns)
        .withColumn("underpricing", F.col("first_day_return_pct") / 100)
        .withColumn(
            "first_day_close",
            finite(F.col("offer_price") * (1 + F.col("underpricing"))),
        )
    )


def with_text_paths(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Add the three text paths for deals with a risk factors file, which indicates the prospectus has been split."""
    risk_files = files.select("file_name").where(
        F.col("file_name").endswith(text_files.RISK_FACTORS)
    )
    split_deals = text_files.parse_file_names(risk_files).select(
        *DEAL_KEY, F.lit(True).alias("_split")
    )
    paths = {
        column: F.when(F.col("_split"), text_files.file_name(section))
        for column, section in TEXT_PATHS.items()
    }
    return (
        listings.join(split_deals, DEAL_KEY, "left").withColumns(paths).drop("_split")
    )


def upsert_calendar(stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Upsert a scraped calendar into stored deals, and mark each row inserted, updated or unchanged.

    Non-null scraped values overwrite stored ones; nulls and missing rows leave stored values unchanged.
    """
    ticker_columns = {"_spelling": F.col("ticker"), "ticker": F.upper("ticker")}
    normalised = calendar.dropna(subset=["ipo_date"]).withColumns(ticker_columns)
    value_columns = [name for name in CALENDAR_SCHEMA if name not in DEAL_KEY]
    incoming = first_per_key(normalised, DEAL_KEY, ["_spelling"]).select(
        *DEAL_KEY, F.struct(*value_columns).alias("_new")
    )
    existing = stored.select(
        *DEAL_KEY, "listing_id", "filing_date", F.struct(*value_columns).alias("_old")
    )
    merged = F.struct(
        *[
            F.coalesce(f"_new.{name}", f"_old.{name}").alias(name)
            for name in value_columns
        ]
    )
    change_type = (
        F.when(F.isnull("_old"), "inserted")
        .when(F.col("_merged") == F.col("_old"), "unchanged")
        .otherwise("updated")
    )
    return (
        existing.join(incoming, DEAL_KEY, "full")
        .withColumn("_merged", merged)
        .select(
            *DEAL_KEY,
            "listing_id",
            "filing_date",
            "_merged.*",
            change_type.alias("change"),
        )
        .select(*REFRESHED_SCHEMA)
    )


def assign_new_ids(refreshed: DataFrame) -> DataFrame:
    """Assign deterministic, sequential IDs to inserted deals, starting after the maximum stored listing_id."""
    max_id = refreshed.agg(F.max("listing_id")).first()[0] or 0
    inserted = with_row_numbers(refreshed.where("listing_id is null"), DEAL_KEY, "_no")
    inserted_with_ids = inserted.withColumn("listing_id", F.col("_no") + max_id).select(
        *refreshed.columns
    )
    return refreshed.where("listing_id is not null").unionByName(inserted_with_ids)
