"""Naming convention for prospectus text files: ``<ticker>_<date>`` followed by a section suffix."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions.dates import parse_iso_date
from openbell.plans.calendar import DEAL_KEY

FULL_TEXT = ".txt"
RISK_FACTORS = "_risk_factors.txt"
MDA = "_mda.txt"
SECTION_LENGTHS = {
    "full_chars": FULL_TEXT,
    "risk_chars": RISK_FACTORS,
    "mda_chars": MDA,
}

_FILE_NAME_PATTERN = (
    r"(?s)\A(.+)_(\d{4}-\d\d-\d\d)("
    + "|".join(map(re.escape, (FULL_TEXT, RISK_FACTORS, MDA)))
    + r")\z"
)


def file_name(section: str) -> Column:
    """Build the file name for the given section of each deal's prospectus."""
    return F.concat(
        "ticker", F.lit("_"), F.col("ipo_date").cast("string"), F.lit(section)
    )


def parse_file_names(files: DataFrame) -> DataFrame:
    """Parse ``ticker``, ``ipo_date`` and ``section`` from each file name, dropping files with invalid names."""
    ticker, date, section = (
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = files.withColumns(
        {"ticker": ticker, "ipo_date": parse_iso_date(date), "section": section}
    )
    return parsed.dropna(subset=["ipo_date"])


def section_value(section: str, column: str) -> Column:
    """Build an aggregate over a deal's files that returns the value of ``column`` for the given section."""
    return F.max(F.when(F.col("section") == section, F.col(column)))


def section_lengths(files: DataFrame, length: Column) -> DataFrame:
    """Return the length of each section per deal with files, or null where the section's file is missing."""
    length_aggs = [
        section_value(section, "length").alias(name)
        for name, section in SECTION_LENGTHS.items()
    ]
    return (
        parse_file_names(
            files.select("file_name", length.cast("bigint").alias("length"))
        )
        .groupBy(*DEAL_KEY)
        .agg(*length_aggs)
    )


def build_file_inventory(files: DataFrame, deals: DataFrame) -> DataFrame:
    """Return ``section_lengths`` for all files, with a ``listed`` flag for deals present in ``deals``."""
    listed_deals = deals.select(*DEAL_KEY, F.lit(True).alias("listed"))
    return (
        section_lengths(files, F.length("body"))
        .join(listed_deals, DEAL_KEY, "left")
        .fillna(False)
    )
