"""Strict date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's date parsers are lenient, so validate the exact format with a regex first.
_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_OTHER_DATE_PATTERNS = {
    "MM/dd/yyyy": r"\A\d\d/\d\d/\d{4}\z",
    "MMM d, yyyy": r"\A[A-Z][a-z]{2} \d\d?, \d{4}\z",
}


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date such as ``2021-03-05``. Return null for other formats and invalid dates."""
    return F.regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def parse_date(text: Column) -> Column:
    """Parse ``2021-03-05``, ``03/05/2021`` or ``Mar 5, 2021``. Return null for other formats and invalid dates."""
    fallbacks = [
        F.when(text.rlike(pattern), F.try_to_date(text, fmt))
        for fmt, pattern in _OTHER_DATE_PATTERNS.items()
    ]
    return F.coalesce(parse_iso_date(text), *fallbacks)
