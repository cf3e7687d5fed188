"""Cleaning and normalisation of manually entered and scraped strings."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def map_texts(func: Callable[[str], str], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to each non-null string in an Arrow array.

    Values are converted one at a time to limit memory, as a Python string can use four bytes per character.
    """
    return pa.array(
        [func(text.as_py()).encode() if text.is_valid else None for text in texts],
        texts.type,
    )


def trim_whitespace(text: Column | str) -> Column:
    """Trim all Unicode whitespace. Spark's ``trim`` does not remove tabs or non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def tidy(text: Column | str) -> Column:
    """Trim a string and return null if it is blank."""
    return empty_to_null(trim_whitespace(text))


def ticker_key(ticker: Column | str) -> Column:
    """Normalise a ticker for use as a join key by trimming and upper-casing it."""
    return F.upper(tidy(ticker))


def normalise_name(name: Column | str) -> Column:
    """Trim and lower-case a firm name for case-insensitive matching."""
    return F.lower(trim_whitespace(name))
