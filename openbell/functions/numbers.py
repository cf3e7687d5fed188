"""Numeric expressions that return null for undefined results, whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AMOUNT_FORMATTING_PATTERN = r"(?U)[$,%\s]"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(number: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def parse_amount(text: Column | str) -> Column:
    """Parse amounts such as ``$1,234.50`` and ``-12.5%``. Return null for other formats, such as ``1.2B``."""
    stripped = F.regexp_replace(text, _AMOUNT_FORMATTING_PATTERN, "")
    return finite(F.regexp_extract(stripped, DECIMAL_PATTERN, 0).try_cast("double"))


def safe_divide(
    numerator: Column, denominator: Column, default: float | None = None
) -> Column:
    """Divide two columns, returning ``default`` if the denominator is zero, NaN or null."""
    return F.when(
        (denominator != 0) & ~F.isnan(denominator), numerator / denominator
    ).otherwise(default)


def relative_change(new: Column, old: Column) -> Column:
    """Compute the simple return from ``old`` to ``new``."""
    return safe_divide(new - old, old)


def clip(number: Column, lower: float | None, upper: float | None) -> Column:
    """Clip a value to a range, preserving nulls, which ``least`` and ``greatest`` would otherwise skip."""
    return F.when(
        number.isNotNull(), F.least(F.greatest(number, F.lit(lower)), F.lit(upper))
    )


def zero_below(number: Column, threshold: float) -> Column:
    """Set values below ``threshold`` to exactly zero to remove floating-point noise."""
    return F.when(number < threshold, 0.0).otherwise(number)


def zero_if_tiny(number: Column, tolerance: float = 1e-9) -> Column:
    """Like ``zero_below``, but compare the absolute value with ``tolerance``."""
    return F.when(F.abs(number) < tolerance, 0.0).otherwise(number)
