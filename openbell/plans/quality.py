"""Data quality rules for the raw inputs and the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.operators.rules import Forbidden, Known, Unique, count_violations
from openbell.plans.calendar import DEAL_KEY
from openbell.plans.cleaning import TARGET_ENCODED_COLUMNS, TARGET
from openbell.plans.prospectuses import GATED_SCORES_SCHEMA, UNIQUENESS
from openbell.plans.sectors import MISSING_LABELS, PLACEHOLDER_SECTORS

RAW_RULES = (
    Forbidden("listings", "missing_ticker", "ticker is null"),
    Forbidden("listings", "missing_date", "ipo_date is null"),
    Forbidden("listings", "missing_price", "offer_price is null"),
    Forbidden("listings", "missing_return", "first_day_return_pct is null"),
    Forbidden("listings", "bad_price", "offer_price <= 0"),
    Forbidden("listings", "total_loss", "first_day_return_pct <= -100"),
    Forbidden("listings", "filed_late", "filing_date > ipo_date"),
    Forbidden(
        "listings",
        "placeholder_sector",
        f"sector in {(*PLACEHOLDER_SECTORS, *MISSING_LABELS)}",
    ),
    Unique("listings", "repeated_deal", DEAL_KEY, order="listing_id"),
    Forbidden("price_bars", "missing_close", "close_price is null"),
    Forbidden(
        "price_bars",
        "close_outside_range",
        "close_price < low_price or close_price > high_price",
    ),
    Known("price_bars", "unlisted_ticker", ["ticker"], source="listings"),
)

_PLACEHOLDER_SECTOR_CONDITION = (
    f"sector is null or sector in {tuple(PLACEHOLDER_SECTORS)}"
)
_RATIO_COLUMNS = [
    UNIQUENESS,
    *[name for name in GATED_SCORES_SCHEMA if name.endswith("_ratio")],
]
FEATURE_RULES = (
    Forbidden("features", "placeholder_sector", _PLACEHOLDER_SECTOR_CONDITION),
    Unique("features", "repeated_deal", DEAL_KEY, order="listing_id"),
    Forbidden("features", "missing_target", f"{TARGET} is null"),
    Forbidden(
        "features",
        "missing_code",
        " or ".join(f"{column} is null" for column in TARGET_ENCODED_COLUMNS),
    ),
    Forbidden(
        "features",
        "share_outside_range",
        " or ".join(f"{column} not between 0 and 1" for column in _RATIO_COLUMNS),
    ),
    Forbidden(
        "features",
        "tone_without_text",
        "lm_negative_ratio is not null and full_text_path is null",
    ),
    Forbidden("features", "filed_late", "days_from_filing_to_pricing < 0"),
    Forbidden("features", "missing_market_state", "vix_at_pricing is null"),
)

# Maps each type of text coverage to the column whose non-null count measures it.
COVERAGE_COLUMNS = {
    "text": "lm_negative_ratio",
    "risk": "rf_lm_negative_ratio",
    "fog": "gunning_fog",
}
CHECKED_COLUMNS = ["sector", "ipo_year", *COVERAGE_COLUMNS.values()]


class FailedCheckError(ValueError):
    """Raised when the feature table violates a data quality rule that the analysis depends on."""


def summarise(features: DataFrame) -> DataFrame:
    """Return a one-row summary of counts, year range, text coverage and the null or placeholder sector check."""
    is_placeholder = F.expr(_PLACEHOLDER_SECTOR_CONDITION)
    return features.agg(
        F.count("*").alias("n_listings"),
        F.count_distinct("sector").alias("n_sectors"),
        F.min("ipo_year").alias("first_year"),
        F.max("ipo_year").alias("last_year"),
        *[
            F.count(column).alias(f"n_with_{kind}")
            for kind, column in COVERAGE_COLUMNS.items()
        ],
        *[
            F.try_divide(F.count(column), F.count("*")).alias(f"{kind}_share")
            for kind, column in COVERAGE_COLUMNS.items()
        ],
        F.count_if(is_placeholder).alias("n_placeholder_sector"),
        (F.count_if(is_placeholder) == 0).alias("passed"),
    )


def validate(features: DataFrame) -> DataFrame:
    """Return the feature table summary, or raise ``FailedCheckError`` if any sector is null or a placeholder."""
    summary = features.sparkSession.createDataFrame(summarise(features).toArrow())
    summary_row = summary.first()
    if not summary_row["passed"]:
        raise FailedCheckError(
            f"Rule no_placeholder_sector fails for {summary_row['n_placeholder_sector']} listings."
        )
    return summary


def count_feature_violations(features: DataFrame) -> DataFrame:
    """Count the listings that violate each rule in ``FEATURE_RULES``."""
    return count_violations(lambda _: features, "features", FEATURE_RULES).drop(
        "table_name"
    )
