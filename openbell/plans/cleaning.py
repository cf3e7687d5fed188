"""Clean listings: filter complete deals, assign sectors, impute nulls, winsorise returns and encode categories."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions.numbers import clip
from openbell.operators.encoding import one_hot_encode, fit_target_encoder
from openbell.operators.joins import Step
from openbell.operators.quantiles import column_quantiles
from openbell.operators.tallies import Tally
from openbell.plans import master, sectors
from openbell.sources.raw import RawTables
from openbell.sources.scratch import stage

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ["ticker", "ipo_date", "offer_price", "first_day_close"]
MEDIAN_IMPUTED_COLUMNS = ["offer_size_m", "shares_offered"]
UNKNOWN_UNDERWRITER = "Unknown"
WINSOR_QUANTILES = (0.01, 0.99)
TARGET = "winsorized_underpricing"
TARGET_ENCODED_COLUMNS = {
    f"{category}_encoded": category
    for category in ("lead_underwriter", "sector", "industry")
}
MAX_EXCHANGES = 20

CLEAN_SCHEMA = master.MASTER_SCHEMA | dict.fromkeys(
    [TARGET, *TARGET_ENCODED_COLUMNS], "double"
)


def completeness_tally() -> Tally:
    """Build counters for the deals that ``filter_complete_deals`` drops and for nulls in each required column."""
    null_checks = {f"no_{name}": F.isnull(name) for name in REQUIRED_COLUMNS}
    return Tally({"incomplete": F.greatest(*null_checks.values()), **null_checks})


def filter_complete_deals(
    deals: DataFrame, tables: RawTables, columns: Collection[str] = CLEAN_SCHEMA.keys()
) -> DataFrame:
    """Drop deals with a null in any required column, and assign sectors if the requested ``columns`` need them.

    The result is staged because every downstream statistic scans a few of its columns.
    """
    needed_columns = {
        *columns,
        "underpricing",
        *[
            category
            for encoded, category in TARGET_ENCODED_COLUMNS.items()
            if encoded in columns
        ],
    }
    listings = deals.dropna(subset=REQUIRED_COLUMNS).fillna(
        {"lead_underwriter": UNKNOWN_UNDERWRITER}
    )
    if "sector" in needed_columns:
        listings = sectors.classify(listings, tables.or_empty("sector_rules"))
    return stage(
        listings.select(*[name for name in listings.columns if name in needed_columns])
    )


def cleaner(
    complete: DataFrame, columns: Collection[str] = CLEAN_SCHEMA.keys()
) -> Step:
    """Fit a cleaning step with the medians, winsorising bounds and target encodings that ``columns`` need.

    Returns are winsorised so that a few extreme outliers cannot dominate a mean or a model fit.
    """
    impute_columns = [name for name in MEDIAN_IMPUTED_COLUMNS if name in columns]
    categorical_columns = [
        category
        for encoded, category in TARGET_ENCODED_COLUMNS.items()
        if encoded in columns
    ]
    if not (impute_columns or categorical_columns or TARGET in columns):
        return lambda df: df

    quantiles = column_quantiles(
        complete,
        {"underpricing": WINSOR_QUANTILES, **dict.fromkeys(impute_columns, [0.5])},
    )
    log.info("Returns are clipped to [%s, %s].", *quantiles["underpricing"])
    cleaning_exprs = {
        name: F.coalesce(name, F.lit(quantiles[name][0])) for name in impute_columns
    }
    cleaning_exprs[TARGET] = clip(F.col("underpricing"), *quantiles["underpricing"])
    if not categorical_columns:
        return lambda df: df.withColumns(cleaning_exprs)
    encode = fit_target_encoder(
        complete.withColumns(cleaning_exprs), categorical_columns, TARGET
    )
    return lambda df: encode(df.withColumns(cleaning_exprs))


def clean(deals: DataFrame, tables: RawTables) -> DataFrame:
    """Clean the master table and add the one-hot encoded exchange as exchange_indicators."""
    complete_deals = filter_complete_deals(deals, tables)
    indicators = one_hot_encode_exchange(complete_deals).alias("exchange_indicators")
    return complete_deals.transform(cleaner(complete_deals)).select(
        *CLEAN_SCHEMA, indicators
    )


def one_hot_encode_exchange(listings: DataFrame) -> Column:
    """One-hot encode the exchange as a map from indicator name to flag."""
    return one_hot_encode(listings, "exchange_name", "exchange_", MAX_EXCHANGES)
