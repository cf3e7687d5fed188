"""Underwriter league tables, with short underwriter names resolved to their full form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.operators.joins import lookup_join
from openbell.operators.quantiles import group_quantiles
from openbell.operators.ranks import with_row_numbers
from openbell.sources.scratch import checkpoint, stage

UNKNOWN_UNDERWRITER = "unknown"
COMPARISON_DECIMALS = 4

_ZERO_SUM_TOLERANCE = 1e-9
_LEAGUE_TABLE_KEY = ["underwriter", "ipo_year"]


def build_full_name_lookup(names: DataFrame) -> DataFrame:
    """Map each whole-word prefix (``name``) that matches exactly one full name to that ``full_name``.

    A name is full if it is not a whole-word prefix of another. Joining on prefixes avoids a pairwise comparison.
    """
    words = F.split("full_name", " ")
    prefixes = F.transform(
        words, lambda _, i: F.when(i > 0, F.array_join(F.slice(words, 1, i), " "))
    )
    distinct_names = names.select(F.col("name").alias("full_name")).distinct()
    name_prefixes = distinct_names.withColumn("name", F.explode(prefixes)).dropna()
    full_names = name_prefixes.join(
        name_prefixes.select(F.col("name").alias("full_name")).distinct(),
        "full_name",
        "left_anti",
    )
    return (
        full_names.groupBy("name")
        .agg(F.when(F.count("*") == 1, F.max("full_name")).alias("full_name"))
        .dropna()
    )


def _sum_with_tolerance(amounts: Column) -> Column:
    return F.when(
        F.abs(F.sum(amounts)) >= _ZERO_SUM_TOLERANCE, F.sum(amounts)
    ).otherwise(0.0)


def build_league_table(deals: DataFrame) -> DataFrame:
    """Compute deal count, proceeds, median return, money left on the table and proceeds rank per underwriter and year.

    Money is left on the table when shares close above their offer price. Values are not imputed or winsorised.
    Deals without an underwriter are grouped under ``unknown``, which is not ranked.
    """
    is_priced = (F.col("offer_price") > 0) & (F.col("shares_offered") > 0)
    dated_deals = stage(
        deals.dropna(subset=["ipo_date"]).select(
            F.lower("lead_underwriter").alias("name"),
            F.year("ipo_date").alias("ipo_year"),
            "underpricing",
            F.when(F.col("offer_size_m") > 0, F.col("offer_size_m")).alias("proceeds"),
            F.when(
                is_priced, F.expr("underpricing * offer_price * shares_offered / 1e6")
            ).alias("money_left"),
        )
    )
    with_full_names = lookup_join(
        dated_deals, build_full_name_lookup(dated_deals), ["name"]
    )
    resolved = with_full_names.withColumn(
        "underwriter", F.coalesce("full_name", "name", F.lit(UNKNOWN_UNDERWRITER))
    )
    totals = resolved.groupBy(*_LEAGUE_TABLE_KEY).agg(
        F.count("*").alias("n_deals"),
        _sum_with_tolerance(F.col("proceeds")).alias("proceeds_m"),
        _sum_with_tolerance(F.col("money_left")).alias("money_left_m"),
    )
    summary = totals.join(
        group_quantiles(
            resolved, "underpricing", {"median_return": 0.5}, _LEAGUE_TABLE_KEY
        ),
        _LEAGUE_TABLE_KEY,
        "left",
    )
    sort_keys = {
        "_unranked": F.col("underwriter") == UNKNOWN_UNDERWRITER,
        "_shortfall": -F.round("proceeds_m", COMPARISON_DECIMALS),
    }
    ranked = with_row_numbers(
        checkpoint(summary.withColumns(sort_keys)),
        [*sort_keys, "underwriter"],
        "place",
        ["ipo_year"],
    )
    rank = F.when(~F.col("_unranked"), F.col("place").cast("int")).alias("league_rank")
    return ranked.select(
        *_LEAGUE_TABLE_KEY,
        "n_deals",
        "proceeds_m",
        "median_return",
        "money_left_m",
        rank
    )
