"""Missing value imputation and categorical encoding."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.operators.joins import Step, prepare_lookup, lookup_join
from openbell.operators.quantiles import column_quantiles, group_quantiles
from openbell.session import run_concurrently


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with each column's exact median. An all-null column stays null."""
    medians = column_quantiles(df, dict.fromkeys(columns, [0.5]))
    return df.withColumns(
        {name: F.coalesce(name, F.lit(median)) for name, (median,) in medians.items()}
    )


def fill_with_group_medians(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Impute nulls with the group median, falling back to the global median, and flag them in ``<column>_imputed``."""
    (global_median,) = column_quantiles(df, {column: [0.5]})[column]
    group_medians = group_quantiles(df, column, {"_median": 0.5}, by).drop("n")
    imputed_cols = {
        f"{column}_imputed": F.col(column).isNull().cast("int"),
        column: F.coalesce(column, "_median", F.lit(global_median)),
    }
    return lookup_join(df, group_medians, by).withColumns(imputed_cols).drop("_median")


def fit_target_encoder(
    train_df: DataFrame, category_cols: Sequence[str], target_col: str
) -> Step:
    """Fit the mean target per category, and return a transform that adds it as ``<column>_encoded``.

    Fit on training rows only to avoid target leakage. Null and unseen categories get the
    global mean.
    """
    output_cols = {column: f"{column}_encoded" for column in category_cols}

    def build_mean_lookup(column: str) -> Step:
        return prepare_lookup(
            train_df.groupBy(column).agg(F.avg(target_col).alias(output_cols[column])),
            [column],
        )

    lookup_builders = [partial(build_mean_lookup, column) for column in category_cols]
    (global_mean,), *lookups = run_concurrently(
        train_df.sparkSession, train_df.agg(F.avg(target_col)).first, *lookup_builders
    )
    filled_cols = {
        name: F.coalesce(name, F.lit(global_mean)) for name in output_cols.values()
    }
    return lambda df: reduce(DataFrame.transform, lookups, df).withColumns(filled_cols)


def one_hot_encode(
    df: DataFrame, category_col: str, prefix: str, max_levels: int
) -> Column:
    """One-hot encode a column as a map from indicator name to 0 or 1, dropping the first level.

    The map is empty if the column has more than ``max_levels`` levels. Using a map keeps the schema
    independent of the data, and distinguishes levels that differ only in case.
    """
    level_rows = (
        df.select(category_col)
        .dropna()
        .distinct()
        .orderBy(category_col)
        .limit(max_levels + 1)
        .collect()
    )
    levels = [row[0] for row in level_rows[1:]] if len(level_rows) <= max_levels else []
    names = F.array(*[F.lit(prefix + level) for level in levels])
    flags = F.array(*[F.col(category_col).eqNullSafe(level) for level in levels])
    return F.map_from_arrays(names.cast("array<string>"), flags.cast("array<int>"))
