"""Column-level diff between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def compare_columns(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare numeric columns per group and column_name. The join key, ``by`` plus ``key``, must be unique and non-null.

    n_old, n_new and n_matched count the rows in each version and in both. Among matched rows, n_filled counts
    values that changed from null to non-null, n_emptied the reverse, and n_changed those that differ by more
    than ``tolerance``. max_change is the largest such absolute difference, or 0 if there is none.

    The versions are joined once, and all columns are partially aggregated before the next shuffle.
    """
    values = F.array(*columns).cast("array<double>")
    old_values, new_values = (
        df.select(*by, *key, values.alias(version))
        for version, df in [("old", old_df), ("new", new_df)]
    )
    abs_change = F.when(
        F.expr("abs(became - was)") > tolerance, F.expr("abs(became - was)")
    )
    return (
        old_values.join(new_values, [*by, *key], "full")
        .select(
            *by,
            "old",
            "new",
            F.posexplode(F.lit(list(columns))).alias("place", "column_name")
        )
        .withColumns({"was": F.expr("old[place]"), "became": F.expr("new[place]")})
        .withColumn("matched", F.isnotnull("old") & F.isnotnull("new"))
        .groupBy(*by, "column_name")
        .agg(
            F.count("old").alias("n_old"),
            F.count("new").alias("n_new"),
            F.count_if("matched").alias("n_matched"),
            F.count_if(
                F.col("matched") & F.isnull("was") & F.isnotnull("became")
            ).alias("n_filled"),
            F.count_if(
                F.col("matched") & F.isnotnull("was") & F.isnull("became")
            ).alias("n_emptied"),
            F.count(abs_change).alias("n_changed"),
            F.coalesce(F.max(abs_change), F.lit(0.0)).alias("max_change"),
        )
    )
