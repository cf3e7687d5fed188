"""Regression metrics comparing the ``predicted`` and ``actual`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.operators.correlation import pearson
from openbell.operators.ranks import with_average_ranks


def _mean_squared_error() -> Column:
    error = F.col("actual") - F.col("predicted")
    return F.avg(error * error)


def r_squared() -> Column:
    """Return an aggregate expression for R2, which is null if ``actual`` is constant."""
    return F.when(
        F.min("actual") < F.max("actual"),
        1 - F.try_divide(_mean_squared_error(), F.var_pop("actual")),
    )


def build_error_metrics() -> list[Column]:
    """Return aggregate expressions for mae, rmse and r2."""
    return [
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.sqrt(_mean_squared_error()).alias("rmse"),
        r_squared().alias("r2"),
    ]


def evaluate(predictions: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute mae, rmse, r2 and the rank correlation spearman_rho for each group."""
    ranked_df = with_average_ranks(
        predictions.select(*group_columns, "actual", "predicted"),
        ["actual", "predicted"],
        group_columns,
    )
    return ranked_df.groupBy(*group_columns).agg(
        *build_error_metrics(),
        pearson("actual_rank", "predicted_rank").alias("spearman_rho")
    )
