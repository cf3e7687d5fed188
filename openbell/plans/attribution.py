"""Shapley feature attributions for the boosted model's test set predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.learning.examples import build_feature_array
from openbell.learning.shapley import shapley_values
from openbell.learning.trees import TreeModel, with_predictions
from openbell.operators.joins import lookup_join
from openbell.plans.models import SEED, Experiment
from openbell.plans.prospectuses import UNIQUENESS
from openbell.sources.literals import literal_table
from openbell.sources.scratch import checkpoint

ATTRIBUTIONS_SCHEMA = {
    "listing_id": "bigint",
    "feature": "string",
    "feature_value": "double",
    "contribution": "double",
    "base_value": "double",
    "predicted": "double",
    "importance_rank": "int",
}
DEPENDENCE_FEATURES = ["lm_negative_ratio", "lm_uncertainty_ratio", UNIQUENESS]


def attributions(experiment: Experiment, model: TreeModel | None) -> DataFrame:
    """Estimate a Shapley value per test listing and feature, ranking features by mean absolute contribution."""
    if model is None:
        return literal_table(experiment.spark, [], ATTRIBUTIONS_SCHEMA)
    test_df = (
        experiment.test_rows()
        .select("listing_id", build_feature_array(experiment.features))
        .toDF("key", "features")
    )
    contributions_df = shapley_values(model, test_df, experiment.examples, SEED)
    output_exprs = {
        "listing_id": F.col("key"),
        "feature": F.lit(experiment.features)[F.col("position")],
        "feature_value": F.col("features")[F.col("position")],
    }
    scored_df = with_predictions(model, test_df, "features")
    attributions_df = checkpoint(
        scored_df.join(contributions_df, "key")
        .withColumns(output_exprs)
        .drop("features")
    )
    ranks_df = (
        attributions_df.groupBy("feature")
        .agg(F.avg(F.abs("contribution")).alias("size"))
        .select(
            "feature",
            F.row_number()
            .over(Window.orderBy(F.desc("size"), "feature"))
            .alias("importance_rank"),
        )
    )
    return lookup_join(attributions_df, ranks_df, ["feature"]).select(
        *ATTRIBUTIONS_SCHEMA
    )


def top_features(attributions_df: DataFrame, n_features: int = 15) -> DataFrame:
    """Return the most important features with their mean absolute, minimum and maximum contributions."""
    return (
        attributions_df.where(F.col("importance_rank") <= n_features)
        .groupBy("importance_rank", "feature")
        .agg(
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
        )
    )


def text_feature_dependence(attributions_df: DataFrame) -> DataFrame:
    """Return dependence plot data for the main text features: value, contribution and market regime for colouring."""
    regimes_df = attributions_df.where("feature = 'hot_market_dummy'").select(
        "listing_id", F.col("feature_value").cast("int").alias("hot_market_dummy")
    )
    points_df = attributions_df.where(F.col("feature").isin(DEPENDENCE_FEATURES))
    return points_df.select(
        "listing_id", "feature", "feature_value", "contribution"
    ).join(regimes_df, "listing_id", "left")
