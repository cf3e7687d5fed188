"""Queries that fit, tune or explain models of the first-day return."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.learning.metrics import build_error_metrics
from openbell.plans import attribution, models, text_lift
from openbell.plans.cleaning import TARGET
from openbell.queries.features import feature_columns


def _build_experiment(spark: SparkSession, data_dir: str) -> models.Experiment:
    return models.Experiment(feature_columns(spark, data_dir))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's target and features, with missing values filled with 0 and a date-based train/test split."""
    return _build_experiment(spark, data_dir).matrix


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training listings chronologically to five expanding-window validation folds."""
    listings = feature_columns(spark, data_dir, "listing_id", "ipo_date").withColumn(
        "split", models.train_test_label()
    )
    return models.assign_time_series_folds(listings).select(
        "listing_id", "ipo_date", "seq_no", "validation_fold"
    )


def median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error metrics for a baseline that always predicts the training median."""
    experiment = models.Experiment(
        feature_columns(spark, data_dir, "listing_id", "ipo_date", TARGET)
    )
    baseline = models.fit_median_baseline(experiment)
    median = (
        F.lit(baseline.model and baseline.model.intercept)
        .cast("double")
        .alias("predicted")
    )
    return baseline.predictions.agg(
        *experiment.size_columns(), median, *build_error_metrics()
    )


def ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OLS predictions for the test period, with and without text features."""
    return models.union_predictions(
        models.fit_least_squares(_build_experiment(spark, data_dir))
    )


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of both OLS models, with standard errors and p-values."""
    experiment = _build_experiment(spark, data_dir)
    return models.coefficient_table(experiment, models.fit_least_squares(experiment))


def ols_residual_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and error metrics of both OLS models for each month of the test period."""
    return models.monthly_drift(ols_predictions(spark, data_dir))


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated R2 for fifty ridge alphas, flagging the selected one."""
    return models.tune_ridge(_build_experiment(spark, data_dir)).search


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned ridge model's predictions for the test period."""
    ridge = models.tune_ridge(_build_experiment(spark, data_dir))
    alpha = ridge.search.where("chosen").select("alpha").scalar().alias("alpha")
    return ridge.predictions.select(
        "listing_id", "ipo_date", alpha, "actual", "predicted", "residual"
    )


def random_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated error of six random forest configurations and the best one's test error."""
    return models.tune_forest(_build_experiment(spark, data_dir)).search


def boosted_trees_search(
    spark: SparkSession, data_dir: str, trials: int = models.SEARCH_TRIALS
) -> DataFrame:
    """Run a seeded hyperparameter search for boosted trees; return each trial's CV error and the best one's test error."""
    return models.tune_boosting(_build_experiment(spark, data_dir), trials).search


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted trees' learning curve, with early stopping on the validation error of later listings."""
    return models.learning_curve(_build_experiment(spark, data_dir))


def boosted_tree_residuals(
    spark: SparkSession, data_dir: str, trials: int = models.SEARCH_TRIALS
) -> DataFrame:
    """Return the tuned boosted model's prediction and residual for each test listing."""
    return models.tune_boosting(_build_experiment(spark, data_dir), trials).predictions


def shapley_attribution(
    spark: SparkSession, data_dir: str, trials: int = models.SEARCH_TRIALS
) -> DataFrame:
    """Compute per-feature Shapley values for each test prediction of the tuned boosted model."""
    experiment = _build_experiment(spark, data_dir)
    return attribution.attributions(
        experiment, models.tune_boosting(experiment, trials).model
    )


def text_model_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trimmed, median-imputed sample of listings with text, with shuffled folds and a holdout set."""
    return text_lift.build_model_sample(
        feature_columns(spark, data_dir, *text_lift.SAMPLE_SOURCE_COLUMNS)
    )


def text_lift_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a boosted model with and without text features."""
    return text_lift.cross_validate(text_model_sample(spark, data_dir))[0]


def permutation_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's features by permutation importance on the holdout set."""
    return text_lift.feature_importance(text_model_sample(spark, data_dir))
