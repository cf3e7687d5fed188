"""First-day return models, with a chronological train/test split and time-series cross-validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from openbell.functions.distributions import f_tail, clamp_underflow
from openbell.learning import metrics, stages
from openbell.learning.boosting import PATIENCE, Boosting
from openbell.learning.examples import (
    to_examples,
    expanding_window_splits,
    build_time_fold_column,
    with_time_folds,
)
from openbell.learning.linear import cross_products
from openbell.learning.trees import vector_table
from openbell.plans.cleaning import TARGET
from openbell.session import run_concurrently
from openbell.sources.literals import fill_missing_labels, literal_table
from openbell.sources.schemas import Schema
from openbell.sources.scratch import checkpoint, stage

TEST_START_DATE = date(2024, 1, 1)
N_FOLDS = 5
SEED = 42

# Numeric columns excluded from the features because they identify a row or leak the target.
EXCLUDED_COLUMNS = ("listing_id", "underpricing", "offer_price", "scrape_year")
EXCLUDED_PREFIXES = ("winsorized_", "first_day_", "first_week", "first_month")
TEXT_FEATURE_MARKERS = ("lm_", "fog", "uniqueness", "word_count")

RIDGE_ALPHAS = [10 ** (-3 + 7 * i / 49) for i in range(50)]

# Effectively unlimited (about a billion leaves); reported as depth 0.
UNLIMITED_DEPTH = 30
FOREST_SIZES = (100, 300)
FOREST_DEPTHS = (5, 10, UNLIMITED_DEPTH)
FOREST_MIN_LEAF_ROWS = 5

# Spark runs one job per level of each tree, about 1,500 for the cheapest trial. Increase this if runtime allows.
SEARCH_TRIALS = 3
DEFAULT_BOOSTING = Boosting(
    n_trees=300, learning_rate=0.05, max_depth=5, min_leaf_rows=20, seed=SEED
)

_COEFFICIENTS_SCHEMA = {"model": "string", "feature": "string"} | dict.fromkeys(
    ["weight", "standard_error", "t_statistic", "p_value"], "double"
)
_RIDGE_SEARCH_SCHEMA = {
    "alpha_no": "int",
    "alpha": "double",
    "mean_r2": "double",
    "chosen": "boolean",
}
_SCORES_SCHEMA = {
    "n_train": "bigint",
    "n_test": "bigint",
    "cv_mae": "double",
    "chosen": "boolean",
    "test_mae": "double",
}
_FOREST_SEARCH_SCHEMA = {"n_trees": "int", "max_depth": "int", **_SCORES_SCHEMA}
_BOOSTING_SEARCH_SCHEMA = {
    "trial_no": "int",
    "n_trees": "int",
    "learning_rate": "double",
    "max_depth": "int",
    "min_leaf_rows": "int",
    "row_share": "double",
    "feature_share": "double",
    **_SCORES_SCHEMA,
}
_LEARNING_CURVE_SCHEMA = {
    "round_no": "int",
    "train_rmse": "double",
    "validation_rmse": "double",
    "is_best": "boolean",
}


def train_test_label(
    date_column: str = "ipo_date", test_start: date = TEST_START_DATE
) -> Column:
    """Label each row 'train' or 'test' by date, or null if the date is null."""
    return F.when(F.col(date_column) < test_start, "train").when(
        F.col(date_column) >= test_start, "test"
    )


def select_features(table: DataFrame, target: str = TARGET) -> list[str]:
    """Return the names of the numeric columns eligible as features."""
    numeric_columns = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    excluded = (*EXCLUDED_COLUMNS, target)
    return [
        name
        for name in numeric_columns
        if name not in excluded and not name.startswith(EXCLUDED_PREFIXES)
    ]


def assign_time_series_folds(
    df: DataFrame, date_column: str = "ipo_date", n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign the rows in the 'train' split to expanding-window validation folds."""
    return with_time_folds(
        df.where("split = 'train'"), date_column, "listing_id", n_folds
    )


class Experiment:
    """A feature table prepared for modelling. Data shared between models is computed lazily and cached."""

    def __init__(
        self,
        table: DataFrame,
        target: str = TARGET,
        date_column: str = "ipo_date",
        test_start: date = TEST_START_DATE,
        n_folds: int = N_FOLDS,
    ):
        self.spark = table.sparkSession
        self.date_column = date_column
        self.folds = expanding_window_splits(n_folds)
        self.all_parts = range(n_folds + 1)
        self.features = select_features(table, target)
        self.text_features = [
            name
            for name in self.features
            if any(marker in name for marker in TEXT_FEATURE_MARKERS)
        ]
        self.financial_features = [
            name for name in self.features if name not in self.text_features
        ]
        self.matrix = table.dropna(subset=[target, date_column]).select(
            "listing_id",
            date_column,
            train_test_label(date_column, test_start).alias("split"),
            F.col(target).cast("double").alias("target"),
            *[
                F.expr(f"coalesce(double(`{name}`), 0) as `{name}`")
                for name in self.features
            ],
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The model matrix, materialised once."""
        return stage(self.matrix)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The row count of each split, keyed by n_train and n_test."""
        counts = [
            F.count_if(F.col("split") == split).alias(f"n_{split}")
            for split in ("train", "test")
        ]
        return self.rows.agg(*counts).first().asDict()

    def size_columns(self) -> list[Column]:
        """Return n_train and n_test as literal columns for reports."""
        return [
            F.lit(size).cast("bigint").alias(name) for name, size in self.sizes.items()
        ]

    @property
    def has_folds(self) -> bool:
        """Whether there are enough training rows for every fold to be non-empty."""
        return self.sizes["n_train"] > len(self.folds)

    @cached_property
    def training_rows(self) -> DataFrame:
        """The training split, with a key column and the validation fold in the part column. Excludes all test rows."""
        train_df = self.rows.where("split = 'train'")
        fold = build_time_fold_column(
            train_df, self.date_column, "listing_id", len(self.folds)
        )
        return train_df.withColumns({"key": F.col("listing_id"), "part": fold})

    @property
    def examples(self) -> DataFrame:
        """The training rows in the input schema that the learners expect."""
        return to_examples(
            self.training_rows, "key", self.features, "target", F.col("part")
        )

    def test_rows(self) -> DataFrame:
        """Return the rows in the test split."""
        return self.rows.where("split = 'test'")

    def residuals(self, predictions: DataFrame) -> DataFrame:
        """Return listing_id, date, actual, predicted and residual for scored test rows."""
        scored = predictions.withColumns(
            {"actual": F.col("target"), "residual": F.expr("target - predicted")}
        )
        return scored.select(
            "listing_id", self.date_column, "actual", "predicted", "residual"
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted pipeline that adds the predicted column, its test predictions, and any hyperparameter search results.

    With too few training rows, the pipeline is None and the DataFrames are empty.
    """

    pipeline: PipelineModel | None
    predictions: DataFrame
    search: DataFrame | None = None

    @property
    def model(self) -> Any:
        """The model in the final pipeline stage: a ``LinearModel`` or a Spark tree ensemble."""
        return self.pipeline and self.pipeline.stages[-1].model


def _fit(
    experiment: Experiment,
    estimator: Estimator,
    features: Sequence[str],
    search_schema: Schema | None = None,
    training_rows: DataFrame | None = None,
) -> FitResult:
    """Fit a pipeline for the estimator and score the test split. ``search_schema`` describes the trials table."""
    pipeline = Pipeline(stages=[stages.FeatureArray(inputCols=features), estimator])
    try:
        fitted = pipeline.fit(
            experiment.training_rows if training_rows is None else training_rows
        )
    except stages.TooFewRowsError:
        empty_predictions = experiment.residuals(
            experiment.test_rows().withColumn("predicted", F.col("target"))
        ).limit(0)
        return FitResult(
            None,
            empty_predictions,
            search_schema and literal_table(experiment.spark, [], search_schema),
        )
    predictions, trials = (
        experiment.residuals(fitted.transform(experiment.test_rows())),
        fitted.stages[-1].trials,
    )
    if search_schema and "test_mae" in search_schema:
        predictions = checkpoint(predictions)
        (test_mae,) = predictions.agg(F.avg(F.abs("residual"))).first()
        trials = [
            trial
            | experiment.sizes
            | {"test_mae": test_mae if trial["chosen"] else None}
            for trial in trials
        ]
    return FitResult(
        fitted,
        predictions,
        search_schema and literal_table(experiment.spark, trials, search_schema),
    )


def fit_median_baseline(experiment: Experiment) -> FitResult:
    """Fit a baseline that predicts the training median for every listing."""
    return _fit(
        experiment,
        stages.MedianRegressor(),
        [],
        training_rows=experiment.rows.where("split = 'train'"),
    )


def fit_least_squares(experiment: Experiment) -> dict[str, FitResult]:
    """Fit ols_financial without the text features, and ols_full with them."""
    feature_sets = {
        "ols_financial": experiment.financial_features,
        "ols_full": experiment.features,
    }
    train_df = experiment.rows.where("split = 'train'").withColumn("part", F.lit(0))

    def fit(features: list[str]) -> FitResult:
        return _fit(
            experiment,
            stages.LeastSquares(inputCols=features),
            features,
            training_rows=train_df,
        )

    fit_tasks = [partial(fit, features) for features in feature_sets.values()]
    return dict(zip(feature_sets, run_concurrently(experiment.spark, *fit_tasks)))


def coefficient_table(
    experiment: Experiment, ols_results: Mapping[str, FitResult]
) -> DataFrame:
    """List coefficients with standard errors and two-sided t-tests, both null for constant or collinear features."""
    products = cross_products(experiment.examples, experiment.features)
    train_parts = experiment.all_parts
    rows = []
    for name, model in (
        (name, result.model) for name, result in ols_results.items() if result.model
    ):
        std_errors = products.standard_errors(model, train_parts)
        dof = products.count(train_parts) - model.rank
        for feature, weight in model.weights.items():
            t_stat = weight / std_errors[feature] if std_errors.get(feature) else None
            p_value = (
                None
                if t_stat is None
                else clamp_underflow(f_tail(t_stat * t_stat, 1, dof))
            )
            rows.append(
                (name, feature, weight, std_errors.get(feature), t_stat, p_value)
            )
    return literal_table(experiment.spark, rows, _COEFFICIENTS_SCHEMA)


def tune_ridge(experiment: Experiment) -> FitResult:
    """Select the ridge penalty with the best mean validation R2, and refit with it."""
    ridge = stages.RidgeSearch(
        inputCols=experiment.features,
        alphas=RIDGE_ALPHAS,
        numFolds=len(experiment.folds),
    )
    return _fit(experiment, ridge, experiment.features, _RIDGE_SEARCH_SCHEMA)


def tune_forest(
    experiment: Experiment,
    sizes: Sequence[int] = FOREST_SIZES,
    depths: Sequence[int] = FOREST_DEPTHS,
    fits_at_once: int = N_FOLDS,
) -> FitResult:
    """Grid-search the random forest's tree count and depth by validation error, and refit with the best pair."""
    grid = {"sizes": sizes, "depths": depths, "minLeafRows": FOREST_MIN_LEAF_ROWS}
    forest = stages.ForestSearch(
        **grid, numFolds=len(experiment.folds), parallelism=fits_at_once, seed=SEED
    )
    result = _fit(experiment, forest, experiment.features, _FOREST_SEARCH_SCHEMA)
    return replace(
        result, search=result.search.replace(UNLIMITED_DEPTH, 0, ["max_depth"])
    )


def tune_boosting(experiment: Experiment, trials: int = SEARCH_TRIALS) -> FitResult:
    """Search boosting hyperparameters, cheapest first, with early stopping per fold; refit the best with all trees."""
    boosting = stages.BoostingSearch(
        numTrials=trials, numFolds=len(experiment.folds), seed=SEED
    )
    return _fit(experiment, boosting, experiment.features, _BOOSTING_SEARCH_SCHEMA)


def fit_all(
    experiment: Experiment, trials: int = SEARCH_TRIALS
) -> dict[str, FitResult]:
    """Tune, refit and test all six models. The boosting search is slowest, so the others run concurrently with it."""

    def fit_simple_models() -> dict[str, FitResult]:
        median = fit_median_baseline(experiment)
        ols_results = fit_least_squares(experiment)
        return {
            "baseline_median": median,
            **ols_results,
            "ridge": tune_ridge(experiment),
        }

    # The boosting search needs all cores at first but only one for its refit, so the forests can be fitted serially.
    searches = partial(tune_boosting, experiment, trials), partial(
        tune_forest, experiment, fits_at_once=1
    )
    boosted, forest, simple_models = run_concurrently(
        experiment.training_rows.sparkSession, *searches, fit_simple_models
    )
    return simple_models | {"random_forest": forest, "boosted_trees": boosted}


def describe_pipelines(
    spark: SparkSession, pipelines: Mapping[str, PipelineModel | None]
) -> DataFrame:
    """Return each model's features and number of hyperparameter trials, with nulls for unfitted models."""
    stages_by_model = {
        name: pipeline.stages for name, pipeline in pipelines.items() if pipeline
    }
    rows = [
        (name, assembler.getInputCols(), len(model.trials))
        for name, (assembler, model) in stages_by_model.items()
    ]
    summary = literal_table(
        spark, rows, {"model": "string", "features": "array<string>", "n_trials": "int"}
    )
    return fill_missing_labels(summary, "model", pipelines)


def learning_curve(
    experiment: Experiment,
    params: Boosting = DEFAULT_BOOSTING,
    patience: int = PATIENCE,
) -> DataFrame:
    """Return training and validation RMSE per boosting round on the last fold, with early stopping."""
    errors = []
    if experiment.has_folds:
        with vector_table(experiment.examples) as vectors:
            errors = params.errors_by_round(vectors, experiment.folds[-1], patience)
    best_round = min(range(len(errors)), key=lambda i: errors[i][1], default=None)
    rows = [
        (i, *round_errors, i == best_round) for i, round_errors in enumerate(errors)
    ]
    return literal_table(experiment.spark, rows, _LEARNING_CURVE_SCHEMA)


def union_predictions(models: Mapping[str, FitResult]) -> DataFrame:
    """Union the test predictions of several models, with the model name as the first column."""
    prediction_dfs = [
        result.predictions.select(F.lit(name).alias("model"), "*")
        for name, result in models.items()
    ]
    return reduce(DataFrame.unionByName, prediction_dfs)


def monthly_drift(predictions: DataFrame, date_column: str = "ipo_date") -> DataFrame:
    """Aggregate ``union_predictions`` output by model and month into listing count, mean residual and error metrics."""
    by_month = predictions.groupBy(
        "model", F.trunc(date_column, "month").alias("month_start")
    )
    return by_month.agg(
        F.count("*").alias("n_listings"),
        F.avg("residual").alias("bias"),
        *metrics.build_error_metrics(),
    )


def compare(experiment: Experiment, models: Mapping[str, FitResult]) -> DataFrame:
    """Return one row of test metrics per model, ranked by mean absolute error."""
    scores = fill_missing_labels(
        metrics.evaluate(checkpoint(union_predictions(models)), ["model"]),
        "model",
        models,
    )
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("mae"), "model"))
    return scores.select(
        "model", *experiment.size_columns(), *scores.columns[1:], rank.alias("mae_rank")
    )
