"""Measure the predictive lift from prospectus text features, evaluated on listings that have text."""

from functools import partial
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openbell.learning.boosting import Boosting
from openbell.learning.examples import (
    Split,
    to_examples,
    k_fold_splits,
    with_holdout,
    with_shuffled_folds,
)
from openbell.learning.importance import permutation_importance
from openbell.learning.journal import Journal
from openbell.learning.metrics import build_error_metrics
from openbell.learning.trees import TreeModel, in_parts, vector_table, with_predictions
from openbell.operators.encoding import fill_with_medians
from openbell.operators.quantiles import trim_tails
from openbell.plans.cleaning import TARGET
from openbell.plans.market import MARKET_FEATURES
from openbell.plans.models import N_FOLDS, SEED, DEFAULT_BOOSTING
from openbell.plans.prospectuses import UNIQUENESS
from openbell.plans.reports import MAIN_TONE_COLUMNS, RETURN_COLUMN
from openbell.session import run_concurrently
from openbell.sources.literals import fill_missing_labels, literal_table
from openbell.sources.scratch import stage

# Deal and market features used as the baseline for measuring text feature lift.
BASELINE_FEATURES = [
    "ipo_year",
    "ipo_quarter",
    "ipo_dayofweek",
    "offer_price",
    "is_spac",
    *MARKET_FEATURES,
    "hot_market_dummy",
    "sector_encoded",
]
TEXT_FEATURES = [
    *MAIN_TONE_COLUMNS,
    "lm_constraining_ratio",
    "gunning_fog",
    UNIQUENESS,
    "word_count",
]
FEATURE_SETS = {
    "baseline": BASELINE_FEATURES,
    "full": BASELINE_FEATURES + TEXT_FEATURES,
}
SAMPLE_SOURCE_COLUMNS = ["listing_id", RETURN_COLUMN, TARGET, *FEATURE_SETS["full"]]

MIN_ROWS = 10
HOLDOUT_ONE_IN = 5
SHUFFLES = 20

_LIFT_SCHEMA = {
    "feature_set": "string",
    "n_features": "int",
    "n_rows": "bigint",
} | dict.fromkeys(["r2_mean", "r2_std", "mae_mean", "mae_std"], "double")


def build_model_sample(features: DataFrame) -> DataFrame:
    """Select listings with text, keep the middle 90% of their returns, impute nulls and assign folds and a holdout.

    The tails are trimmed because a single outlier would dominate a fold's R2. The sample is materialised, since
    every fit and count would otherwise recompute the fold assignment.
    """
    with_text = stage(
        features.select(*SAMPLE_SOURCE_COLUMNS).dropna(subset=TEXT_FEATURES)
    )
    feature_cols = [F.col(name).cast("double") for name in FEATURE_SETS["full"]]
    trimmed = trim_tails(with_text, RETURN_COLUMN, 0.05, 0.95).select(
        "listing_id", F.col(TARGET).alias("target"), *feature_cols
    )
    imputed = fill_with_medians(trimmed, BASELINE_FEATURES).fillna(
        0.0, BASELINE_FEATURES
    )
    with_splits = with_holdout(
        with_shuffled_folds(imputed, "listing_id", N_FOLDS, SEED),
        "listing_id",
        HOLDOUT_ONE_IN,
        SEED,
    )
    return stage(
        with_splits.select(
            "listing_id", "fold", "holdout", "target", *FEATURE_SETS["full"]
        )
    )


def _evaluate_fold(model: TreeModel, vectors: DataFrame, split: Split) -> dict:
    scored = model.transform(in_parts(vectors, split.validation))
    return (
        scored.selectExpr("target as actual", "prediction as predicted")
        .agg(*build_error_metrics())
        .first()
        .asDict()
    )


def cross_validate(
    sample: DataFrame, settings: Boosting = DEFAULT_BOOSTING
) -> tuple[DataFrame, dict[str, TreeModel | None]]:
    """Cross-validate each feature set on the same folds; return the scores and the models refitted on all rows."""
    n_rows = sample.count()

    def evaluate_feature_set(
        name: str, features: list[str]
    ) -> tuple[dict, TreeModel | None]:
        scores = {"feature_set": name, "n_features": len(features), "n_rows": n_rows}
        if n_rows < MIN_ROWS:
            return scores, None
        with vector_table(
            to_examples(sample, "listing_id", features, "target", F.col("fold"))
        ) as vectors:
            splits = k_fold_splits(N_FOLDS)
            final_model, *fold_models = Journal(vectors).models(
                settings, [None, *splits]
            )
            fold_tasks = [
                partial(_evaluate_fold, model, vectors, split)
                for model, split in zip(fold_models, splits)
            ]
            fold_metrics = run_concurrently(sample.sparkSession, *fold_tasks)
        for metric in ("r2", "mae"):
            if values := [
                metrics[metric]
                for metrics in fold_metrics
                if metrics[metric] is not None
            ]:
                scores |= {
                    f"{metric}_mean": fmean(values),
                    f"{metric}_std": pstdev(values),
                }
        return scores, final_model

    tasks = [
        partial(evaluate_feature_set, name, features)
        for name, features in FEATURE_SETS.items()
    ]
    scores, models = zip(*run_concurrently(sample.sparkSession, *tasks))
    return literal_table(sample.sparkSession, scores, _LIFT_SCHEMA), dict(
        zip(FEATURE_SETS, models)
    )


def _add_zero_predictions(rows: DataFrame, features: Column, name: str) -> DataFrame:
    return rows.withColumn(name, F.lit(0.0))


def feature_importance(
    sample: DataFrame, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit the full model on the training rows and rank features by permutation importance on the holdout."""
    features = FEATURE_SETS["full"]
    examples = to_examples(sample, "listing_id", features, "target", F.col("holdout"))
    holdout = examples.where("part = 1")
    with vector_table(examples.where("part = 0")) as vectors:
        predict = (
            _add_zero_predictions
            if vectors.isEmpty()
            else partial(with_predictions, Journal(vectors).model(settings))
        )

    importances = permutation_importance(holdout, features, predict, SHUFFLES, SEED)
    rank = F.row_number().over(Window.orderBy(F.desc("importance_mean"), "feature"))
    return fill_missing_labels(importances, "feature", features).select(
        "feature",
        F.lit(holdout.count()).cast("bigint").alias("n_holdout"),
        "base_r2",
        "importance_mean",
        "importance_std",
        rank.alias("importance_rank"),
    )
