"""Tests for the return models, checked against NumPy and on the held-out test period."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from openbell.jobs import analyse
from openbell.plans import models, text_lift
from openbell.plans.cleaning import TARGET
from tests import brute_force
from tests.support import assert_same_rows, index_by_key

TRIALS = 2
SHORT_BOOSTING = replace(models.DEFAULT_BOOSTING, n_trees=20, learning_rate=0.3)


@pytest.fixture(scope="module")
def experiment(features):
    return models.Experiment(features)


@pytest.fixture(scope="module")
def periods(experiment):
    """Return the train and test splits in time order, with features standardised using training statistics."""
    pdf = (
        experiment.rows.toPandas()
        .sort_values(["ipo_date", "listing_id"])
        .set_index("listing_id")
    )
    train_features = pdf[pdf.split == "train"][experiment.features]
    pdf[experiment.features] = (
        pdf[experiment.features] - train_features.mean()
    ) / train_features.std(ddof=0)
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def predictions(fitted, test_pdf):
    predictions_by_id = index_by_key(fitted.predictions, "listing_id", "predicted")
    return np.array([predictions_by_id[listing_id] for listing_id in test_pdf.index])


def test_features_do_not_leak_target(experiment):
    assert (len(experiment.financial_features), len(experiment.text_features)) == (
        20,
        18,
    )
    assert "gunning_fog" in experiment.text_features
    assert not {
        "underpricing",
        TARGET,
        "first_day_close",
        "first_day_return_pct",
    } & set(experiment.features)


def test_ols_coefficients_and_standard_errors_match_numpy(features):
    feature_cols = ["vix_at_pricing", "is_spac", "ipo_year"]
    collinear_cols = {"constant": F.lit(1), "twice_the_year": 2 * F.col("ipo_year")}
    experiment = models.Experiment(
        features.select("listing_id", "ipo_date", TARGET, *feature_cols).withColumns(
            collinear_cols
        )
    )
    coefficients_df = models.coefficient_table(
        experiment, models.fit_least_squares(experiment)
    ).where("model = 'ols_full'")
    actual = index_by_key(
        coefficients_df, "feature", "weight", "standard_error", "p_value"
    )

    train_pdf = experiment.rows.where("split = 'train'").toPandas()
    x = np.c_[train_pdf[feature_cols], np.ones(len(train_pdf))]
    weights, (squared_error,), *_ = np.linalg.lstsq(x, train_pdf.target)
    std_errors = np.sqrt(
        squared_error / (len(x) - 4) * np.linalg.inv(x.T @ x).diagonal()
    )
    for name, weight, std_error in zip(feature_cols[:2], weights, std_errors):
        assert actual[name] == pytest.approx(
            (
                weight,
                std_error,
                2 * brute_force.t_upper_tail(abs(weight / std_error), len(x) - 4),
            )
        )
    assert {actual[name][1:] for name in ("ipo_year", *collinear_cols)} == {
        (None, None)
    }


@pytest.mark.parametrize("n_train", [0, 3])
def test_too_few_training_rows_give_empty_results(features, n_train):
    is_train = F.col("ipo_date") < models.TEST_START_DATE
    subset_df = (
        features.where(is_train)
        .orderBy("listing_id")
        .limit(n_train)
        .union(features.where(~is_train))
    )
    comparison = analyse.compare_models(models.Experiment(subset_df), TRIALS)
    scored_models = {
        name
        for name, mae in index_by_key(comparison.scores, "model", "mae").items()
        if mae is not None
    }
    assert scored_models == (
        {"baseline_median", "ols_financial", "ols_full"} if n_train else set()
    )
    assert (
        comparison.attributions.count()
        == comparison.fitted["ridge"].search.count()
        == 0
    )


def test_learning_curve_starts_at_mean_baseline_and_stops_early(experiment, periods):
    y = periods[0].target.values
    y_train, y_val = np.split(y, [len(y) - len(y) // 6])
    curve = models.learning_curve(experiment, SHORT_BOOSTING, patience=3).toPandas()
    assert curve.iloc[0, 1:3].tolist() == pytest.approx(
        [y_train.std(), ((y_val - y_train.mean()) ** 2).mean() ** 0.5]
    )
    assert curve.train_rmse.is_monotonic_decreasing
    assert curve.round_no[curve.is_best].tolist() == [curve.validation_rmse.idxmin()]
    assert (
        curve.round_no.max()
        == curve.validation_rmse.idxmin() + 3
        < SHORT_BOOSTING.n_trees
    )


@pytest.fixture(scope="module")
def sample(features):
    return text_lift.build_model_sample(features)


def test_model_sample_is_trimmed_imputed_and_independent_of_partitioning(
    features, sample
):
    feature_cols = text_lift.FEATURE_SETS["full"]
    pdf = (
        features.toPandas()
        .set_index("listing_id")
        .dropna(subset=text_lift.TEXT_FEATURES)
        .sort_index()
    )
    trimmed_pdf = pdf[
        pdf.underpricing.between(*pdf.underpricing.quantile([0.05, 0.95]))
    ][feature_cols]
    actual_pdf = sample.toPandas().set_index("listing_id").sort_index()
    assert actual_pdf[feature_cols].values == pytest.approx(
        trimmed_pdf.fillna(trimmed_pdf.median()).values
    )
    assert_same_rows(text_lift.build_model_sample(features.repartition(3)), sample)


def test_text_lift(sample):
    scores_df, refitted_models = text_lift.cross_validate(sample, SHORT_BOOSTING)
    assert index_by_key(scores_df, "feature_set", "n_features", "n_rows") == {
        "baseline": (10, sample.count()),
        "full": (18, sample.count()),
    }
    assert all(
        0 < r2 < 1 for r2 in index_by_key(scores_df, "feature_set", "r2_mean").values()
    )
    assert [len(model.trees) for model in refitted_models.values()] == [20, 20]
    assert text_lift.cross_validate(sample.limit(9))[0].dropna(thresh=4).count() == 0


def test_text_only_signal_produces_lift(sample):
    scores_df, _ = text_lift.cross_validate(
        sample.withColumn("target", F.col("lm_constraining_ratio")), SHORT_BOOSTING
    )
    r2 = index_by_key(scores_df, "feature_set", "r2_mean")
    assert r2["baseline"] < 0.1 and r2["full"] > 0.8
