"""Tests for saving, loading, fitting and applying model pipelines."""

import pytest
from pyspark.ml import Pipeline
from openbell.learning import stages
from openbell.plans import models

MODEL_NAMES = [
    "baseline_median",
    "ols_financial",
    "ols_full",
    "ridge",
    "random_forest",
    "boosted_trees",
]


def test_unfitted_pipeline_can_be_saved_and_loaded(spark, tmp_path):
    search = stages.RidgeSearch(inputCols=["x"], alphas=[1e-9, 100.0], numFolds=2)
    Pipeline(stages=[stages.FeatureArray(inputCols=["x"]), search]).save(
        str(tmp_path / "ridge")
    )
    df = spark.range(9).selectExpr(
        "nullif(id, 0) as x", "int(id div 3) as part", "1D + 2 * id as target"
    )
    model = Pipeline.load(str(tmp_path / "ridge")).fit(df)
    assert [trial["chosen"] for trial in model.stages[-1].trials] == [True, False]
    assert all(
        row.predicted == pytest.approx(row.target)
        for row in model.transform(df).collect()
    )
