"""Tests that the cross-validation folds and final refit of a feature set share their input scans."""

from dataclasses import replace

from pyspark.sql import functions as F
from openbell.plans import models, text_lift
from tests.support import final_plan


def test_fold_assignment_is_materialized_once(spark):
    column_exprs = {
        name: F.sin(i * F.col("listing_id"))
        for i, name in enumerate(text_lift.SAMPLE_SOURCE_COLUMNS[1:], 1)
    }
    sample_df = text_lift.build_model_sample(
        spark.range(100).toDF("listing_id").withColumns(column_exprs)
    )
    assert "Window" not in final_plan(sample_df)
    assert dict(sample_df.groupBy("fold").count().collect()) == dict.fromkeys(
        range(1, 6), 18
    )
