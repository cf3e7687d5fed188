"""Persistence for fitted pipelines and the statistics used to compute their features."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from openbell.plans.scoring import STATISTICS_SCHEMA
from openbell.session import run_concurrently
from openbell.sources import files
from openbell.sources.store import SnapshotTable


@dataclass(frozen=True)
class SavedModels:
    """A study's ``export_fitted_statistics`` output, test set and pipelines by name (None where fitting failed)."""

    statistics: DataFrame
    test_rows: DataFrame
    pipelines: Mapping[str, PipelineModel | None]


class ModelStore:
    """Stores one ``SavedModels``. Saves are atomic, so an interrupted save leaves the previous version intact."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = SnapshotTable(spark, path, STATISTICS_SCHEMA)

    def save(self, models: SavedModels) -> None:
        """Overwrite the stored models."""

        def write_artifacts(folder: str) -> None:
            files.write_text(
                self._spark, f"{folder}/names.txt", "\n".join(models.pipelines)
            )
            models_by_path = {
                f"{folder}/pipelines/{name}": model
                for name, model in models.pipelines.items()
                if model
            }
            save_tasks = [
                partial(model.save, path) for path, model in models_by_path.items()
            ]
            run_concurrently(
                self._spark,
                partial(models.test_rows.write.parquet, f"{folder}/test_rows"),
                *save_tasks,
            )

        self._table.replace(models.statistics, attach=write_artifacts)

    def load(self) -> SavedModels:
        """Load the most recently saved models, regardless of which session saved them."""
        statistics, folder = self._table.read_with_attachments()

        def load_pipeline(name: str) -> PipelineModel | None:
            path = f"{folder}/pipelines/{name}"
            return PipelineModel.load(path) if files.exists(self._spark, path) else None

        names = files.read_text(self._spark, f"{folder}/names.txt").splitlines()
        pipelines = run_concurrently(
            self._spark, *[partial(load_pipeline, name) for name in names]
        )
        return SavedModels(
            statistics,
            self._spark.read.parquet(f"{folder}/test_rows"),
            dict(zip(names, pipelines)),
        )
