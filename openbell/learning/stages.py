"""Regression stages for a ``pyspark.ml.Pipeline``. All can be saved and loaded, before and after fitting.

``FeatureArray`` must come first. The estimators train on examples whose ``part`` column is their time-based
fold: they tune hyperparameters by expanding-window cross-validation and then refit on all rows. The fitted
stages add a ``predicted`` column.
"""

import itertools
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from statistics import fmean
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasParallelism, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.learning.boosting import Boosting, mean_validation_maes
from openbell.learning.examples import Split, expanding_window_splits
from openbell.learning.forest import Forest
from openbell.learning.journal import Journal
from openbell.learning.linear import CrossProducts, LinearModel, cross_products
from openbell.learning.search import Range, Settings, frugal_search
from openbell.learning.trees import (
    FITS_AT_ONCE,
    TreeModel,
    fit_together,
    vector_table,
    with_predictions,
)
from openbell.operators.quantiles import column_quantiles


class TooFewRowsError(ValueError):
    """Raised when there are too few examples to fit or validate a model."""


def _make_param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _BaseStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **kwargs: Any):
        super().__init__()
        self._set(**kwargs)


class _CrossValidationMixin(_BaseStage):
    numFolds = _make_param(
        "numFolds", "the number of expanding validation folds", TypeConverters.toInt
    )

    def _folds(self) -> list[Split]:
        return expanding_window_splits(self.getOrDefault("numFolds"))


class _SearchTrialsMixin(_BaseStage):
    trialsJson = _make_param(
        "trialsJson",
        "the settings that were tried, with their scores",
        TypeConverters.toString,
    )

    @property
    def trials(self) -> list[dict]:
        """The search trials in order, each with its hyperparameters, score and ``chosen`` flag."""
        return json.loads(self.getOrDefault("trialsJson"))


def _serialise_trials(trials: Sequence[Mapping], best_index: int | None = None) -> str:
    return json.dumps(
        [{**trial, "chosen": i == best_index} for i, trial in enumerate(trials)]
    )


class FeatureArray(_BaseStage, Transformer, HasInputCols):
    """Assembles ``inputCols`` into the array column ``features``, replacing nulls with 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        elements_sql = ", ".join(
            f"coalesce(double(`{name}`), 0)" for name in self.getInputCols()
        )
        return df.withColumn(
            "features", F.expr(f"cast(array({elements_sql}) as array<double>)")
        )


class LinearPredictor(_SearchTrialsMixin, Model):
    """A fitted linear model with weights in feature order. With no weights, it predicts a constant."""

    modelJson = _make_param(
        "modelJson",
        "the intercept, the weights by name, and the rank",
        TypeConverters.toString,
    )

    @classmethod
    def of(
        cls,
        model: LinearModel,
        trials: Sequence[Mapping] = (),
        best_index: int | None = None,
    ) -> "LinearPredictor":
        """Wrap a fitted model in a pipeline stage."""
        return cls(
            modelJson=json.dumps(asdict(model)),
            trialsJson=_serialise_trials(trials, best_index),
        )

    @property
    def model(self) -> LinearModel:
        """The fitted intercept and weights."""
        return LinearModel(**json.loads(self.getOrDefault("modelJson")))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("predicted", self.model.prediction("features"))


class MedianRegressor(_BaseStage, Estimator):
    """Predicts the exact median of the targets."""

    def _fit(self, train_df: DataFrame) -> LinearPredictor:
        (median,) = column_quantiles(train_df, {"target": [0.5]})["target"]
        if median is None:
            raise TooFewRowsError("There are no examples.")
        return LinearPredictor.of(LinearModel(median, {}, rank=1))


class LeastSquares(_BaseStage, Estimator, HasInputCols):
    """Ordinary least squares regression. ``inputCols`` gives the feature names."""

    def _fit(self, train_df: DataFrame) -> LinearPredictor:
        products = cross_products(train_df, self.getInputCols())
        if not products.by_part:
            raise TooFewRowsError("There are no examples.")
        return LinearPredictor.of(products.fit(products.by_part))


class RidgeSearch(_CrossValidationMixin, Estimator, HasInputCols):
    """Ridge regression with alpha selected by mean validation R2. ``inputCols`` gives the feature names."""

    alphas = _make_param("alphas", "the penalties to try", TypeConverters.toListFloat)

    def _fit(self, train_df: DataFrame) -> LinearPredictor:
        products = cross_products(train_df, self.getInputCols())
        alphas = self.getOrDefault("alphas")
        scores = [self._mean_r2(products, alpha) for alpha in alphas]
        trials = [
            {"alpha_no": i, "alpha": alpha, "mean_r2": scores[i]}
            for i, alpha in enumerate(alphas)
        ]
        best_index = scores.index(max(scores))
        return LinearPredictor.of(
            products.fit(products.by_part, alpha=alphas[best_index]), trials, best_index
        )

    def _mean_r2(self, products: CrossProducts, alpha: float) -> float:
        folds = [fold for fold in self._folds() if products.count(fold.training)]
        scores = [
            products.r_squared(
                products.fit(fold.training, alpha=alpha), fold.validation
            )
            for fold in folds
        ]
        if all(score is None for score in scores):
            raise TooFewRowsError("No fold has targets that vary.")
        return fmean(score for score in scores if score is not None)


class TreePredictor(_SearchTrialsMixin, Model):
    """A fitted random forest or boosted ensemble, exposed as ``model``."""

    def __init__(self, model: TreeModel | None = None, **kwargs: Any):
        super().__init__(**kwargs)
        self.model = model

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_predictions(self.model, df, "features")

    def write(self) -> MLWriter:
        return _TreeWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreeReader(cls)


class _TreeWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        PipelineModel([self.instance.model]).save(f"{path}/trees")


class _TreeReader(DefaultParamsReader):
    def load(self, path: str) -> TreePredictor:
        stage = super().load(path)
        (stage.model,) = PipelineModel.load(f"{path}/trees").stages
        return stage


class _TreeSearch(_CrossValidationMixin, Estimator, HasParallelism, HasSeed):
    """Base class for tree hyperparameter searches. Refits the trial with the lowest mean validation MAE.

    Ties go to the earliest trial. Completed fits are reused from the journal.
    """

    def __init__(self, **kwargs: Any):
        super().__init__(**kwargs)
        self._setDefault(parallelism=FITS_AT_ONCE)

    def _search(
        self, vectors_df: DataFrame, journal: Journal
    ) -> list[tuple[Forest | Boosting, float]]:
        raise NotImplementedError

    def _fit(self, train_df: DataFrame) -> TreePredictor:
        with vector_table(train_df) as vectors_df:
            if vectors_df.select("part").distinct().count() <= len(self._folds()):
                raise TooFewRowsError("A fold has no examples.")
            journal = Journal(vectors_df)
            configs, maes = zip(*self._search(vectors_df, journal))
            best_index = maes.index(min(maes))
            trials = [
                {"trial_no": i + 1, **asdict(config), "cv_mae": maes[i]}
                for i, config in enumerate(configs)
            ]
            return TreePredictor(
                journal.model(configs[best_index]),
                trialsJson=_serialise_trials(trials, best_index),
            )


class ForestSearch(_TreeSearch):
    """A random forest tuned by grid search over tree count and depth. Each fold trains only the largest forest."""

    sizes = _make_param(
        "sizes", "the numbers of trees to try", TypeConverters.toListInt
    )
    depths = _make_param("depths", "the depths to try", TypeConverters.toListInt)
    minLeafRows = _make_param(
        "minLeafRows", "the fewest rows in a leaf", TypeConverters.toInt
    )

    def _search(
        self, vectors_df: DataFrame, journal: Journal
    ) -> list[tuple[Forest, float]]:
        sizes, depths, min_leaf_rows = map(
            self.getOrDefault, ["sizes", "depths", "minLeafRows"]
        )
        largest = Forest(max(sizes), max(depths), min_leaf_rows, self.getSeed())
        fit_tasks = [
            partial(journal.score, Forest.validation_maes, largest, fold, sizes, depths)
            for fold in self._folds()
        ]
        grid = [
            replace(largest, n_trees=size, max_depth=depth)
            for size, depth in itertools.product(sizes, depths)
        ]
        return list(
            zip(
                grid,
                np.mean(
                    fit_together(vectors_df, fit_tasks, self.getParallelism()), axis=0
                ).tolist(),
            )
        )


class BoostingSearch(_TreeSearch):
    """Boosted trees tuned by ``frugal_search``. Every fold uses early stopping; the final refit trains all trees."""

    numTrials = _make_param(
        "numTrials", "the number of settings to try", TypeConverters.toInt
    )

    RANGES = {
        "n_trees": Range(200, 1000),
        "learning_rate": Range(0.3, 0.01, logarithmic=True),
        "max_depth": Range(3, 8),
        "min_leaf_rows": Range(10, 50),
        "row_share": Range(0.6, 1.0),
        "feature_share": Range(0.5, 1.0),
    }

    def _search(
        self, vectors_df: DataFrame, journal: Journal
    ) -> list[tuple[Boosting, float]]:
        def build_config(params: Settings) -> Boosting:
            return Boosting(**params, seed=self.getSeed())

        def evaluate_trials(trials: Sequence[Settings]) -> list[float]:
            return journal.score(
                mean_validation_maes, list(map(build_config, trials)), self._folds()
            )

        n_trials = self.getOrDefault("numTrials")
        results = frugal_search(
            self.RANGES,
            lambda trial: build_config(trial).cost(),
            evaluate_trials,
            n_trials,
            self.getSeed(),
        )
        return [(build_config(params), mae) for params, mae in results]
