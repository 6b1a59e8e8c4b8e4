"""Train multiple models on the same train/test split with a shared scaler."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.text import is_finite
from scorelake.ml.estimators import ArrayRegressor, FittedEstimator, PastingEstimator
from scorelake.ml.least_squares import fit_lasso, fit_linear, fit_ridge
from scorelake.ml.metrics import compute_regression_metrics
from scorelake.ml.mlp import fit_mlp
from scorelake.ml.models import Bundle, Model
from scorelake.ml.moments import compute_moments
from scorelake.ml.sgd import fit_sgd
from scorelake.ml.svr import fit_svr
from scorelake.ml.training_set import TrainingSet
from scorelake.runtime import run_concurrently, create_small_df
from scorelake.schema import FEATURES, LABEL

log = logging.getLogger(__name__)

FitFunction = Callable[[TrainingSet], Model]
Regressor = FitFunction | Estimator | ArrayRegressor

# The models trained in a full run, keyed by display name in report order, and the name of their dataset.
STANDARD_MODELS: Mapping[str, FitFunction] = {
    "Linear Regression": lambda training: fit_linear(training.moments),
    "Ridge Regression": lambda training: fit_ridge(training.moments),
    "Lasso Regression": lambda training: fit_lasso(training.moments),
    "SGDRegressor": fit_sgd,
    "Support Vector Regression": fit_svr,
    "Multi-Layer Perceptron": fit_mlp,
}
DATASET = "Feature-Reduced X/Y Split Dataset"

_OUTCOME_SCHEMA = (
    "run_id string, model string, slug string, position int, dataset string, status string, error string, "
    "served boolean, train_rows bigint, test_rows bigint, mae double, mse double, rmse double, r2 double"
)


def model_slug(name: str) -> str:
    """Convert a model's display name to the slug it is stored under."""
    return name.lower().replace(" ", "_")


NAME_BY_SLUG = {model_slug(name): name for name in STANDARD_MODELS}


class TrainedSuite(NamedTuple):
    """The result of training. ``names`` and ``errors`` are keyed by slug, and ``names`` lists every model in order."""

    names: dict[str, str]
    bundle: Bundle
    errors: dict[str, Exception]
    train_rows: int

    def failure(self, slug: str) -> str | None:
        """Return the reason a model is missing from the bundle, or None if it trained successfully."""
        if slug in self.errors:
            return f"{type(self.errors[slug]).__name__}: {self.errors[slug]}"
        return None if self.train_rows else "There are no training rows"

    def complete_bundle(self) -> Bundle:
        """Return the bundle, or raise the first training error if any model failed."""
        for error in self.errors.values():
            raise error
        return self.bundle


def train_suite(
    features_df: DataFrame,
    models: Mapping[str, Regressor] = STANDARD_MODELS,
    features: Sequence[str] = FEATURES,
) -> TrainedSuite:
    """Fit a scaler, then all ``models`` concurrently, on the training split of ``features_df``.

    Each model is a function of the training set, a ``pyspark.ml`` estimator, or an object with ``fit`` and ``predict``
    methods for NumPy arrays. Models that fail to fit or serialise, or that predict non-finite values, are excluded
    from the bundle and recorded in ``errors`` by slug. The bundle is empty if there are no training rows.
    """
    names = {model_slug(name): name for name in models}
    if len(names) < len(models):
        raise ValueError(
            f"Some of these models would be stored under the same name: {', '.join(models)}"
        )
    train_df = features_df.filter("NOT is_test")
    moments = compute_moments(train_df, features)
    if moments is None:
        return TrainedSuite(names, Bundle.empty(features), {}, 0)
    with TrainingSet(train_df, moments) as training:
        fit_tasks = (
            partial(_try_fit, name, regressor, training)
            for name, regressor in models.items()
        )
        results = dict(
            zip(names, run_concurrently(features_df.sparkSession, *fit_tasks))
        )
    errors = {
        slug: result
        for slug, result in results.items()
        if isinstance(result, Exception)
    }
    fitted_models = {
        slug: result for slug, result in results.items() if slug not in errors
    }
    return TrainedSuite(
        names, Bundle(training.scaler, fitted_models), errors, moments.count
    )


def _try_fit(
    name: str, regressor: Regressor, training: TrainingSet
) -> Model | Exception:
    try:
        if isinstance(regressor, Estimator | ArrayRegressor):
            return _fit_estimator(
                (
                    regressor
                    if isinstance(regressor, Estimator)
                    else PastingEstimator(regressor)
                ),
                training,
            )
        return _fit_weights(regressor, training)
    except Exception as error:
        log.warning("Leaving out %s, whose fit failed: %r", name, error)
        return error


def _fit_weights(fit_fn: FitFunction, training: TrainingSet) -> Model:
    model = fit_fn(training)
    n_features = len(training.scaler.features)
    expected_count = (
        n_features if model.layers is None else (n_features + 2) * model.layers[1]
    )
    if (
        len(model.weights) != expected_count
        or not np.isfinite([*model.weights, model.intercept]).all()
    ):
        raise ValueError(
            f"The fit did not give {expected_count} finite weights and a finite intercept"
        )
    return model


def _fit_estimator(estimator: Estimator, training: TrainingSet) -> FittedEstimator:
    scaled_df = training.scaled_rows()
    features = training.scaler.features
    model = FittedEstimator.fit(estimator, scaled_df, features, LABEL)
    scored_df = model.add_prediction(
        scaled_df.select(*features), F.array(*features), "predicted"
    )
    if scored_df.filter(is_finite("predicted")).count() != training.moments.count:
        raise ValueError(
            "The model does not give every training row one finite prediction"
        )
    return model


def describe_run(
    suite: TrainedSuite, served_bundle: Bundle, holdout_df: DataFrame
) -> DataFrame:
    """Return one row per model with its training status, whether it is served, and its holdout metrics."""
    metrics_df = compute_regression_metrics(
        served_bundle.predict(holdout_df, keep=[LABEL]), "model"
    )
    metrics_by_slug = {
        row.model: row.asDict()
        for row in metrics_df.withColumnRenamed("n_rows", "test_rows").collect()
    }
    rows = (
        {
            **metrics_by_slug.get(slug, {"test_rows": 0}),
            "run_id": served_bundle.run_id,
            "model": name,
            "slug": slug,
            "position": position,
            "dataset": DATASET,
            "status": "trained" if slug in suite.bundle.models else "failed",
            "error": suite.failure(slug),
            "served": slug in served_bundle.models,
            "train_rows": suite.train_rows,
        }
        for position, (slug, name) in enumerate(suite.names.items(), 1)
    )
    return create_small_df(holdout_df.sparkSession, rows, _OUTCOME_SCHEMA)
