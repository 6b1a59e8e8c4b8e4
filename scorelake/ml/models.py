"""Fitted scalers and models for scoring DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from scorelake.functions.expressions import alias_columns, array, literal, string_array
from scorelake.ml.estimators import FittedEstimator


@dataclass(frozen=True, eq=False)
class Scaler:
    """Standardises each feature as ``(x - mean) / scale``."""

    features: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray

    def expressions(self) -> dict[str, str]:
        """Return the SQL scaling expression for each feature."""
        params = zip(self.features, map(literal, self.mean), map(literal, self.scale))
        return {name: f"(({name} - {mean}) / {scale})" for name, mean, scale in params}

    def apply(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the feature columns replaced by their scaled values."""
        return df.selectExpr(
            *alias_columns({name: name for name in df.columns} | self.expressions())
        )

    def transform(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) / self.scale


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model of the scaled features, with an intercept."""

    weights: np.ndarray
    intercept: float

    kind = "linear"
    layers = None

    def predict(self, scaled_features: np.ndarray) -> np.ndarray:
        return scaled_features @ self.weights + self.intercept

    def expression(self, scaled_exprs: Iterable[str]) -> str:
        terms = (
            f"{literal(weight)} * {expr}"
            for weight, expr in zip(self.weights, scaled_exprs, strict=True)
        )
        return " + ".join((literal(self.intercept), *terms))


@dataclass(frozen=True, eq=False)
class Network:
    """A neural network with one hidden ReLU layer and a linear output.

    ``weights`` holds the input weights in feature-major order, then the hidden biases, then the output weights.
    """

    layers: tuple[int, int, int]
    weights: np.ndarray
    intercept: float

    kind = "mlp"

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input weights, hidden biases and output weights."""
        n_inputs, n_hidden, _ = self.layers
        end = n_inputs * n_hidden
        return (
            self.weights[:end].reshape(n_inputs, n_hidden),
            self.weights[end : end + n_hidden],
            self.weights[end + n_hidden :],
        )

    def predict(self, scaled_features: np.ndarray) -> np.ndarray:
        input_weights, biases, output_weights = self.parts()
        return (
            np.maximum(scaled_features @ input_weights + biases, 0) @ output_weights
            + self.intercept
        )


Model = LinearModel | Network | FittedEstimator


def as_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a matrix with one row per record, mapping nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


@dataclass(frozen=True, eq=False)
class Bundle:
    """The models from one training run, keyed by slug, and their shared scaler."""

    scaler: Scaler
    models: Mapping[str, Model]
    run_id: str = ""

    @classmethod
    def empty(cls, features: Sequence[str]) -> "Bundle":
        """Create a bundle with no models. Its predictions are an empty DataFrame."""
        return cls(
            Scaler(tuple(features), np.zeros(len(features)), np.ones(len(features))), {}
        )

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score unscaled input, returning the ``keep`` columns and ``predicted`` for each input row and ``model``."""
        return self.by_model(self.with_predictions(df, keep))

    def with_predictions(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score unscaled input, returning the ``keep`` columns and a ``predictions`` array with one value per model."""
        numpy_models = [
            model
            for model in self.models.values()
            if not isinstance(model, FittedEstimator)
        ]
        if len(numpy_models) == len(self.models):
            scored_df = df.select(
                *keep, self._predictions(numpy_models).alias("predictions")
            )
            return scored_df if self.models else scored_df.limit(0)
        scaled = F.expr(array(self.scaler.expressions().values()))
        scored_df = df.select(
            *keep,
            scaled.alias("_scaled"),
            self._predictions(numpy_models).alias("_arrays"),
        )
        exprs = []
        for index, model in enumerate(self.models.values()):
            if isinstance(model, FittedEstimator):
                scored_df = model.add_prediction(
                    scored_df, F.col("_scaled"), f"_own{index}"
                )
            exprs.append(
                f"_arrays[{numpy_models.index(model)}]"
                if model in numpy_models
                else f"_own{index}"
            )
        return scored_df.select(*keep, F.expr(array(exprs)).alias("predictions"))

    def _predictions(self, models: Sequence[LinearModel | Network]) -> Column:
        """Build the predictions array in plain SQL if all models are linear, otherwise with an Arrow UDF.

        A network would need thousands of SQL terms, so the UDF uses matrix multiplication instead.
        """
        scaler = self.scaler
        if all(model.kind == "linear" for model in models):
            scaled_exprs = scaler.expressions().values()
            return F.expr(
                f"CAST({array(model.expression(scaled_exprs) for model in models)} AS array<double>)"
            )

        def predict(batch: pa.Array) -> pa.Array:
            scaled = scaler.transform(
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(scaler.features))
            )
            predictions = np.column_stack([model.predict(scaled) for model in models])
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(models), predictions.ravel()
            )

        return F.arrow_udf(predict, ArrayType(DoubleType()))(
            F.expr(array(scaler.features))
        )

    def by_model(self, df: DataFrame) -> DataFrame:
        """Explode the ``predictions`` array into one row per ``model`` with its ``predicted`` value."""
        slugs = string_array(self.models)
        exploded_df = df.selectExpr(
            "* EXCEPT (predictions)",
            "posexplode_outer(predictions) AS (place, predicted)",
        )
        return exploded_df.selectExpr(
            "* EXCEPT (place, predicted)", f"{slugs}[place] AS model", "predicted"
        )
