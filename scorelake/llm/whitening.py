"""PCA whitening of embeddings: center them, project onto the principal components, and scale to unit variance.

Each task reduces its centered rows to a triangular factor by QR decomposition, and the factors are merged in a tree
reduction (TSQR, Demmel et al. 2012). Rows are read once and never shuffled, and the solver only receives one d x d
matrix for d-dimensional vectors. The covariance matrix is never formed, which keeps low-variance components accurate
even when other variances or the mean are large.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.arrays import lengths_to_offsets
from scorelake.llm.bidiagonal import EPSILON, Bidiagonal
from scorelake.llm.frames import restore_input_columns, stash_input_columns
from scorelake.ml.pooling import pool_summaries
from scorelake.runtime import create_small_df

_MODEL_SCHEMA = "count long, mean array<double>, directions array<array<double>>, variances array<double>, total double"


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """The ``mean`` of ``count`` vectors and their principal ``directions`` (one per row), by descending ``variances``."""

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def infer_vector_length(df: DataFrame, column: str = "embedding") -> int:
    """Return the most common length of the non-empty, finite vectors (the smallest on ties), or 0 if there are none."""
    vector = F.col(column).cast("array<double>")
    valid_df = df.filter(
        (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < float("inf"))
    )
    return valid_df.agg(F.mode(F.size(vector), deterministic=True)).first()[0] or 0


def fit_whitening(
    df: DataFrame,
    num_components: int | None = None,
    column: str = "embedding",
    length: int | None = None,
) -> WhiteningModel:
    """Fit the top ``num_components`` principal components (default: all) on valid vectors, using population variance.

    A vector is valid if it has exactly ``length`` elements, all finite; null and empty vectors are invalid. Passing
    ``length`` skips the ``infer_vector_length`` scan. Duplicate rows are all counted, and other columns are ignored.
    Each component's largest-magnitude element is positive, and components with tied variances form an arbitrary
    orthonormal basis of their subspace. Components with numerically zero variance cannot be whitened and are dropped,
    so empty input or a single vector yields no components.
    """
    length = infer_vector_length(df, column) if length is None else length
    count, mean, factor = _summarize_vectors(df, column, length)
    if not (scale := np.abs(factor).max(initial=0)):
        return WhiteningModel(count, mean, np.zeros((0, length)), np.zeros(0), 0.0)
    bidiagonal = Bidiagonal.of(
        np.pad(factor / scale, ((0, length - len(factor)), (0, 0)))
    )
    eigenvalues = bidiagonal.squared_singular_values()
    variances = eigenvalues * (scale**2 / count)
    tolerance = (8 * EPSILON) ** 2 * length * (variances.sum() + mean @ mean)
    component_idx = np.flatnonzero(variances > tolerance)[:num_components]
    directions = bidiagonal.right_vectors(eigenvalues[component_idx])
    directions *= np.sign(directions[component_idx, np.abs(directions).argmax(axis=1)])[
        :, None
    ]
    return WhiteningModel(
        count, mean, directions, variances[component_idx], float(variances.sum())
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with the transformed vectors, without a shuffle. Invalid vectors map to null.

    Duplicate rows get the same result, and nulls in other columns have no effect. An existing ``whitened`` column is
    replaced, and empty input produces an empty result.
    """
    mean = model.mean
    projection = model.directions.T / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
        offsets = pa.array(
            lengths_to_offsets(is_valid * projection.shape[1]), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, ((matrix - mean) @ projection).ravel(), mask=pa.array(~is_valid)
        )

    projected_df = stash_input_columns(
        df, whitened=project(F.col(column).cast("array<double>"))
    )
    return restore_input_columns(projected_df, df, whitened=F.col("whitened"))


def identity_error(whitened_df: DataFrame, num_components: int) -> float:
    """Return the max absolute difference between the ``whitened`` covariance and the identity, or 0 for empty input."""
    count, _, factor = _summarize_vectors(whitened_df, "whitened", num_components)
    return (
        float(np.abs(factor.T @ factor / count - np.eye(num_components)).max())
        if count
        else 0.0
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write the model as a single Parquet row to the new directory ``path``, so it can be applied to new vectors."""
    record = {
        name: np.asarray(values).tolist() for name, values in asdict(model).items()
    }
    create_small_df(
        spark, [record | {"total": model.total_variance}], _MODEL_SCHEMA
    ).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    count, mean, directions, variances, total_variance = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    )
    matrix = np.reshape(directions, (len(variances), len(mean)))
    return WhiteningModel(
        count, np.array(mean), matrix, np.array(variances), total_variance
    )


class _Reduced(NamedTuple):
    """Summary of ``count`` rows: their ``mean`` and a triangular ``factor`` with the centered rows' Gram matrix."""

    count: int
    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "_Reduced":
        # Subtract the first row before averaging to avoid losing precision to a large common offset.
        shifted = matrix - matrix[0]
        shifted_mean = shifted.mean(axis=0)
        return cls(
            len(matrix),
            matrix[0] + shifted_mean,
            np.linalg.qr(shifted - shifted_mean, mode="r"),
        )

    @classmethod
    def unpack(cls, packed: np.ndarray, length: int) -> "_Reduced":
        return cls(
            int(packed[0]),
            packed[1 : 1 + length],
            packed[1 + length :].reshape(-1, length),
        )

    def pack(self) -> np.ndarray:
        return np.concatenate([[self.count], self.mean, self.factor.ravel()])

    def merge(self, other: "_Reduced") -> "_Reduced":
        """Merge two summaries. An extra row along the difference of their means recenters both on the combined mean."""
        count = self.count + other.count
        delta = other.mean - self.mean
        stacked = np.vstack(
            [self.factor, other.factor, delta * sqrt(self.count * other.count / count)]
        )
        return _Reduced(
            count,
            self.mean + delta * (other.count / count),
            np.linalg.qr(stacked, mode="r"),
        )


def _summarize_vectors(df: DataFrame, column: str, length: int) -> _Reduced:
    def summarize(batch: pa.RecordBatch) -> Iterator[tuple[None, np.ndarray]]:
        if (matrix := _filter_valid_vectors(batch["vector"], length)[1]).size:
            yield None, _Reduced.of(matrix).pack()

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            _Reduced.unpack(left, length).merge(_Reduced.unpack(right, length)).pack()
        )

    summaries = pool_summaries(
        df.select(F.col(column).cast("array<double>").alias("vector")), summarize, merge
    )
    return (
        _Reduced.unpack(summaries[None], length)
        if summaries
        else _Reduced(0, np.zeros(length), np.zeros((0, length)))
    )


def _filter_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors with ``length`` elements, and a matrix with those vectors as rows."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == length) & (
        length > 0
    )
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), length)
    )
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return is_valid, matrix[is_finite]
