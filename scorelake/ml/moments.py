"""Means and co-moments of the features and label: the sufficient statistics for scaling and least-squares fits."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorelake.ml.models import Scaler, as_matrix
from scorelake.ml.pooling import Group, pool_summaries
from scorelake.schema import LABEL


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics for ``features`` followed by the label. Use ``+`` to merge summaries of disjoint rows.

    Cross-products are mean-centred and merged following Chan, Golub and LeVeque (1983), which avoids precision
    loss when the means are large.
    """

    features: tuple[str, ...]
    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, features: Sequence[str], matrix: np.ndarray) -> "Moments":
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            tuple(features),
            len(matrix),
            mean,
            matrix.min(axis=0),
            matrix.max(axis=0),
            centred.T @ centred,
        )

    @classmethod
    def unpack(cls, features: Sequence[str], vector: np.ndarray) -> "Moments":
        stats = vector[1:].reshape(-1, len(features) + 1)
        return cls(tuple(features), int(vector[0]), *stats[:3], stats[3:])

    def pack(self) -> np.ndarray:
        return np.concatenate(
            [[self.count], self.mean, self.low, self.high, self.products.ravel()]
        )

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            self.features,
            count,
            self.mean + delta * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.products
            + other.products
            + np.outer(delta, delta) * (self.count * other.count / count),
        )

    def select(self, features: Sequence[str]) -> "Moments":
        """Return the moments restricted to the given features and the label."""
        indices = [*map(self.features.index, features), len(self.features)]
        vectors = (vector[indices] for vector in (self.mean, self.low, self.high))
        return Moments(
            tuple(features),
            self.count,
            *vectors,
            self.products[np.ix_(indices, indices)]
        )

    @property
    def label_mean(self) -> float:
        return float(self.mean[-1])

    @property
    def label_variance(self) -> float:
        return float(self._covariance()[-1, -1])

    def scaler(self) -> Scaler:
        """Build a scaler from the means and population standard deviations.

        A constant feature is centred on its exact value and gets a scale of 1.
        """
        std = np.sqrt(np.diag(self._covariance()))
        mean = np.where(self.low < self.high, self.mean, self.low)
        return Scaler(self.features, mean[:-1], np.where(std > 0, std, 1.0)[:-1])

    def normal_equations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the covariance matrix of the scaled features and their covariance with the unscaled label."""
        covariance = self._covariance()
        scale = self.scaler().scale
        return (
            covariance[:-1, :-1] / np.outer(scale, scale),
            covariance[:-1, -1] / scale,
        )

    def _covariance(self) -> np.ndarray:
        non_constant = self.low < self.high
        return np.where(
            np.outer(non_constant, non_constant), self.products / self.count, 0.0
        )


def compute_moments_by_group(
    df: DataFrame, features: Sequence[str], group_col: str | None
) -> dict[Group, Moments]:
    """Compute moments per value of the optional string column ``group_col``, in one pass without shuffling input rows.

    A few kilobytes per group are collected to the driver, so use a low-cardinality key such as the season.
    """
    features = tuple(features)

    def summarize(batch: pa.RecordBatch) -> Iterator[tuple[Group, np.ndarray]]:
        groups = batch.column(0).dictionary_encode(null_encoding="encode")
        codes = groups.indices.to_numpy()
        matrix = as_matrix(batch.columns[1:])
        for code, group in enumerate(groups.dictionary.to_pylist()):
            yield group, Moments.of(features, matrix[codes == code]).pack()

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (Moments.unpack(features, left) + Moments.unpack(features, right)).pack()

    selected_df = df.selectExpr(group_col or "string(NULL)", *features, LABEL)
    summaries = pool_summaries(
        selected_df, summarize, merge, many_groups=group_col is not None
    )
    return {
        group: Moments.unpack(features, vector) for group, vector in summaries.items()
    }


def compute_moments(df: DataFrame, features: Sequence[str]) -> Moments | None:
    """Return the moments over all rows of ``df``, or None if it is empty."""
    return compute_moments_by_group(df, features, None).get(None)
