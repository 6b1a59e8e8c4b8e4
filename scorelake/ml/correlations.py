"""Pairwise correlations for columns with missing values, using the rows where both columns are finite."""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorelake.ml.models import as_matrix
from scorelake.ml.pooling import pool_summaries
from scorelake.runtime import create_small_df


class _PairMoments(NamedTuple):
    """Square matrices where entry (i, j) is a statistic of column i over the rows where column j is also finite."""

    count: np.ndarray
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> "_PairMoments":
        finite = np.isfinite(columns)
        columns = np.where(finite, columns, np.nan)
        medians = np.array(
            [
                [np.median(column[mask]) if mask.any() else 0.0]
                for column, mask in zip(columns, finite)
            ]
        )
        centred = np.nan_to_num(columns - medians)
        indicators = finite.astype(float)
        count = indicators @ indicators.T
        sums = centred @ indicators.T
        offset = sums / np.maximum(count, 1)
        return cls(
            count,
            medians + offset,
            np.column_stack(
                [
                    np.fmin.reduce(columns, axis=1, where=mask, initial=np.inf)
                    for mask in finite
                ]
            ),
            np.column_stack(
                [
                    np.fmax.reduce(columns, axis=1, where=mask, initial=-np.inf)
                    for mask in finite
                ]
            ),
            np.square(centred) @ indicators.T - sums * offset,
            centred @ centred.T - sums * offset.T,
        )

    def merge(self, other: "_PairMoments") -> "_PairMoments":
        count = self.count + other.count
        other_weight = other.count / np.maximum(count, 1)
        delta = other.mean - self.mean
        return _PairMoments(
            count,
            self.mean + delta * other_weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.squares + other.squares + np.square(delta) * self.count * other_weight,
            self.products
            + other.products
            + delta * delta.T * self.count * other_weight,
        )

    def correlation(self, i: int, j: int) -> float | None:
        indices = ([i, j], [j, i])
        if not (
            (self.low[indices] < self.high[indices]) & (self.squares[indices] > 0)
        ).all():
            return None
        return float(
            np.clip(self.products[i, j] / np.sqrt(self.squares[indices]).prod(), -1, 1)
        )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each pair of ``columns``, or null if either is constant on their shared rows.

    A single pass reduces each batch to a few square matrices, which avoids exploding the rows per column pair.
    """
    shape = (len(_PairMoments._fields), len(columns), len(columns))

    def summarize(batch: pa.RecordBatch) -> Iterator[tuple[None, np.ndarray]]:
        yield None, np.ravel(_PairMoments.of(as_matrix(batch.columns).T))

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.ravel(
            _PairMoments(*left.reshape(shape)).merge(
                _PairMoments(*right.reshape(shape))
            )
        )

    summary = pool_summaries(df.selectExpr(*columns), summarize, merge).get(
        None, np.zeros(shape)
    )
    moments = _PairMoments(*summary.reshape(shape))
    pairs = (
        {
            "stat_a": a,
            "stat_b": b,
            "n_rows": int(moments.count[i, j]),
            "correlation": moments.correlation(i, j),
        }
        for (i, a), (j, b) in combinations(enumerate(columns), 2)
    )
    return create_small_df(
        df.sparkSession,
        pairs,
        "stat_a string, stat_b string, n_rows bigint, correlation double",
    )
