"""Training data shared by all models in a run."""

import math
import threading
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorelake.ml.models import as_matrix
from scorelake.ml.moments import Moments
from scorelake.ml.pooling import pool_summaries
from scorelake.runtime import limit_arrow_batch_size
from scorelake.schema import FACT_KEY, LABEL

BLOCK_ROWS = 8192
_BLOCKS_PER_TASK = 64


class Block(NamedTuple):
    """A random subset of the training rows, held in NumPy arrays as scaled features and unscaled labels."""

    number: int
    features: np.ndarray
    labels: np.ndarray

    def shuffled_batches(
        self, batch_size: int, seed: tuple[int, ...]
    ) -> list[np.ndarray]:
        """Return shuffled row indices for one epoch, in mini-batches of at most ``batch_size``."""
        indices = np.random.default_rng([*seed, self.number]).permutation(
            len(self.labels)
        )
        return np.array_split(indices, math.ceil(len(indices) / batch_size))


class TrainingSet:
    """Training rows with their moments and scaler. Use as a context manager to unpersist the cached blocks on exit.

    For iterative fits, rows are hash-partitioned into blocks by key. This keeps blocks from being skewed towards any
    club or season, and makes them independent of input partitioning and cluster size.
    """

    def __init__(self, rows: DataFrame, moments: Moments, block_rows: int = BLOCK_ROWS):
        self.moments = moments
        self.scaler = moments.scaler()
        self._rows = rows
        self._block_count = math.ceil(moments.count / block_rows)
        self._blocks = None
        self._lock = threading.Lock()

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_) -> None:
        if self._blocks is not None:
            self._blocks.unpersist()

    def scaled_rows(self) -> DataFrame:
        """Return the rows with scaled features, for models that use MLlib or custom aggregations."""
        return self.scaler.apply(self._rows)

    def sum_over_blocks(self, block_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply ``block_fn`` to every block in one Spark job and sum the resulting vectors."""
        n_columns = len(self.scaler.features) + 1

        def summarize(batch: pa.RecordBatch) -> Iterator[tuple[None, np.ndarray]]:
            for block_id, packed_rows in zip(batch["block"].to_pylist(), batch["rows"]):
                rows = np.frombuffer(packed_rows.as_buffer()).reshape(-1, n_columns)
                yield None, block_fn(Block(block_id, rows[:, :-1], rows[:, -1]))

        # Each row holds a whole block, so Spark's row limit alone does not keep Arrow batches small.
        limit_arrow_batch_size(self._rows.sparkSession)
        with self._lock:
            if self._blocks is None:
                self._blocks = self._pack().persist()
        return pool_summaries(self._blocks, summarize, np.add)[None]

    def _pack(self) -> DataFrame:
        scaler, n_blocks = self.scaler, self._block_count

        def pack_block(block: pa.Table) -> pa.Table:
            rows = as_matrix(
                block.sort_by("draw").select([*scaler.features, LABEL]).columns
            )
            rows[:, :-1] = scaler.transform(rows[:, :-1])
            return pa.table({"block": block["block"][:1], "rows": [rows.tobytes()]})

        key_hash = f"xxhash64({', '.join(FACT_KEY)})"
        block_exprs = (
            f"{key_hash} AS draw",
            f"int(pmod({key_hash}, {n_blocks})) AS block",
        )
        bucketed_df = self._rows.selectExpr(*block_exprs, *scaler.features, LABEL)
        parallelism = bucketed_df.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(n_blocks, max(parallelism, n_blocks // _BLOCKS_PER_TASK))
        return (
            bucketed_df.repartitionById(n_partitions, "block")
            .groupBy("block")
            .applyInArrow(pack_block, "block int, rows binary")
        )
