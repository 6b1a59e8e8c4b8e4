"""Tree aggregation of per-partition summary vectors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.runtime import estimate_size_bytes

Group = str | None
Summarize = Callable[[pa.RecordBatch], Iterable[tuple[Group, np.ndarray]]]
Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Inputs above this size may have very many partitions, so their summaries are tree-aggregated on the executors.
# _MERGE_FAN_IN gives the maximum number of summaries per group after each level.
DIRECT_POOLING_BYTES = 64 << 20
_MERGE_FAN_IN = (1024, 16)

_SUMMARY_SCHEMA = "group string, task int, summary binary"


def pool_summaries(
    rows: DataFrame, summarize: Summarize, merge: Merge, many_groups: bool = False
) -> dict[Group, np.ndarray]:
    """Summarise each batch of ``rows`` as one vector per group, and merge each group's vectors into one.

    Vectors are merged in partition order, so the same partitions give bitwise-identical results.
    With ``many_groups``, all merging runs on the executors and the driver collects only one vector per group.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged = _merge_by_group(
            (summary for batch in batches for summary in summarize(batch)), merge
        )
        yield from _encode_summaries(
            merged, TaskContext.get().partitionId()
        ).to_batches()

    def merge_summaries(summaries: pa.Table) -> pa.Table:
        return _encode_summaries(
            _merge_by_group(_decode_summaries(summaries), merge),
            min(summaries["task"].to_pylist()),
        )

    summaries_df = rows.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    levels = _MERGE_FAN_IN if estimate_size_bytes(rows) > DIRECT_POOLING_BYTES else ()
    for n_buckets in (*levels, 1) if many_groups else levels:
        bucketed_df = summaries_df.withColumn("slot", F.col("task") % n_buckets)
        summaries_df = bucketed_df.groupBy("group", "slot").applyInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return _merge_by_group(_decode_summaries(summaries_df.toArrow()), merge)


def _merge_by_group(
    summaries: Iterable[tuple[Group, np.ndarray]], merge: Merge
) -> dict[Group, np.ndarray]:
    merged = {}
    for group, vector in summaries:
        merged[group] = merge(merged[group], vector) if group in merged else vector
    return merged


def _encode_summaries(summaries: dict[Group, np.ndarray], task: int) -> pa.Table:
    return pa.table(
        {
            "group": pa.array(list(summaries), pa.string()),
            "task": pa.array([task] * len(summaries), pa.int32()),
            "summary": pa.array(
                [np.asarray(vector, float).tobytes() for vector in summaries.values()],
                pa.binary(),
            ),
        }
    )


def _decode_summaries(summaries: pa.Table) -> Iterator[tuple[Group, np.ndarray]]:
    for row in summaries.sort_by("task").to_pylist():
        yield row["group"], np.frombuffer(row["summary"])
