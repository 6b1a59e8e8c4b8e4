"""Shared DataFrame utilities: staging of intermediate results, salted joins and size-bounded Arrow batching."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.arrays import lengths_to_offsets, iter_batch_ranges, run_offsets
from scorelake.operators.rows import (
    MAX_SALT_BUCKETS,
    MIN_SALT_BUCKET_ROWS,
    MAX_SALTED_KEYS,
    apply_bloom_filter,
)
from scorelake.runtime import new_work_dir, temporary_work_dir

# Applied while staging: clean up shuffle files after the write, and send small Arrow batches to Python workers.
_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())


def stash_input_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Append ``working_cols`` and rename the input columns by position to avoid name collisions."""
    return docs.select("*", *working_cols.values()).toDF(
        *(f"in_{i}" for i in range(len(docs.columns))), *working_cols
    )


def restore_input_columns(
    rows: DataFrame, docs: DataFrame, **result_cols: Column
) -> DataFrame:
    """Undo ``stash_input_columns``. Result columns replace input columns of the same name; the rest are appended."""
    restored_cols = [
        result_cols.get(name.lower(), F.col(f"in_{i}")).alias(name)
        for i, name in enumerate(docs.columns)
    ]
    input_names = {name.lower() for name in docs.columns}
    return rows.select(
        *restored_cols,
        *(
            col.alias(name)
            for name, col in result_cols.items()
            if name not in input_names
        ),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so that executor loss does not recompute earlier steps."""
    spark = rows.sparkSession
    path = path or new_work_dir(spark)
    # Skip settings that are already applied: if a concurrent call set them, that call restores them.
    original_conf = {
        name: current
        for name, value in _STAGING_SETTINGS.items()
        if (current := spark.conf.get(name)) != value
    }
    try:
        for name in original_conf:
            spark.conf.set(name, _STAGING_SETTINGS[name])
        rows.write.parquet(path)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchSpace(ExitStack):
    """Context manager that stages intermediate results in a temporary directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._folder = self.enter_context(temporary_work_dir(spark))
        self._numbers = count()

    def stage(self, rows: DataFrame) -> DataFrame:
        return stage(rows, f"{self._folder}/{next(self._numbers)}")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Inner join to a staged ``lookup`` with one row per key, whose ``n_rows`` is that key's row count in ``rows``.

    Up to ``MAX_SALTED_KEYS`` of the most frequent keys are salted across tasks, and only those keys are broadcast. The
    result retains ``_salt``, so grouping by it and the join keys needs no further shuffle.
    """
    keys = list(keys)
    hot_keys = (
        lookup.filter(F.col("n_rows") >= 2 * MIN_SALT_BUCKET_ROWS)
        .orderBy(F.desc("n_rows"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.selectExpr(
            *keys,
            f"int(least(n_rows DIV {MIN_SALT_BUCKET_ROWS}, {MAX_SALT_BUCKETS})) AS _slices",
        )
    )
    n_salts = F.coalesce("_slices", F.lit(1))
    salted = rows.join(salt_counts, keys, "left").withColumn(
        "_salt", F.pmod(F.hash(*salt_by), n_salts)
    )
    replicated = lookup.join(salt_counts, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.drop("_slices").join(
        replicated.drop("_slices", "n_rows"), [*keys, "_salt"]
    )


def semi_join_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the ``docs`` whose ``doc_id`` is in ``doc_ids``, using the same query plan for any number of ids.

    A bounded-size Bloom filter drops nearly all non-matching documents at the scan, before the exact join.
    """
    return apply_bloom_filter(docs, doc_ids, "doc_id").join(
        doc_ids.select("doc_id").hint("merge"), "doc_id", "semi"
    )


def byte_offsets(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(column).to_numpy())


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``target_bytes`` of ``text`` each. A longer text is never split."""
    for batch in batches:
        for start, end in iter_batch_ranges(byte_offsets(batch["text"]), target_bytes):
            yield batch.slice(start, end - start)


def map_groups(
    rows: DataFrame,
    key: str,
    payload_col: str,
    target_bytes: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to tables of complete groups, sorted by the integer column ``key``.

    Each table holds about ``target_bytes`` of ``payload_col``. This is a grouped map for millions of small groups;
    the caller must split large groups first.
    """

    def process_groups(
        table: pa.Table, group_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in iter_batch_ranges(
            byte_offsets(table[payload_col])[group_offsets], target_bytes
        ):
            yield func(
                table.slice(
                    group_offsets[start], group_offsets[end] - group_offsets[start]
                )
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            group_offsets = run_offsets(table[key].to_numpy())[:-1]
            yield from process_groups(table, group_offsets)
            pending = [pa.concat_batches(table.slice(group_offsets[-1]).to_batches())]
        if pending:
            yield func(pa.Table.from_batches(pending))

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
