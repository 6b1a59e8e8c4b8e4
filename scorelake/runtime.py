"""Session-level helpers: the shared work directory, checkpoints, size estimates and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHORT_LIVED_SETTING = "scorelake.shortLivedResults"
# Size estimates are based on compressed files; the uncompressed data is larger by roughly this factor.
_COMPRESSION_RATIO = 4
# Below this much compressed text, task startup overhead exceeds the parsing time.
_MIN_PARTITION_BYTES = 16 << 10
# A Python worker uses several times the batch size in memory and retains that memory across tasks.
_ARROW_BATCH_BYTES = 4 << 20


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors must be able to reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if shared_dir is None and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="scorelake-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{checkpoint_dir(spark)}/scorelake-{uuid.uuid4().hex}"


@contextmanager
def temporary_work_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a ``new_work_dir`` path and delete it recursively on exit."""
    work_dir = new_work_dir(spark)
    try:
        yield work_dir
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(work_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputation on reuse or executor loss."""
    if rows.sparkSession.sparkContext.getLocalProperty(_SHORT_LIVED_SETTING):
        return materialize_measured(rows)
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(
    rows: DataFrame, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet so that join planning uses its actual size rather than the size of its source.

    The result is bound to the ``reader`` session if given, otherwise to the session of ``rows``.
    """
    temp_dir = rows.sparkSession.sparkContext.getLocalProperty(_SHORT_LIVED_SETTING)
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_work_dir(rows.sparkSession)
    )
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Write results materialized in this context to a single temporary directory that is deleted on exit.

    Also applies to actions started with ``run_concurrently``.
    """
    with temporary_work_dir(spark) as temp_dir:
        spark.sparkContext.setLocalProperty(_SHORT_LIVED_SETTING, temp_dir)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SHORT_LIVED_SETTING, None)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``rows`` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(rows) * _COMPRESSION_RATIO
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def spread(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition an input with few splits to increase parallelism before expensive per-row processing.

    Inputs with at least one full split per core are returned unchanged, which avoids shuffling large inputs.
    """
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(cores, size_bytes // _MIN_PARTITION_BYTES)
    if (
        num_partitions <= 1
        or size_bytes >= cores * spark._jconf.filesMaxPartitionBytes()
    ):
        return rows
    # Hash the key, or Spark would skip the shuffle after a groupBy on the same key and keep its coalesced partitions.
    return rows.repartition(num_partitions, F.xxhash64(*unique_key))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes. Rows larger than the limit are not split.

    The setting is not restored because Spark reads it at execution time. An existing lower limit is preserved.
    """
    if spark._jconf.arrowMaxBytesPerBatch() > _ARROW_BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few ``records``, with a size known to the optimizer. Missing fields are null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
