"""Document quality classifier using gradient-boosted trees over document-level text statistics.

Statistics are computed map-side, so only a few dozen features per document are passed downstream. Persist them to
train and score with different labels or settings without rereading the text. Scores depend only on the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.arrays import Texts, to_list_array, iter_batch_ranges
from scorelake.llm.boosted_trees import BoostedTrees, BoostingConfig, fit_trees
from scorelake.llm.frames import (
    byte_offsets,
    restore_input_columns,
    stash_input_columns,
    text_bytes,
)
from scorelake.llm.text_statistics import STATISTICS, compute_text_statistics
from scorelake.runtime import create_small_df

MAX_TRAINING_ROWS = 100_000

_SLICE_BYTES = 1 << 18
_MODEL_SCHEMA = "prior double, features array<array<long>>, thresholds array<array<double>>, leaves array<array<double>>"


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array column to ``docs``, ordered as in ``STATISTICS``. Does not shuffle.

    Null or empty text yields zeros, and long text is never truncated. Duplicate rows get identical results, and nulls
    in other columns have no effect. An existing ``statistics`` column is overwritten. Empty input returns no rows.
    """

    @F.arrow_udf("array<float>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start:end]
            for start, end in iter_batch_ranges(byte_offsets(texts), _SLICE_BYTES)
        )
        features = np.concatenate(
            [compute_text_statistics(Texts.of(chunk)) for chunk in chunks]
        )
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(STATISTICS)
        )

    return restore_input_columns(
        stash_input_columns(docs, statistics=compute_statistics(text_bytes())),
        docs,
        statistics=F.col("statistics"),
    )


def train_quality_classifier(
    labelled_df: DataFrame,
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train boosted trees on ``statistics``, with ``label_column`` 1/true for good text and 0/false for bad text.

    Inputs with more than ``max_rows`` labelled rows are downsampled to at most that many by a hash of ``doc_id``.
    Training runs in a single task, so the model is independent of partitioning. Rows with a null label are dropped,
    duplicates are retained, and split ties go to the first feature. With no labelled rows, every score is 0.5.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = [np.zeros(0, np.float32)]
        labels = [np.zeros(0, bool)]
        for batch in batches:
            features.append(batch["statistics"].flatten().to_numpy())
            labels.append(batch["good"].to_numpy(zero_copy_only=False))
        model = fit_trees(
            np.concatenate(features).reshape(-1, len(STATISTICS)),
            np.concatenate(labels),
            config,
        )
        yield pa.RecordBatch.from_pylist([_to_record(model)])

    is_good = F.col(label_column).cast("boolean").alias("good")
    valid_df = labelled_df.select(
        F.xxhash64("doc_id").alias("draw"), "statistics", is_good
    ).dropna()
    # Downsample before the limit so that each task does not send its own ``max_rows`` rows.
    sampled_df = valid_df.filter(
        F.pmod("draw", F.lit(max(valid_df.count(), 1))) < max_rows
    )
    training_df = (
        sampled_df.orderBy(*valid_df.columns)
        .limit(max_rows)
        .repartition(1)
        .sortWithinPartitions(*valid_df.columns)
    )
    model_rows = training_df.mapInArrow(fit_partition, _MODEL_SCHEMA).collect()
    return (
        _from_record(model_rows[0])
        if model_rows
        else fit_trees(np.zeros((0, len(STATISTICS))), np.zeros(0), config)
    )


def score_quality(features_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability that the text is good, to the output of ``add_text_statistics``.

    Identical statistics yield identical scores, so all null and empty texts score the same. An existing ``score``
    column is overwritten. Empty input returns no rows. Does not shuffle.
    """

    @F.arrow_udf("double")
    def predict(statistics: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
            )
        )

    return restore_input_columns(
        stash_input_columns(features_df, score=predict("statistics")),
        features_df,
        score=F.col("score"),
    )


def save_classifier(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Write the model's arrays as a single Parquet row to ``path``, which must not already exist."""
    create_small_df(spark, [_to_record(model)], _MODEL_SCHEMA).write.parquet(path)


def load_classifier(spark: SparkSession, path: str) -> BoostedTrees:
    return _from_record(spark.read.schema(_MODEL_SCHEMA).parquet(path).first())


def _to_record(model: BoostedTrees) -> dict:
    return {
        name: np.asarray(values).tolist() for name, values in model._asdict().items()
    }


def _from_record(record: Row) -> BoostedTrees:
    return BoostedTrees(record.prior, *map(np.array, record[1:]))
