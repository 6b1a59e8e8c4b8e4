"""Deterministic sampling and lossless decoding of SentencePiece segmentations. Neither operation shuffles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import (
    Texts,
    to_list_array,
    lengths_to_offsets,
    iter_batch_ranges,
)
from scorelake.llm.frames import slice_batches, text_bytes
from scorelake.llm.piece_lattice import PieceModel

_SLICE_BYTES = 2 << 20


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample one segmentation per row, returning ``doc_id``, ``ids``, ``n_pieces``, ``lossless`` and ``keep`` columns.

    Segmentations are weighted by their probability raised to ``alpha``: 0 is uniform, and higher values favour the
    most likely one. Sampling depends only on ``seed``, ``doc_id`` and the text, so it is unaffected by partitioning
    and retries. Use a different ``seed`` for each epoch. ``lossless`` is true if the ids decode to the original bytes.

    Null or empty text yields no pieces, and long text is never truncated. Duplicate rows get the same ids, even with
    a null ``doc_id``. Other columns are ignored. Empty input returns no rows.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = model.sample(
                Texts.of(batch["text"]), batch["seed"].to_numpy().view(np.uint64), alpha
            )
            yield pa.record_batch(
                {
                    "ids": to_list_array(ids, offsets),
                    "n_pieces": np.diff(offsets),
                    "lossless": pc.equal(
                        model.decode(ids, offsets).to_arrow(), batch["text"]
                    ),
                    "kept": batch["kept"],
                }
            )

    doc_id = F.col("doc_id").cast("long")
    passthrough = F.struct(doc_id.alias("doc_id"), *keep).alias("kept")
    input_df = docs.select(
        text_bytes(), F.xxhash64(F.lit(seed), doc_id).alias("seed"), passthrough
    )
    schema = f"ids array<int>, n_pieces long, lossless boolean, {input_df.select('kept').schema.toNullable().toDDL()}"
    encoded_df = input_df.mapInArrow(encode_partition, schema)
    return encoded_df.select(
        "kept.doc_id",
        *encoded_df.columns[:-1],
        *(F.col("kept")[name].alias(name) for name in keep),
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each (doc_id, ids) row into ``doc_id`` and ``text``. Accepts any segmentation.

    Null arrays, null elements and control ids produce no text; an out-of-vocabulary id fails the job. Long arrays are
    never truncated, and duplicate rows get identical results. Other columns are ignored. Empty input returns no
    rows.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            for start, end in iter_batch_ranges(offsets, _SLICE_BYTES):
                ids = batch["ids"][start:end].flatten()
                slice_offsets = offsets[start : end + 1] - offsets[start]
                non_null_offsets = lengths_to_offsets(
                    ids.is_valid().to_numpy(zero_copy_only=False)
                )[slice_offsets]
                text = model.decode(
                    ids.drop_null().to_numpy(), non_null_offsets
                ).to_arrow()
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": text}
                )

    input_df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("ids").cast("array<int>").alias("ids"),
    )
    return input_df.mapInArrow(decode_partition, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string")
    )
