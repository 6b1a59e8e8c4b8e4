"""Read and write a tokenized corpus as compressed binary files, ordered by ``doc_id``.

``blocks/`` contains one Parquet file per shard. Each row is a range-coded block of whole documents, along with their
IDs and lengths. Blocks are checksummed and can be decoded independently. ``index/`` is written last and stores the
global token offset of each shard.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.llm.arrays import Texts, lengths_to_offsets, to_binary_array
from scorelake.llm.frames import (
    select_id_and_text,
    get_shuffle_partitions,
    slice_batches,
    stage,
)
from scorelake.llm.range_coder import decode_block, encode_block
from scorelake.llm.word_cache import TextEncoder
from scorelake.runtime import estimate_size_bytes

BLOCK_TOKENS = 3 << 20
SHARD_BYTES = 32 << 20

_BLOCK_SCHEMA = "shard int, first long, n_ids long, doc_ids array<long>, lengths array<long>, code binary"
_SLICE_BYTES = 1 << 19


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    block_ids: int = BLOCK_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``eos_token_id``, and write to the new directory ``path``.

    Each shard covers about ``shard_bytes`` of the input files, or more if the shard count would otherwise exceed the
    number of shuffle partitions. Each block holds about ``block_ids`` tokens, and a document is never split across
    blocks. Null or empty text produces only the EOS token, and invalid UTF-8 is replaced with U+FFFD. Null IDs sort
    first, and rows with duplicate IDs are all written, ordered by text. Other columns are ignored, and empty input
    produces files with no blocks. As in ``tokenizers``, special token strings in the text encode to those tokens.
    ``tokenizer_path`` only needs to be readable from the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_json)
        block_offset = 0
        for doc_ids, lengths, token_ids in _iter_token_blocks(
            batches, encoder, eos_token_id, block_ids
        ):
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "first": [block_offset],
                    "n_ids": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [lengths],
                    "code": [
                        encode_block(
                            token_ids, max(encoder.vocabulary_size, eos_token_id + 1)
                        )
                    ],
                }
            )
            block_offset += len(token_ids)
            del token_ids

    input_bytes = estimate_size_bytes(docs)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        min(-(-input_bytes // shard_bytes), get_shuffle_partitions(docs.sparkSession)),
        min(num_cores, input_bytes >> 20),
        1,
    )
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(num_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sanitized_docs = sorted_docs.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
    blocks = stage(
        sanitized_docs.mapInArrow(encode_partition, _BLOCK_SCHEMA), f"{path}/blocks"
    )
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes.select("shard", shard_offset.alias("before")).write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 token IDs, including the EOS token. A corrupt block fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_offset, doc_ids, lengths, payload in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": block_offset.as_py() + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": to_binary_array(decode_block(payload.as_py()), offsets),
                    }
                )

    index = spark.read.schema("shard int, before long").parquet(f"{path}/index")
    blocks = (
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks").join(index, "shard")
    )
    blocks_with_offsets = blocks.selectExpr(
        "before + first AS first", "doc_ids", "lengths", "code"
    )
    return blocks_with_offsets.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_token_id: int,
    block_ids: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document IDs, document lengths and token IDs of each block."""

    def flush(parts: list) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, token_ids = zip(*parts)
        parts.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths, dtype=np.int64),
            np.concatenate(token_ids),
        )

    buffer = []
    for batch in slice_batches(batches, min(_SLICE_BYTES, 2 * block_ids)):
        token_ids, offsets = encoder.encode(Texts.of(batch["text"]))
        # Copy the document IDs, because a view would keep the whole batch's texts in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        buffer.append(
            (
                doc_ids,
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], eos_token_id),
            )
        )
        if sum(len(part[2]) for part in buffer) >= block_ids:
            yield flush(buffer)
    if buffer:
        yield flush(buffer)
