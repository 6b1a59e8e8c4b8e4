"""Pack documents into compressed blocks and count 64-bit keys derived from them across the corpus.

A corpus has about as many shingles or anchors as words, too many to shuffle as rows. Instead, each block pre-aggregates
its keys, sends one packet per key range, and receives one byte per key: its corpus-wide frequency class. Counts are
combined by tree aggregation, which keeps packets large and avoids any task receiving data from every block.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import (
    Texts,
    mix64,
    lengths_to_offsets,
    to_binary_array,
    run_offsets,
)
from scorelake.llm.frames import (
    ScratchSpace,
    byte_offsets,
    select_id_and_text,
    slice_batches,
)

BLOCK_BYTES = 4 << 20
# Senders per receiver. At this fan-in, one tree level handles 32 GiB of text and two levels handle 256 TiB.
FAN_IN = 1 << 13

_REQUEST_SCHEMA = "sender long, receiver long, keys binary, held binary"
_RESPONSE_SCHEMA = "sender long, receiver long, classes binary"


class Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    texts: Texts


def pack_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack whole documents into blocks of about ``block_bytes`` without a shuffle. Stage the result before use."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for block_id, batch in enumerate(
            slice_batches(batches, block_bytes), TaskContext.get().partitionId() << 32
        ):
            texts = Texts.of(batch["text"])
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(texts.offsets).astype("<u4").tobytes()],
                    "data": [compressor.compress(texts.data)],
                }
            )

    return select_id_and_text(docs).mapInArrow(
        pack_partition, "block long, doc_ids array<long>, lengths binary, data binary"
    )


def _unpack_block(rows: pa.Table | pa.RecordBatch, index: int) -> Block:
    data = np.frombuffer(
        zstandard.decompress(rows["data"][index].as_buffer()), np.uint8
    )
    offsets = lengths_to_offsets(
        np.frombuffer(rows["lengths"][index].as_buffer(), "<u4")
    )
    return Block(
        rows["block"][index].as_py(),
        rows["doc_ids"][index].values,
        Texts(data, offsets),
    )


def count_keys(
    blocks: DataFrame,
    extract_keys: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
    scratch: ScratchSpace,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the corpus-wide frequency of each block's keys, staged for ``map_blocks`` and ``frequency_classes``.

    ``extract_keys`` must return a block's distinct, uniformly distributed keys in ascending order, and their counts.
    Regardless of corpus size, a receiver gets about one block's worth of keys, and a hot key about ``fan_in`` times.
    """
    return count_row_keys(
        blocks, lambda row: extract_keys(_unpack_block(row, 0).texts), scratch, fan_in
    )


def count_row_keys(
    blocks: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    scratch: ScratchSpace,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Like ``count_keys`` for any block schema. ``extract_keys`` receives each row, which needs a unique ``block`` id."""
    if fan_in < 2:
        raise ValueError("A receiver must combine at least two senders")
    level = _Level(max(blocks.count(), 1), fan_in)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block_id = row["block"][0].as_py()
            block_hash = int(mix64(np.array([block_id], np.uint64))[0])
            yield from level.packets(
                block_id, block_hash, *extract_keys(row)
            ).to_batches()

    with ScratchSpace(blocks.sparkSession) as tree_scratch:
        responses = _compute_frequency_responses(
            blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), level, tree_scratch
        )
        return scratch.stage(responses.withColumnRenamed("sender", "block"))


def frequency_classes(responses: pa.Table) -> np.ndarray:
    """Return the log-scale frequency class of a block's distinct keys, in key order. Class 0 means one occurrence."""
    return Texts.of(responses.sort_by("receiver")["classes"]).data


def min_frequency_class(count: int) -> int:
    """Return the minimum frequency class guaranteed for a key that occurs ``count`` times in the corpus."""
    return int(np.ceil(4 * np.log2(np.clip(count, 1.0, np.iinfo(np.uint8).max))))


class _Level(NamedTuple):
    """One level of the aggregation tree. Each of ``ranges_below`` key ranges has ``senders``, partitioned into bands.

    A receiver handles one band and one narrower key range, and acts as a sender for the level above.
    """

    senders: int
    fan_in: int
    ranges_below: int = 1
    count_type: type = np.uint8

    @property
    def bands(self) -> int:
        return -(-self.senders // self.fan_in)

    @property
    def ranges(self) -> int:
        return self.ranges_below * -(-self.senders // self.bands)

    @property
    def above(self) -> "_Level":
        return _Level(self.bands, self.fan_in, self.ranges, np.uint32)

    def packets(
        self, sender: int, band_key: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Range-partition a sender's keys and counts across the receivers of the band selected by ``band_key``."""
        key_ranges = ((keys >> 32) * np.uint64(self.ranges) >> 32).view(np.int64)
        bounds = run_offsets(key_ranges)
        return pa.table(
            {
                "sender": np.full(len(bounds) - 1, sender),
                "receiver": band_key % self.bands * self.ranges
                + key_ranges[bounds[:-1]],
                "keys": to_binary_array(keys, bounds),
                "held": to_binary_array(
                    np.minimum(counts, np.iinfo(self.count_type).max).astype(
                        self.count_type
                    ),
                    bounds,
                ),
            }
        )


def _compute_frequency_responses(
    packets: DataFrame, level: _Level, scratch: ScratchSpace
) -> DataFrame:
    """Return each packet's frequency classes, recursing to the parent level when counts span several bands."""

    def sum_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, key_indices = np.unique(
            Texts.of(requests["keys"]).data.view(np.uint64), return_inverse=True
        )
        return (
            keys,
            key_indices,
            np.bincount(
                key_indices, Texts.of(requests["held"]).data.view(level.count_type)
            ),
        )

    def build_responses(requests: pa.Table, classes: np.ndarray) -> pa.Table:
        column = to_binary_array(classes, byte_offsets(requests["keys"]) // 8)
        return requests.select(["sender", "receiver"]).append_column("classes", column)

    def classify_keys(requests: pa.Table) -> pa.Table:
        _, key_indices, counts = sum_counts(requests)
        return build_responses(
            requests, np.ceil(4 * np.log2(counts)).astype(np.uint8)[key_indices]
        )

    def forward_counts(requests: pa.Table) -> pa.Table:
        receiver, (keys, _, counts) = requests["receiver"][0].as_py(), sum_counts(
            requests
        )
        return level.above.packets(receiver, receiver // level.ranges, keys, counts)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return build_responses(
            requests, frequency_classes(responses)[sum_counts(requests)[1]]
        )

    if level.bands == 1:
        return packets.groupBy("receiver").applyInArrow(classify_keys, _RESPONSE_SCHEMA)
    receivers = scratch.stage(packets).groupBy("receiver")
    parent_responses = scratch.stage(
        _compute_frequency_responses(
            receivers.applyInArrow(forward_counts, _REQUEST_SCHEMA),
            level.above,
            scratch,
        )
    )
    return receivers.cogroup(parent_responses.groupBy("sender")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def map_blocks(
    blocks: DataFrame,
    side_input: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its ``side_input`` rows, cogrouped on the ``block`` column."""

    def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
        return func(_unpack_block(block, 0), side_rows)

    side_input = side_input.withColumnRenamed("block", "noted_block")
    return (
        blocks.groupBy("block")
        .cogroup(side_input.groupBy(F.col("noted_block")))
        .applyInArrow(process_block, schema)
    )
