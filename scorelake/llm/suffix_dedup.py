"""Exact substring deduplication of a corpus using suffix arrays.

Suffixes are bucketed by their anchor (minimizer): the minimum hash of a short substring within their first
``min_bytes`` bytes. Matching suffixes therefore land in the same bucket. Adjacent suffixes usually share an anchor and
are shuffled together as one piece of text. Buckets with a single anchor position cannot contain duplicates and are
pruned, identical pieces are combined before the shuffle, and oversized buckets are repartitioned using longer anchors.
Each task then builds the suffix array of its buckets blockwise with a difference cover, and finds duplicates by
comparing adjacent entries.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.arrays import GOLDEN_RATIO_64, Texts
from scorelake.llm.blocks import (
    BLOCK_BYTES,
    FAN_IN,
    Block,
    count_keys,
    frequency_classes,
    map_blocks,
    pack_blocks,
)
from scorelake.llm.difference_cover import iter_sorted_buckets
from scorelake.llm.frames import (
    ScratchSpace,
    map_groups,
    salted_join,
    slice_batches,
    stage,
)
from scorelake.operators.rows import lookup_join

# One row per piece: start offset within its owner, anchor hash, text digest, text, and occurrence count.
_PIECE_SCHEMA = "start long, anchor long, digest binary, text binary, copies long"
# Bytes of text a task sorts at a time. Buckets are never split.
_SORTED_BYTES = 1 << 20
# Number of suffixes per batch when computing anchors, sized so that their hashes fit in the CPU cache.
_STRIDE = 1 << 15
# Periodic text can repeat the same anchor indefinitely, so runs are split at roughly this length.
_MAX_RUN_LENGTH = 512
_POSITION_MASK = np.uint64((1 << 24) - 1)
_NO_SUFFIX = np.uint64((1 << 64) - 1)


@dataclass(frozen=True)
class SuffixDedupConfig:
    """``min_bytes`` is the minimum match length. The other fields limit task memory and do not affect the result."""

    min_bytes: int = 200
    bucket_bytes: int = 1 << 18
    block_bytes: int = BLOCK_BYTES
    fan_in: int = FAN_IN

    def __post_init__(self):
        if not 1 <= self.min_bytes <= 1 << 20:
            raise ValueError("min_bytes must be from 1 to 2 ** 20")


def remove_repeated_spans(
    docs: DataFrame, config: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove all occurrences of every ``min_bytes``-long substring that appears more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open UTF-8 byte
    ranges, and the remaining bytes as ``kept``, which is binary because a span may end mid-character. Matches may
    overlap or occur within one document, but never cross document boundaries. Null text is treated as empty, and long
    texts are processed in full. Every row counts as an occurrence, so duplicate rows match each other. IDs are passed
    through and may be null or non-unique. Other columns are ignored, and empty input produces an empty result.
    """
    anchor_bytes = max(config.min_bytes // 4, 1)
    find_runs = partial(
        _find_anchor_runs, length=config.min_bytes, anchor_bytes=anchor_bytes
    )

    def count_anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        runs = find_runs(texts)
        anchors, anchor_idx = np.unique(runs.anchors, return_inverse=True)
        return anchors, np.bincount(anchor_idx, runs.positions)

    def extract_candidate_pieces(block: Block, frequencies: pa.Table) -> pa.Table:
        runs = find_runs(block.texts)
        is_shared = (
            frequency_classes(frequencies)[
                np.unique(runs.anchors, return_inverse=True)[1]
            ]
            > 0
        )
        pieces = _extract_pieces(
            block.texts,
            _AnchorRuns(*(column[is_shared] for column in runs)),
            config.min_bytes,
        )
        ones = np.ones(is_shared.sum(), np.int64)
        return pa.table({"owner": ones * block.number, **pieces, "copies": ones})

    blocks = stage(pack_blocks(docs, config.block_bytes))
    with ScratchSpace(docs.sparkSession) as scratch:
        frequencies = count_keys(blocks, count_anchors, scratch, config.fan_in)
        pieces = scratch.stage(
            map_blocks(
                blocks,
                frequencies,
                extract_candidate_pieces,
                f"owner long, {_PIECE_SCHEMA}",
            )
        )
        spans = stage(
            _find_repeated_spans(
                pieces, anchor_bytes, config, scratch
            ).withColumnRenamed("owner", "block")
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_blocks(blocks, spans, _remove_spans, schema)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive suffixes sharing an anchor: start offset, suffix count, anchor hash and anchor position count."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    positions: np.ndarray


def _find_anchor_runs(texts: Texts, length: int, anchor_bytes: int) -> _AnchorRuns:
    text_starts = texts.offsets[:-1]
    has_full_window = arrays.coverage_mask(
        len(texts.data),
        text_starts,
        np.maximum(texts.offsets[1:] - length + 1, text_starts),
    )
    parts = [
        _AnchorRuns(
            *(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint64, np.int64))
        )
    ]
    for offset in range(0, len(texts.data) - length + 1, _STRIDE):
        hashes = _hash_windows(
            texts.data[offset : offset + _STRIDE + length - 1], anchor_bytes
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(1, length - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        minimizers[~has_full_window[offset : offset + len(minimizers)]] = _NO_SUFFIX
        changes = np.flatnonzero(arrays.run_start_mask(minimizers))
        is_valid = has_full_window[offset + changes]
        anchors = hashes.take(
            (minimizers[changes] & _POSITION_MASK).view(np.int64), mode="clip"
        )
        run_starts = np.flatnonzero(
            arrays.run_start_mask(anchors)
            | arrays.run_start_mask(is_valid)
            | arrays.run_start_mask(changes // _MAX_RUN_LENGTH)
        )
        sizes = np.diff(changes[run_starts], append=len(minimizers))
        position_counts = np.diff(run_starts, append=len(changes))
        runs = _AnchorRuns(
            offset + changes[run_starts],
            sizes,
            arrays.mix64(anchors[run_starts]),
            position_counts,
        )
        parts.append(_AnchorRuns(*(column[is_valid[run_starts]] for column in runs)))
    return _AnchorRuns(*map(np.concatenate, zip(*parts)))


def _doubling_shifts(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a window from ``width`` to ``target_width`` by combining it with shifted copies."""
    shifts = []
    while width < target_width:
        shifts.append(min(width, target_width - width))
        width += shifts[-1]
    return shifts


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` bytes."""
    width = 8 if length >= 8 else 1
    hashes = arrays.read_unaligned(data, f"<u{width}")[: len(data) - width + 1].astype(
        np.uint64
    )
    for shift in _doubling_shifts(width, length):
        left = hashes[:-shift] * GOLDEN_RATIO_64
        left ^= left >> 29
        hashes = np.add(left, hashes[shift:], out=left)
    return np.multiply(hashes, GOLDEN_RATIO_64, out=hashes)


def _extract_pieces(
    texts: Texts, runs: _AnchorRuns, length: int
) -> dict[str, np.ndarray | pa.Array]:
    data = texts.data.tobytes()
    ends = runs.starts + runs.sizes + length - 1
    pieces = [
        data[start:end] for start, end in zip(runs.starts.tolist(), ends.tolist())
    ]
    return {
        "start": runs.starts,
        "anchor": runs.anchors.view(np.int64),
        "digest": pa.array(
            [blake2b(piece, digest_size=16).digest() for piece in pieces], pa.binary()
        ),
        "text": pa.array(pieces, pa.binary()),
    }


def _find_repeated_spans(
    pieces: DataFrame,
    anchor_bytes: int,
    config: SuffixDedupConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return duplicates starting in the staged pieces as (owner, first, last): half-open byte ranges in each owner."""
    length = config.min_bytes
    grouped = pieces.groupBy("anchor", "digest", "text")
    distinct_pieces = scratch.stage(
        grouped.agg(F.expr("sum(copies) AS copies"), F.expr("count(*) AS n_rows"))
    )
    bucket_sizes = distinct_pieces.groupBy("anchor").agg(
        F.expr("sum(length(text)) AS size")
    )
    skewed_anchors = scratch.stage(
        bucket_sizes.filter(F.col("size") > config.bucket_bytes).select("anchor")
    )

    def find_bucket_duplicates(df: DataFrame) -> DataFrame:
        find_suffixes = partial(_find_repeated_suffixes, length)
        return map_groups(
            df,
            "anchor",
            "text",
            _SORTED_BYTES,
            find_suffixes,
            "owner binary, first long, last long",
        )

    if anchor_bytes == length or skewed_anchors.isEmpty():
        spans = find_bucket_duplicates(distinct_pieces)
    else:
        next_anchor_bytes = length - (length - anchor_bytes) // 4
        subpieces = scratch.stage(
            _split_chunks(
                lookup_join(distinct_pieces, skewed_anchors, ["anchor"], "semi"),
                length,
                next_anchor_bytes,
            )
        )
        spans = find_bucket_duplicates(
            lookup_join(distinct_pieces, skewed_anchors, ["anchor"], "anti")
        )
        spans = spans.unionByName(
            _find_repeated_spans(subpieces, next_anchor_bytes, config, scratch)
        )
    spans_by_piece = spans.groupBy(F.col("owner").alias("digest")).agg(
        F.expr("collect_list(struct(first, last)) AS spans")
    )
    spans_by_piece = scratch.stage(
        spans_by_piece.join(distinct_pieces.select("digest", "n_rows"), "digest")
    )
    joined = salted_join(
        pieces.select("owner", "start", "digest"),
        spans_by_piece,
        ["digest"],
        ["owner", "start"],
    )
    return joined.selectExpr("owner", "start", "inline(spans)").selectExpr(
        "owner", "start + first AS first", "start + last AS last"
    )


def _split_chunks(pieces: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Split pieces using longer anchors, setting each new piece's ``owner`` to its parent's digest."""

    def split_batches(batches):
        for batch in slice_batches(batches, _STRIDE):
            texts = Texts.of(batch["text"])
            runs = _find_anchor_runs(texts, length, anchor_bytes)
            parent_idx = np.searchsorted(texts.offsets, runs.starts, "right") - 1
            subpieces = _extract_pieces(texts, runs, length) | {
                "start": runs.starts - texts.offsets[parent_idx]
            }
            parents = batch.select(["digest", "copies"]).take(parent_idx)
            yield pa.record_batch(
                {"owner": parents["digest"], **subpieces, "copies": parents["copies"]}
            )

    return pieces.mapInArrow(split_batches, f"owner binary, {_PIECE_SCHEMA}")


def _find_repeated_suffixes(length: int, pieces: pa.Table) -> pa.RecordBatch:
    """Return the spans of suffixes that match an adjacent suffix array entry or whose piece has multiple copies."""
    texts = Texts.of(pieces["text"])
    suffix_counts = np.diff(texts.offsets) - length + 1
    suffixes = arrays.ranges(texts.offsets[:-1], suffix_counts)
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[suffixes] = np.repeat(pieces["copies"].to_numpy() > 1, suffix_counts)
    for bucket, is_match in iter_sorted_buckets(texts.data, suffixes, length):
        is_duplicate[bucket[is_match | np.roll(is_match, -1)]] = True
    starts, ends = arrays.find_nonzero_runs(is_duplicate, texts.offsets)
    piece_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "owner": pieces["digest"].combine_chunks().take(piece_idx),
            "first": starts - texts.offsets[piece_idx],
            "last": ends - texts.offsets[piece_idx] + length - 1,
        }
    )


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    data, offsets = block.texts
    is_removed = arrays.coverage_mask(
        len(data), spans["first"].to_numpy(), spans["last"].to_numpy()
    )
    starts, ends = arrays.find_nonzero_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[arrays.segment_ids(span_offsets)]
    merged_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": arrays.to_list_array(merged_spans, span_offsets),
            "kept": Texts(
                data[~is_removed],
                offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ).to_arrow(),
        }
    )
