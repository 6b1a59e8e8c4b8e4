"""Vectorized word splitting, and 64-bit hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    mix64,
    read_unaligned,
    lengths_to_offsets,
    ranges,
    find_nonzero_runs,
)

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Ordered word hashes for a batch of texts: those of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, "Words"]:
        """Return the starting word index and hash of every n-gram of ``size`` words. N-grams never cross texts."""
        ngram_counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        starts = ranges(self.offsets[:-1], ngram_counts)
        num_windows = max(len(self.hashes) - size + 1, 0)
        hashes = self.hashes[:num_windows].copy()
        for shift in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[shift : shift + num_windows]
        return starts, Words(mix64(hashes[starts]), lengths_to_offsets(ngram_counts))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: Texts, byte_classes: np.ndarray | None = None) -> Words:
    """Split texts on whitespace or, if ``byte_classes`` labels each byte, into runs of the same non-zero class."""
    starts, ends = find_nonzero_runs(
        ~is_space(texts.data) if byte_classes is None else byte_classes, texts.offsets
    )
    return Words(
        hash_spans(texts.data, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    uint64_view = read_unaligned(data, "<u8")
    lengths = ends - starts

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, num_tail_chunks)
    chunk_offsets = 8 * ranges(np.ones_like(num_tail_chunks), num_tail_chunks)
    tail_hashes = np.add.reduceat(
        hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        ),
        lengths_to_offsets(num_tail_chunks)[:-1],
    )
    hashes[long_spans] = mix64(hashes[long_spans] + tail_hashes)
    return hashes
