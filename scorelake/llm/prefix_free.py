"""Prefix-free parsing (Boucher et al. 2019): a corpus as a dictionary of overlapping chunks with their frequencies.

Texts are tokenized into words and delimiters. A window of ``overlap`` tokens is a trigger if its hash is small enough,
and a chunk runs from one trigger through the next. Triggers are content-defined, so a repeated passage yields the same
chunks at any position, and the dictionary deduplicates them. Adjacent chunks share their trigger. A phrase of up to
``overlap + 1`` words is therefore fully contained in the one chunk in which it starts before the closing trigger.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import (
    Texts,
    lengths_to_offsets,
    segment_ids,
    ranges,
    find_nonzero_runs,
)
from scorelake.llm.frames import slice_batches, text_bytes
from scorelake.llm.words import Words, hash_spans

# The characters that a phrase cannot span, and the default language for documents without one.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
UNDETERMINED_LANGUAGE = "und"
CHUNK_TOKENS = 32

_SLICE_BYTES = 1 << 18
_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"." * len(PHRASE_DELIMITERS) + b" "
).lower()
# Byte classes in normalized text: space (0), word byte (1) or delimiter (2).
_BYTE_CLASSES = bytes({ord(" "): 0, ord("."): 2}.get(byte, 1) for byte in range(256))


class Tokens(NamedTuple):
    """Word and delimiter tokens of normalized texts: their spans in ``data`` and their fingerprints grouped by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    fingerprints: Words

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        starts, ends = find_nonzero_runs(
            _translate_bytes(texts.data, _BYTE_CLASSES), texts.offsets
        )
        fingerprints = Words(
            hash_spans(texts.data, starts, ends), np.searchsorted(starts, texts.offsets)
        )
        return cls(texts.data, starts, ends, fingerprints)

    def spelled(self) -> pa.Array:
        tokens_and_gaps = Texts(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return tokens_and_gaps.to_arrow().take(2 * np.arange(len(self.starts)))

    def phrase_starts(self, overlap: int) -> list[np.ndarray]:
        """Return the start token indices of the phrases each chunk owns, for lengths of 1 to ``overlap + 1`` words."""
        offsets = self.fingerprints.offsets
        is_word = self.data[self.starts] != ord(".")
        is_phrase_start = is_word.copy()
        is_phrase_start[
            ranges(offsets[1:] - overlap, np.full(len(offsets) - 1, overlap))
        ] = False
        starts_by_length = [np.flatnonzero(is_phrase_start)]
        for word_offset in range(1, overlap + 1):
            starts_by_length.append(
                starts_by_length[-1][is_word[starts_by_length[-1] + word_offset]]
            )
        return starts_by_length


def build_chunk_dictionary(
    docs: DataFrame, overlap: int, chunk_tokens: int = CHUNK_TOKENS
) -> DataFrame:
    """Parse all texts in full and return each distinct ``chunk`` per ``lang`` with its ``frequency``.

    Chunks are UTF-8 bytes with A-Z lowercased, tabs as spaces and delimiters as periods. On average one window in
    ``chunk_tokens`` is a trigger, as are both ends of a text. ``overlap`` periods are appended to close its last chunk.
    """
    if overlap < 1 or chunk_tokens < 1:
        raise ValueError(
            "Chunks must hold a token of their own and overlap by one at least"
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            row_indices, chunks = _split_into_chunks(
                Texts.of(batch["text"]), overlap, chunk_tokens
            )
            yield pa.record_batch(
                {"lang": batch["lang"].take(row_indices), "chunk": chunks.to_arrow()}
            )

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    padded_docs = docs.select(
        lang.alias("lang"), F.concat(text_bytes(), F.lit(b" ." * overlap)).alias("text")
    )
    chunks = padded_docs.mapInArrow(parse_batches, "lang string, chunk binary")
    return chunks.groupBy("lang", "chunk").agg(F.count("*").alias("frequency"))


def _split_into_chunks(
    texts: Texts, overlap: int, chunk_tokens: int
) -> tuple[np.ndarray, Texts]:
    """Split texts at triggers, returning the index of each chunk's source text and the chunks."""
    tokens = Tokens.of(
        Texts(_translate_bytes(texts.data, _NORMALIZATION_TABLE), texts.offsets)
    )
    window_starts, windows = tokens.fingerprints.windows(overlap)
    is_trigger = windows.hashes <= np.iinfo(np.uint64).max // chunk_tokens
    is_trigger[windows.offsets[:-1]] = is_trigger[windows.offsets[1:] - 1] = True
    triggers = window_starts[is_trigger]
    text_ids = segment_ids(windows.offsets)[is_trigger]
    opening_idx = np.flatnonzero(text_ids[:-1] == text_ids[1:])
    starts = tokens.starts[triggers[opening_idx]]
    lengths = tokens.ends[triggers[opening_idx + 1] + overlap - 1] - starts
    return text_ids[opening_idx], Texts(
        tokens.data[ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)
