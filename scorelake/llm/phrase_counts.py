"""Exact counts of all frequent phrases, computed from the dictionary of a prefix-free parse.

Each distinct chunk is read once and its phrases are weighted by the chunk's frequency. Nearly all phrases are rare,
and shuffling their text would move many times the corpus size, so fingerprints are counted first as a prefilter.
Hash collisions can only overestimate a count, and the remaining candidates are then counted exactly by their text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    mix64,
    lengths_to_offsets,
    segment_ids,
)
from scorelake.llm.blocks import (
    BLOCK_BYTES,
    count_row_keys,
    frequency_classes,
    min_frequency_class,
)
from scorelake.llm.frames import ScratchSpace, slice_batches, stage
from scorelake.llm.prefix_free import CHUNK_TOKENS, Tokens, build_chunk_dictionary

_COUNTS_SCHEMA = "lang string, phrase binary, n_words int, occurrences long"


@dataclass(frozen=True)
class PhraseCountConfig:
    """Phrase limits: at most ``max_words`` words, at least ``min_count`` occurrences. Sizes affect only performance."""

    max_words: int = 4
    min_count: int = 30
    chunk_tokens: int = CHUNK_TOKENS
    block_bytes: int = BLOCK_BYTES


def count_phrases(
    docs: DataFrame, config: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang`` with its ``n_words`` and ``occurrences``, including overlaps.

    Words are split on spaces and tabs, and A-Z is lowercased. Phrases never span a line break or any of
    ``.,;:!?``. Single words count as phrases, and the empty phrase occurs once per word. A null language becomes
    ``und``; null or empty texts have no words, and long texts are not truncated. Duplicate rows are each
    counted, other columns are ignored, and empty input produces an empty result.
    """
    overlap = config.max_words - 1
    min_class = min_frequency_class(config.min_count)

    def count_block(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        return _ChunkPhrases(block, overlap).counts(
            frequency_classes(key_counts) >= min_class
        )

    with ScratchSpace(docs.sparkSession) as scratch:
        blocks = scratch.stage(
            _pack(
                build_chunk_dictionary(docs, overlap, config.chunk_tokens),
                config.block_bytes,
            )
        )
        key_counts = count_row_keys(
            blocks,
            lambda block: _ChunkPhrases(block, overlap).fingerprint_counts(),
            scratch,
        )
        cogrouped = blocks.groupBy("block").cogroup(
            key_counts.withColumnRenamed("block", "asker").groupBy("asker")
        )
        phrases = cogrouped.applyInArrow(count_block, _COUNTS_SCHEMA).groupBy(
            "lang", "phrase", "n_words"
        )
        counts = phrases.agg(F.sum("occurrences").alias("occurrences"))
        frequent_phrases = counts.filter(F.col("occurrences") >= config.min_count)
        return stage(
            frequent_phrases.withColumn("phrase", F.col("phrase").cast("string"))
        )


def _pack(dictionary: DataFrame, block_bytes: int) -> DataFrame:
    """Serialize the chunk dictionary into numbered blocks, each a compressed Arrow IPC stream."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            _coalesce_batches(batches, block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write(batch)
            yield pa.record_batch(
                {"block": [block_id], "data": [sink.getvalue().to_pybytes()]}
            )

    entries = dictionary.selectExpr(
        "lang", "xxhash64(lang) AS seed", "chunk AS text", "frequency"
    )
    return entries.mapInArrow(serialize_blocks, "block long, data binary")


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce the small batches that short rows arrive in into batches of about ``target_bytes``."""
    pending = []
    for batch in slice_batches(batches, max(target_bytes // 4, 1)):
        pending.append(batch)
        if sum(pending_batch.nbytes for pending_batch in pending) >= target_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


class _ChunkPhrases:
    """Extracts and counts the phrases assigned to the chunks of one block."""

    def __init__(self, block: pa.Table | pa.RecordBatch, overlap: int):
        batch = pa.ipc.open_stream(block["data"][0].as_buffer()).read_next_batch()
        self._tokens = Tokens.of(Texts.of(batch["text"]))
        self._starts = self._tokens.phrase_starts(overlap)
        chunk_ids = segment_ids(self._tokens.fingerprints.offsets)
        langs = batch["lang"].dictionary_encode()
        self._lang_names = langs.dictionary
        self._langs = langs.indices.to_numpy()[chunk_ids]
        self._seeds = batch["seed"].to_numpy().view(np.uint64)[chunk_ids]
        self._weights = batch["frequency"].to_numpy()[chunk_ids]

    def fingerprint_counts(self) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = self._fingerprints()
        return keys, np.bincount(
            inverse, self._weights[np.concatenate(self._starts[:-1])]
        )

    def counts(self, prefilter_mask: np.ndarray) -> pa.Table:
        """Count the phrases selected by ``prefilter_mask``, plus maximum-length phrases with no rejected subphrase."""
        *shorter_starts, longest_starts = self._starts
        masks = np.split(
            prefilter_mask[self._fingerprints()[1]],
            lengths_to_offsets(list(map(len, shorter_starts)))[1:-1],
        )
        candidate_starts = [starts[mask] for starts, mask in zip(shorter_starts, masks)]
        is_candidate = np.ones(len(self._weights), bool)
        is_candidate[shorter_starts[-1]] = masks[-1]
        starts_by_length = [
            shorter_starts[0],
            *candidate_starts,
            longest_starts[
                is_candidate[longest_starts] & is_candidate[longest_starts + 1]
            ],
        ]
        words = self._tokens.spelled().dictionary_encode()
        return pa.concat_tables(
            self._count(words, starts, n_words)
            for n_words, starts in enumerate(starts_by_length)
        )

    def _fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints of phrases below the maximum length, and each phrase's index into them."""
        hashes = self._tokens.fingerprints.hashes
        rolling_hashes = self._seeds
        fingerprints = []
        for offset, starts in enumerate(self._starts[:-1]):
            rolling_hashes = (
                rolling_hashes[: len(hashes) - offset] * GOLDEN_RATIO_64
                + hashes[offset:]
            )
            fingerprints.append(mix64(rolling_hashes[starts]))
        return np.unique(np.concatenate(fingerprints), return_inverse=True)

    def _count(
        self, words: pa.DictionaryArray, starts: np.ndarray, n_words: int
    ) -> pa.Table:
        word_columns = {
            str(position): words.indices.to_numpy()[starts + position]
            for position in range(n_words)
        }
        occurrences = pa.table(
            {
                "lang": self._langs[starts],
                **word_columns,
                "weight": self._weights[starts],
            }
        )
        totals = occurrences.group_by(
            ["lang", *word_columns], use_threads=False
        ).aggregate([("weight", "sum")])
        decoded_words = [
            words.dictionary.take(totals[name]) for name in word_columns
        ] or [pa.repeat(b"", len(totals))]
        return pa.table(
            {
                "lang": self._lang_names.take(totals["lang"]),
                "phrase": pc.binary_join_element_wise(*decoded_words, b" "),
                "n_words": np.full(len(totals), n_words, np.int32),
                "occurrences": totals["weight_sum"],
            }
        )
