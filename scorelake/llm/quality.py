"""Quality filtering: repetition and symbol counts, and a likelihood ratio of trusted text against the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams (Xie et al. 2023). A document's score is the
mean log ratio of its n-grams, so it is independent of length and one fixed threshold applies to every document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.arrays import Texts
from scorelake.llm.frames import (
    byte_offsets,
    restore_input_columns,
    stash_input_columns,
    slice_batches,
    text_bytes,
)
from scorelake.llm.words import Words, is_space, split_words

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
# In nats per n-gram: drop a document if its typical n-gram is 20% less likely in trusted text than in the corpus.
DEFAULT_THRESHOLD = -0.22

# Weights are fixed-point integers with this many units per nat, so that scores do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20
_SLICE_BYTES = 1 << 18
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Tokens are runs of letters, digits and non-ASCII characters (1), or runs of punctuation (2).
_TOKEN_KINDS = bytes(
    0 if bytes([b]).isspace() else 1 if bytes([b]).isalnum() or b > 127 else 2
    for b in range(256)
)
_SYMBOL_FLAGS = bytes(byte in SYMBOLS for byte in range(256))


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The log ratio of trusted to raw probability for each hash bucket."""

    weights: np.ndarray


def fit_quality_model(
    trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 17, prior: float = 3.0
) -> QualityModel:
    """Fit a model on the n-gram counts of both DataFrames. Only the per-bucket totals are collected to the driver.

    Each bucket is smoothed with ``prior`` trusted n-grams and a proportional number of raw ones, which downweights rare
    n-grams. If either input has no words, all weights are 0 and only the count-based rules apply.
    """
    trusted_counts = _count_ngrams_by_bucket(trusted, buckets)
    raw_counts = _count_ngrams_by_bucket(raw, buckets)
    if not trusted_counts.any() or not raw_counts.any():
        return QualityModel(np.zeros(buckets, np.int32))
    expected = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return QualityModel(
        np.rint(
            _FIXED_POINT_SCALE * np.log((trusted_counts + prior) / (expected + prior))
        ).astype(np.int32)
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add count metrics, ``base_failed``, ``score`` and ``kept`` to every row of ``docs``, without a shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    eight-word windows that repeat within the text). ``base_failed`` flags too few words or too much repetition. Any
    other document is kept if its score is greater than or equal to ``threshold``.

    Null and empty texts fail with zero counts and score, and long texts are not truncated. Rows are evaluated
    independently, so duplicate rows get the same result and nulls in other columns have no effect. Input columns that
    share a name with an output column are overwritten, and empty input produces an empty result.
    """

    @F.arrow_udf(
        f"struct<{', '.join(f'{name}: long' for name in _COUNT_COLUMNS)}, score: double>"
    )
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        batch_ranges = arrays.iter_batch_ranges(byte_offsets(texts), _SLICE_BYTES)
        return pa.concat_arrays(
            [_compute_metrics(texts[start:stop], model) for start, stop in batch_ranges]
        )

    metrics_df = stash_input_columns(docs, measured=compute_batch_metrics(text_bytes()))
    metrics = {name: F.col("measured")[name] for name in (*_COUNT_COLUMNS, "score")}
    failed = (metrics["n_words"] < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return restore_input_columns(
        metrics_df,
        docs,
        **metrics,
        base_failed=failed,
        kept=~failed & (metrics["score"] >= threshold),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    return restore_input_columns(
        evaluate_quality(
            stash_input_columns(docs, text=F.col("text")), model, threshold
        ).filter("kept"),
        docs,
    )


def _extract_ngrams(texts: Texts) -> tuple[Words, Words]:
    tokens = split_words(
        texts, np.frombuffer(texts.data.tobytes().translate(_TOKEN_KINDS), np.uint8)
    )
    return tokens, tokens.windows(2)[1]


def _hash_to_buckets(ngrams: Words, buckets: int) -> np.ndarray:
    return ((ngrams.hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            for ngrams in _extract_ngrams(Texts.of(batch["text"])):
                np.add.at(counts, _hash_to_buckets(ngrams, buckets), 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    partition_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    bucket_counts = (
        partition_counts.groupBy("bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    totals = np.zeros(buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["ngrams"].to_numpy()
    return totals


def _compute_metrics(column: pa.Array, model: QualityModel) -> pa.StructArray:
    data, offsets = texts = Texts.of(column)
    words = split_words(texts)
    ngrams_by_order = _extract_ngrams(texts)
    weight_sums = sum(
        arrays.segment_sums(
            model.weights[_hash_to_buckets(ngrams, len(model.weights))], ngrams.offsets
        )
        for ngrams in ngrams_by_order
    )
    metrics = [
        np.diff(words.offsets),
        np.diff(offsets)
        - arrays.counts(is_space(data) | (data & 0xC0 == 0x80), offsets),
        arrays.counts(
            np.frombuffer(data.tobytes().translate(_SYMBOL_FLAGS), bool), offsets
        ),
        np.array(
            [_count_duplicate_lines(text) for text in column.to_pylist()], np.int64
        ),
        _count_repeated_words(words),
        weight_sums
        / _FIXED_POINT_SCALE
        / np.maximum(sum(np.diff(ngrams.offsets) for ngrams in ngrams_by_order), 1),
    ]
    return pa.StructArray.from_arrays(metrics, [*_COUNT_COLUMNS, "score"])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, windows = words.windows(REPEAT_WINDOW_WORDS)
    keys = windows.hashes + arrays.segment_ids(windows.offsets).view(np.uint64)
    order = np.argsort(keys)
    is_duplicate = ~arrays.run_start_mask(keys[order])
    repeat_starts = starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    return arrays.counts(
        arrays.coverage_mask(
            len(words.hashes), repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS
        ),
        words.offsets,
    )
