"""Language-agnostic text statistics that distinguish prose from lists, markup, all-caps and repetitive text."""

import string

import numpy as np

from scorelake.llm.arrays import (
    Texts,
    run_start_mask,
    counts,
    segment_ids,
    run_offsets,
    find_nonzero_runs,
    segment_sums,
)
from scorelake.llm.words import Words, hash_spans, is_space

# Each byte class yields one statistic: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "white_space": string.whitespace.encode(),
    "stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~+",
    "markup": b"|<>{}[]=\\/_",
}
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30
# Word n-gram sizes used for the repetition statistics.
_NGRAM_SIZES = {"words": 1, "pairs": 2, "passages": 8}

STATISTICS = (
    "bytes",
    "byte_entropy",
    *_BYTE_CLASSES,
    "words",
    "word_bytes",
    "short_words",
    "long_words",
    "capitalised_words",
    "bare_words",
    "stuttered_words",
    *(
        f"{metric}_{ngram}"
        for ngram in _NGRAM_SIZES
        for metric in ("repeated", "commonest")
    ),
    "line_bytes",
    "short_lines",
    "finished_lines",
    "repeated_lines",
    "commonest_lines",
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_BYTE_CLASS_MASKS = {
    name: _build_byte_mask(byte_values) for name, byte_values in _BYTE_CLASSES.items()
}
_IS_LETTER = (
    _BYTE_CLASS_MASKS["lower_case"]
    | _BYTE_CLASS_MASKS["upper_case"]
    | _BYTE_CLASS_MASKS["non_ascii"]
)
_ENDS_SENTENCE = _build_byte_mask(b'.!?"')


def compute_text_statistics(texts: Texts) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. All but sizes and entropy are fractions; empty texts get zeros."""
    stats = (
        _compute_byte_stats(texts)
        | _compute_word_stats(texts)
        | _compute_line_stats(texts)
    )
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _compute_byte_stats(texts: Texts) -> dict[str, np.ndarray]:
    sizes = np.diff(texts.offsets)
    byte_counts = np.bincount(
        segment_ids(texts.offsets) << 8 | texts.data, minlength=256 * len(sizes)
    ).reshape(-1, 256)
    probs = byte_counts / np.maximum(sizes, 1)[:, None]
    entropy = -(
        probs * np.log2(probs, out=np.zeros_like(probs), where=byte_counts > 0)
    ).sum(axis=1)
    class_fractions = {
        name: _mean_per_item(byte_counts[:, mask].sum(axis=1), texts.offsets)
        for name, mask in _BYTE_CLASS_MASKS.items()
    }
    return {"bytes": sizes, "byte_entropy": entropy, **class_fractions}


def _compute_word_stats(texts: Texts) -> dict[str, np.ndarray]:
    starts, ends, words = _find_spans(texts, ~is_space(texts.data))
    repeats_previous = ~run_start_mask(words.hashes) & ~run_start_mask(
        segment_ids(words.offsets)
    )
    stats = {
        "words": np.diff(words.offsets),
        "word_bytes": _mean_per_item(
            segment_sums(ends - starts, words.offsets), words.offsets
        ),
        "short_words": _flagged_fraction(ends - starts <= _SHORT_WORD_BYTES, words),
        "long_words": _flagged_fraction(ends - starts >= _LONG_WORD_BYTES, words),
        "capitalised_words": _flagged_fraction(
            _BYTE_CLASS_MASKS["upper_case"][texts.data[starts]], words
        ),
        "bare_words": _flagged_fraction(
            _IS_LETTER[texts.data[starts]] & _IS_LETTER[texts.data[ends - 1]], words
        ),
        "stuttered_words": _flagged_fraction(repeats_previous, words),
    }
    for name, size in _NGRAM_SIZES.items():
        stats |= _compute_repetition_stats(words.windows(size)[1], name)
    return stats


def _compute_line_stats(texts: Texts) -> dict[str, np.ndarray]:
    starts, ends, lines = _find_spans(
        texts, (texts.data != ord("\n")) & (texts.data != ord("\r"))
    )
    return {
        "line_bytes": _mean_per_item(
            segment_sums(ends - starts, lines.offsets), lines.offsets
        ),
        "short_lines": _flagged_fraction(ends - starts <= _SHORT_LINE_BYTES, lines),
        "finished_lines": _flagged_fraction(
            _ENDS_SENTENCE[texts.data[ends - 1]], lines
        ),
        **_compute_repetition_stats(lines, "lines"),
    }


def _find_spans(texts: Texts, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
    starts, ends = find_nonzero_runs(mask, texts.offsets)
    return (
        starts,
        ends,
        Words(
            hash_spans(texts.data, starts, ends), np.searchsorted(starts, texts.offsets)
        ),
    )


def _compute_repetition_stats(items: Words, name: str) -> dict[str, np.ndarray]:
    """Return, per text, the fraction of items that repeat an earlier one and the fraction equal to the most frequent."""
    text_idx = segment_ids(items.offsets)
    index_bits = len(items.offsets).bit_length()
    # Put the text index in the high bits so that sorting keeps items grouped by text.
    runs = run_offsets(
        np.sort(
            text_idx.view(np.uint64) << 64 - index_bits | items.hashes >> index_bits
        )
    )
    max_counts = np.zeros(len(items.offsets) - 1, np.int64)
    np.maximum.at(max_counts, text_idx[runs[:-1]], np.diff(runs))
    duplicate_counts = np.diff(items.offsets - np.searchsorted(runs, items.offsets))
    fractions = (
        _mean_per_item(total, items.offsets) for total in (duplicate_counts, max_counts)
    )
    return dict(zip((f"repeated_{name}", f"commonest_{name}"), fractions))


def _flagged_fraction(flags: np.ndarray, items: Words) -> np.ndarray:
    return _mean_per_item(counts(flags, items.offsets), items.offsets)


def _mean_per_item(totals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.diff(offsets), 1)
