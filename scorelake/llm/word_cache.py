"""Tokenization with the ``tokenizers`` library, caching token IDs per word when that does not change the output."""

import codecs
import json
import re
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    read_unaligned,
    lengths_to_offsets,
    to_binary_array,
    ranges,
)

# Each task has a direct-mapped word cache of 2 ** 20 32-byte slots, reset once it exceeds _CACHED_IDS token IDs.
_SLOT_BITS = 20
_CACHED_IDS = 1 << 22
# The cache key packs a word's bytes and length into three uint64 values. Words that do not fit are not cached.
_KEY_BYTES = 24
_KEY_MASKS = (
    np.tril(np.full((_KEY_BYTES + 1, _KEY_BYTES), 255, np.uint8), -1)
    .view("<u8")
    .T.copy()
)
# The tokenizers library is fastest on batches of short texts.
_WORDS_PER_TEXT, _TEXTS_PER_CALL = 8, 32
# A byte-level vocabulary maps visible Latin-1 bytes to themselves, and all others to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# Matches words that the pre-tokenizer regex does not split.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Bytes that cannot start a whitespace character: all except ASCII space, control bytes and four UTF-8 lead bytes.
_BEGINS_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class TextEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A standard byte-level BPE never merges across a word's leading space, between a letter and a period or comma, or
    after a single newline, so texts are split at those boundaries. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # Disable the library's own cache: it outlives the tokenizer, so each task would leak megabytes on the worker.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._by_word = _splits_into_words(json.loads(tokenizer_json))
        self._merges_only = Tokenizer(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and each text's offset into it."""
        if not self._by_word:
            token_ids = Texts.of(_encode_texts(self._tokenizer, texts.to_arrow()))
            return token_ids.data.view(np.int32), token_ids.offsets // 4
        word_offsets = _find_word_boundaries(texts)
        starts, counts = self._look_up(Texts(texts.data, word_offsets))
        return (
            self._ids[ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, texts.offsets)],
        )

    def _forget(self) -> None:
        """Reset the cache. Each slot holds a word's key, followed by the offset and count of its tokens in ``_ids``."""
        self._slots, self._ids, self._used = (
            np.zeros((1 << _SLOT_BITS, 4), np.uint64),
            np.empty(0, np.int32),
            0,
        )

    def _look_up(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset into ``_ids`` and its token count, encoding any cache misses."""
        if self._used > _CACHED_IDS:
            self._forget()
        uint64_view = read_unaligned(words.data, "<u8", _KEY_BYTES)
        sizes = np.minimum(np.diff(words.offsets), _KEY_BYTES)
        keys = [
            uint64_view[8 * i :][words.offsets[:-1]] & masks[sizes]
            for i, masks in enumerate(_KEY_MASKS)
        ]
        keys[-1] |= sizes.view(np.uint64) << 56
        slots = (
            (((keys[2] * GOLDEN_RATIO_64) ^ keys[1]) * GOLDEN_RATIO_64 ^ keys[0])
            * GOLDEN_RATIO_64
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        *cached_keys, locations = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_keys[0] != keys[0])
            | (cached_keys[1] != keys[1])
            | (cached_keys[2] != keys[2])
            | (sizes == _KEY_BYTES)
        )
        locations[misses] = self._add(words.to_arrow().take(misses))
        cacheable = misses[sizes[misses] < _KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [column[cacheable] for column in (*keys, locations)]
        )
        return (locations >> 32).view(np.int64), (locations & 0xFFFFFFFF).view(np.int64)

    def _add(self, words: pa.Array) -> np.ndarray:
        """Append the token IDs of the distinct ``words`` to ``_ids``, and return each word's packed offset and count."""
        dict_encoded = words.dictionary_encode()
        token_ids = Texts.of(self._encode_new(dict_encoded.dictionary))
        offsets = self._used + token_ids.offsets // 4
        if offsets[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty(offsets[-1], np.int32)])
        self._ids[self._used : offsets[-1]], self._used = (
            token_ids.data.view(np.int32),
            offsets[-1],
        )
        return (offsets[:-1] << 32 | np.diff(offsets))[dict_encoded.indices.to_numpy()]

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Space-prefixed words are concatenated, and plain ones also skip pre-tokenization."""
        data, offsets = Texts.of(words)
        starts = offsets[:-1]
        has_prefix_space = (
            (np.diff(offsets) > 1)
            & (data[starts] == 0x20)
            & _BEGINS_WORD[data.take(starts + 1, mode="clip")]
        )
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        groups = [
            np.flatnonzero(mask)
            for mask in (is_plain, has_prefix_space & ~is_plain, ~has_prefix_space)
        ]
        token_ids = [
            self._encode_running(
                self._merges_only, words.take(groups[0]), _to_byte_alphabet
            ),
            self._encode_running(self._tokenizer, words.take(groups[1]), bytes.decode),
            _encode_texts(self._tokenizer, words.take(groups[2])),
        ]
        return pa.concat_arrays(token_ids).take(np.argsort(np.concatenate(groups)))

    def _encode_running(
        self, tokenizer: Tokenizer, words: pa.Array, decode: Callable[[bytes], str]
    ) -> pa.Array:
        """Encode words as concatenated text, then split the token IDs by word using each token's byte length."""
        data, offsets = Texts.of(words)
        texts = Texts(
            data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1])
        ).to_arrow()
        token_ids = Texts.of(_encode_texts(tokenizer, texts, decode)).data.view(
            np.int32
        )
        return to_binary_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )


def _to_byte_alphabet(text: bytes) -> str:
    return codecs.charmap_decode(text, "strict", _BYTE_ALPHABET)[0]


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array, decode: Callable[[bytes], str] = bytes.decode
) -> pa.Array:
    """Return each text's token IDs as a binary value of packed int32s."""
    batches = batched(
        map(decode, texts.to_numpy(zero_copy_only=False)), _TEXTS_PER_CALL
    )
    token_ids = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(
            list(batch), add_special_tokens=False
        )
    ]
    offsets = lengths_to_offsets(
        np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    )
    return to_binary_array(
        np.fromiter(chain.from_iterable(token_ids), np.int32, offsets[-1]), offsets
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    data = texts.data
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[spaces] = _BEGINS_WORD[data[spaces + 1]]
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_boundary[newlines + 1] |= (
        _BEGINS_WORD[data[newlines + 1]]
        & (data[newlines - 1] > 0x20)
        & (data[newlines - 1] < 0x80)
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_into_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        # No token may cross a word's leading space (Ġ), unless a no-break space (Âł) precedes it.
        and not any(
            "Ġ" in token.replace("ÂłĠ", "_").lstrip("Ġ") for token in model["vocab"]
        )
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch(r"[<>|\[\]/\w]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
