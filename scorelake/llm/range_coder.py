"""A block codec for token ids: range coding driven by an adaptive mixture of order-0, order-1 and order-2 models.

Each block is split into lanes of consecutive ids. Every lane has its own range coder and all lanes run in lockstep, so
one vectorized NumPy operation encodes one id per lane. The lanes share a single model, which is reset for each block.

Layout, little-endian: a CRC-32 of the remaining bytes; the magic bytes ``TKR1``; the id count, the vocabulary size and
the CRC-32 of the ids (32 bits each); each lane's code word count (16 bits); the lanes' code words (32 bits).
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from scorelake.llm.arrays import lengths_to_offsets

MAX_VOCABULARY = 1 << 20

_MAGIC = b"TKR1"
_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_IDS_PER_LANE = 512
_IDS_PER_CACHE_LINE = 16
# The three mixture weights are integers that sum to 2 ** 7.
_WEIGHT_BITS = 7
# Number of hash slots for order-2 contexts. Order-1 contexts are stored after them in the same table.
_BIGRAM_TABLE_SIZE = 1 << 18
# Steps between weight refits and between order-0 table rebuilds. The first is prime to avoid aliasing with periodic ids.
_REFIT_STEPS = 11
_RECOUNT_STEPS = 64
_WORD_BASE = np.uint64(1 << 32)
_LOW_32_MASK = np.uint64((1 << 32) - 1)
_ROW_NUMBERS = np.array([[0], [1]], np.uint8)
_FULL_RANGE = np.uint64((1 << 64) - 1)


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


class _ContextModel:
    """Integer mixture model: p(id) = w0 * frequency(id) + w1 * [order-1 predicts id] + w2 * [order-2 predicts id].

    Each context stores a predicted id and a two-bit confidence counter, updated by majority vote. Weights are selected
    by the two confidences and whether the predictions agree, and are fitted online by expectation-maximisation.
    Two-row arrays hold order 1 and order 2, and 8-bit arithmetic is used wherever the values fit.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._scale = max(vocab_size.bit_length() + 3, 12)
        self.bits = self._scale + _WEIGHT_BITS
        self._counts = np.zeros(vocab_size, np.int64)
        self._credit = np.ones((3, 32), np.int64)
        self._table = np.zeros(_BIGRAM_TABLE_SIZE + vocab_size, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.int64)
        self._contexts[0], self._last = _BIGRAM_TABLE_SIZE, np.zeros(n_lanes, np.uint32)
        self._step, self._uncounted = 0, []
        self._recount()
        self._reweigh()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative frequency and symbol frequency of each lane's id."""
        self._right = self._guesses == ids
        lower_weights, self._hits = self._weights * (self._guesses < ids).view(
            "u1"
        ), self._weights * self._right.view("u1")
        order0 = self._intervals.take(ids, mode="wrap") * self._base
        self._own = order0 & _LOW_32_MASK
        cum_weight = (lower_weights[0] + lower_weights[1]).astype(np.uint64)
        hit_weight = (self._hits[0] + self._hits[1]).astype(np.uint64)
        return (cum_weight << self._scale) + (order0 >> 32), (
            hit_weight << self._scale
        ) + self._own

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``.

        Subtracts the probability mass of the two predictions, then inverts the order-0 CDF.
        """
        if self._inverse is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._inverse = np.repeat(ids, np.diff(self._cumulative))
        second_is_lower = (self._guesses[1] < self._guesses[0]).view("u1")
        preceding_weights = self._weights[::-1] * (second_is_lower ^ _ROW_NUMBERS)
        masses = self._weights.astype(np.int32) << self._scale
        order0_weight = self._base.astype(np.int32)
        starts = order0_weight * self._cumulative.take(self._guesses, mode="wrap") + (
            preceding_weights.astype(np.int32) << self._scale
        )
        mass_below = np.minimum(np.maximum(starts, targets) - starts, masses)
        order0_targets = (targets - mass_below[0] - mass_below[1]) / order0_weight
        return self._inverse.take(order0_targets.astype(np.int64), mode="wrap").astype(
            np.int32
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the model and predict the next ids. ``ids`` must match the preceding ``interval`` call."""
        self._step += 1
        self._vote(ids)
        self._uncounted.append(ids)
        if self._step % _RECOUNT_STEPS == 0 or self._step.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._recount()
        if self._step % _REFIT_STEPS == 0 or self._step < _REFIT_STEPS:
            masses = np.vstack(
                [self._own.view(np.int64), self._hits * float(1 << self._scale)]
            )
            responsibilities = [
                np.bincount(self._state, posterior, 32)
                for posterior in np.floor(256 * masses / masses.sum(axis=0))
            ]
            self._credit += np.array(responsibilities, np.int64) - self._credit // 2
            self._reweigh()
        bigram_hashes = (
            self._last * 40503 + ids.view(np.uint32) * 2654435761 >> 5
        ) & _BIGRAM_TABLE_SIZE - 1
        self._contexts[0], self._contexts[1], self._last = (
            ids + _BIGRAM_TABLE_SIZE,
            bigram_hashes,
            ids.view(np.uint32),
        )
        self._predict()

    def _vote(self, ids: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. A miss at zero confidence replaces the prediction."""
        is_hit = self._right
        has_confidence = self._confidences > 0
        delta = (is_hit & (self._confidences < 3)).view("i1") - (
            has_confidence > is_hit
        ).view("i1")
        self._held += ((ids << 2) - self._held) * (~(has_confidence | is_hit)).astype(
            np.int32
        ) + delta
        self._table[self._contexts.ravel()] = self._held.ravel()

    def _predict(self) -> None:
        self._held = self._table.take(self._contexts, mode="wrap")
        self._guesses, self._confidences = (
            self._held >> 2,
            self._held.astype(np.uint8) & 3,
        )
        predictions_agree = (self._guesses[0] == self._guesses[1]).view("u1")
        self._state = (
            self._confidences[0] * 8 + self._confidences[1] * 2 + predictions_agree
        )
        weight_bytes = b"".join(
            map(self._state.tobytes().translate, self._weights_by_state)
        )
        self._weights = np.frombuffer(weight_bytes, np.uint8).reshape(2, -1)
        self._base = (1 << _WEIGHT_BITS) - self._weights[0] - self._weights[1]

    def _recount(self) -> None:
        total = 1 << self._scale
        vocab_size = len(self._counts)
        smoothed = 64 * self._counts + 1
        frequency = 1 + smoothed * (total - vocab_size) // smoothed.sum()
        frequency[frequency.argmax()] += total - frequency.sum()
        cumulative = lengths_to_offsets(frequency)
        self._cumulative, self._inverse = cumulative.astype(np.int32), None
        self._intervals = (cumulative[:-1] << 32 | frequency).view(np.uint64)

    def _reweigh(self) -> None:
        prediction_weights = (
            self._credit[1:] * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(axis=0) + 1
        )
        self._weights_by_state = [
            row.astype(np.uint8).tobytes().ljust(256) for row in prediction_weights
        ]


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(-(-n_ids // _IDS_PER_LANE), 1)
    return n_lanes, -(-n_ids // n_lanes)


def _iter_columns(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield columns by transposing cache-line-wide tiles, which is several times faster than a full transpose."""
    for start in range(0, matrix.shape[1], _IDS_PER_CACHE_LINE):
        yield from matrix[:, start : start + _IDS_PER_CACHE_LINE].copy().T.copy()


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ids in the range ``[0, vocab_size)`` as a self-contained block."""
    if (
        not 0 < vocab_size <= MAX_VOCABULARY
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocab_size
    ):
        raise ValueError(f"Ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    n_lanes, n_steps = _lane_shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, "<u4")
    padded[: len(ids)] = ids
    model = _ContextModel(vocab_size, n_lanes)
    low, width, carry = (
        np.zeros(n_lanes, np.uint64),
        np.full(n_lanes, _FULL_RANGE),
        np.zeros(n_lanes, bool),
    )
    # Each word stores its carry into the previous word. Carries are propagated once all words have been emitted.
    words, write_positions = np.zeros((n_steps + 2, n_lanes), np.uint64), np.arange(
        n_lanes
    )

    def emit_words(lane_indices: np.ndarray) -> None:
        positions = write_positions[lane_indices]
        lane_low = low[lane_indices]
        words.ravel()[positions] = lane_low >> 32 | carry[lane_indices] * _WORD_BASE
        write_positions[lane_indices], low[lane_indices] = (
            positions + n_lanes,
            lane_low << 32,
        )
        width[lane_indices] <<= 32
        carry[lane_indices] = False

    for column in _iter_columns(padded.view(np.int32).reshape(n_lanes, n_steps)):
        cumulative, frequency = model.interval(column)
        width >>= model.bits
        cumulative *= width
        low += cumulative
        carry |= low < cumulative
        width *= frequency
        emit_words(np.flatnonzero(width < _WORD_BASE))
        model.learn(column)
    emit_words(np.arange(n_lanes))
    emit_words(np.arange(n_lanes))
    word_counts = write_positions // n_lanes
    words = words[: word_counts.max()]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> 32
    code_words = words.T[np.arange(len(words)) < word_counts[:, None]].astype("<u4")
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), vocab_size, zlib.crc32(padded[: len(ids)])
    )
    body = header + word_counts.astype("<u2").tobytes() + code_words.tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 ids. Raises ``CorruptBlockError`` if the block is corrupt."""
    body = memoryview(block)[4:]
    if body[:4] != _MAGIC or zlib.crc32(body).to_bytes(4, "little") != block[:4]:
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum"
        )
    _, n_ids, vocab_size, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    n_lanes, n_steps = _lane_shape(n_ids)
    read_positions = (
        lengths_to_offsets(np.frombuffer(body, "<u2", n_lanes, _HEADER_BYTES))[:-1] + 2
    )
    code_words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + 2 * n_lanes).copy()
    value = code_words[read_positions - 2] * _WORD_BASE | code_words[read_positions - 1]
    width = np.full(n_lanes, _FULL_RANGE)
    model = _ContextModel(vocab_size, n_lanes)
    columns = np.empty((n_steps, n_lanes), "<u4")
    for step in range(n_steps):
        width >>= model.bits
        columns[step] = column = model.find((value // width).astype(np.int32))
        cumulative, frequency = model.interval(column)
        value -= cumulative * width
        width *= frequency
        lane_indices = np.flatnonzero(width < _WORD_BASE)
        positions = read_positions[lane_indices]
        value[lane_indices], read_positions[lane_indices] = (
            value[lane_indices] << 32 | code_words[positions],
            positions + 1,
        )
        width[lane_indices] <<= 32
        model.learn(column)
    ids = columns.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum")
    return ids
