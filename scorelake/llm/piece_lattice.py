"""Forward-filtering backward-sampling over the lattice of a SentencePiece vocabulary (Kudo 2018), in NumPy.

The lattice splits into independent segments wherever no piece spans two adjacent bytes. The forward pass runs once per
distinct segment in a batch, and all its occurrences are then sampled together, each with its own random numbers.
"""

from itertools import pairwise
from math import exp, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
)

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_PIECE_BITS = 24
_DRAW_BITS = 30
# Too few segments exceed this length to benefit from vectorization, so beyond it each is processed arc by arc.
_LONG_SEGMENT = 48
# The offset in the Zipf-Mandelbrot law that turns a merge rank into a probability.
_RANK_OFFSET = 10


class _Lattice(NamedTuple):
    """Lattice arcs grouped by end node. The node after ``depth`` bytes of a segment is ``levels[depth] + place``."""

    levels: np.ndarray
    place: np.ndarray
    first_arc: np.ndarray
    piece: np.ndarray
    source: np.ndarray
    limit: np.ndarray

    def draw(
        self, node: np.ndarray, stream: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Sample one arc per node: the first whose ``limit`` exceeds the stream's random number at ``position``."""
        random_values = (
            mix64(stream + position.view(np.uint64) * GOLDEN_RATIO_64)
            >> 64 - _DRAW_BITS
        ).view(np.int64)
        arc = self.first_arc[node]
        active = np.flatnonzero(self.limit[arc] <= random_values)
        while len(active):
            arc[active] += 1
            active = active[self.limit[arc[active]] <= random_values[active]]
        return arc


class PieceModel:
    """The pieces of a SentencePiece model with byte fallback, as bytes, with their log probabilities.

    Unigram models store these directly; for BPE models they are derived from merge ranks by Zipf's law. Encoding is
    lossless: texts are not normalised, and characters without a piece, including a literal U+2581, fall back to bytes.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(len(model))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(int(piece_id)) for piece_id in self.byte_ids):
            raise ValueError("Lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self.pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode(): piece_id
            for piece_id in normal_ids
        }
        bytes_by_id = {piece_id: piece for piece, piece_id in self.pieces.items()}
        bytes_by_id |= {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self._spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self._lengths = np.diff(Texts.of(self._spellings).offsets)
        self._is_character = np.array(
            [len(model.id_to_piece(piece_id)) == 1 for piece_id in ids]
        )
        self.adds_blank = model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER)
        scores = _log_probabilities(
            np.array([model.get_score(piece_id) for piece_id in normal_ids])
        )
        self.log_probability = np.full(len(ids), scores.min())
        self.log_probability[normal_ids] = scores
        self._index_pieces()

    def _index_pieces(self) -> None:
        """Build a trie in which edge ``n`` leads to node ``n + 1``, and mark the byte pairs that some piece spans."""
        edges, piece_by_node = {}, {}
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[:, 0x80:0xC0] = True
        for piece, piece_id in self.pieces.items():
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            piece_by_node[node] = piece_id
            for pair in zip(piece, piece[1:]):
                self._spanned[pair] = True
        self._edges = pd.Index(list(edges))
        self._piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )

    def sample(
        self, texts: Texts, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample segmentations in proportion to ``probability ** alpha``, returning piece ids and per-text offsets.

        Each random draw depends only on the text's 64-bit seed and the position in that text.
        """
        data, offsets = self._with_blanks(texts)
        if not len(data):
            return np.empty(0, np.int32), offsets
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = Texts(data, bounds).to_arrow().dictionary_encode()
        lattice = self._filter(Texts.of(segments.dictionary), alpha)

        sampled_ids = np.full(len(data) + 1, -1, np.int32)
        lengths = np.diff(bounds)
        ranks = lattice.place[segments.indices.to_numpy()]
        segments_per_text = np.diff(np.searchsorted(bounds, offsets))
        streams = np.repeat(
            mix64(seeds) - offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64,
            segments_per_text,
        )
        for long_idx in np.flatnonzero(lengths > _LONG_SEGMENT):
            depths = np.arange(lengths[long_idx] + 1)
            arc = lattice.draw(
                lattice.levels[depths] + ranks[long_idx],
                streams[long_idx],
                bounds[long_idx] + depths,
            )
            path = _backtrack(self._lengths[lattice.piece[arc]].tolist())
            sampled_ids[bounds[long_idx] + path] = lattice.piece[arc[path]]
        short_idx = np.flatnonzero(lengths <= _LONG_SEGMENT)
        node = lattice.levels[lengths[short_idx]] + ranks[short_idx]
        end = bounds[short_idx + 1]
        stream = streams[short_idx]
        while len(node):
            arc = lattice.draw(node, stream, end)
            sampled_ids[end] = piece = lattice.piece[arc]
            node = lattice.source[arc]
            active = np.flatnonzero(node >= len(lattice.place))
            node = node[active]
            end = end[active] - self._lengths[piece[active]]
            stream = stream[active]
        ends = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids[ends], np.searchsorted(ends, offsets, "right")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Decode each sequence of piece ids to bytes. Control ids produce no output."""
        data, piece_offsets = Texts.of(self._spellings.take(ids))
        offsets = piece_offsets[offsets]
        has_dummy_prefix = np.diff(offsets) > 0
        has_dummy_prefix[has_dummy_prefix] = self.adds_blank & (
            data[offsets[:-1][has_dummy_prefix]] == 0x20
        )
        return Texts(
            np.delete(data, offsets[:-1][has_dummy_prefix]),
            offsets - lengths_to_offsets(has_dummy_prefix),
        )

    def _with_blanks(self, texts: Texts) -> Texts:
        needs_prefix = (np.diff(texts.offsets) > 0) & self.adds_blank
        return Texts(
            np.insert(texts.data, texts.offsets[:-1][needs_prefix], 0x20),
            texts.offsets + lengths_to_offsets(needs_prefix),
        )

    def _arcs(self, segments: Texts, node_after: np.ndarray) -> np.ndarray:
        """Return a sorted array of all piece matches, packed as end node (high bits) and piece id (low bits)."""
        data = segments.data
        is_interior = np.ones(len(data) + 1, bool)
        is_covered = np.zeros(len(data), bool)
        is_interior[segments.offsets] = False
        position = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        arcs = []
        while len(position):
            node = self._edges.get_indexer(node << 8 | data[position]) + 1
            piece = self._piece_at[node]
            matches = np.flatnonzero(piece >= 0)
            match_ends = position[matches]
            piece = piece[matches]
            arcs.append(node_after[match_ends] << _PIECE_BITS | piece)
            char_ends = match_ends[self._is_character[piece]]
            is_covered[
                ranges(char_ends + 1 - len(arcs), np.full(len(char_ends), len(arcs)))
            ] = True
            active = np.flatnonzero((node > 0) & is_interior[position + 1])
            position = position[active] + 1
            node = node[active]
        arcs.append(
            node_after[~is_covered] << _PIECE_BITS | self.byte_ids[data[~is_covered]]
        )
        arcs = np.concatenate(arcs)
        arcs.sort()
        return arcs

    def _filter(self, segments: Texts, alpha: float) -> _Lattice:
        """Run the forward pass one depth at a time. Segments are ranked longest first, so each depth is contiguous."""
        lengths = np.diff(segments.offsets)
        segment = segment_ids(segments.offsets)
        ranks = np.argsort(np.argsort(-lengths))
        levels = lengths_to_offsets(np.cumsum(np.bincount(lengths)[::-1])[::-1])
        arcs = self._arcs(
            segments,
            levels[np.arange(len(segment)) - segments.offsets[segment] + 1]
            + ranks[segment],
        )
        arc_offsets = np.searchsorted(arcs, levels << _PIECE_BITS)
        weights = alpha * self.log_probability
        forward = np.zeros(levels[-1])
        first_arc = np.zeros(levels[-1], np.int64)
        lattice = _Lattice(
            levels, ranks, first_arc, *(np.empty(len(arcs), np.int32) for _ in range(3))
        )
        for depth, (start, stop) in enumerate(
            pairwise([*arc_offsets[: _LONG_SEGMENT + 2], len(arcs)])
        ):
            if start == stop:
                continue
            end = arcs[start:stop] >> _PIECE_BITS
            piece = arcs[start:stop] & (1 << _PIECE_BITS) - 1
            level = (
                depth
                if depth <= _LONG_SEGMENT
                else np.searchsorted(levels, end, "right") - 1
            )
            source = end - levels[level] + levels[level - self._lengths[piece]]
            if depth > _LONG_SEGMENT:
                forward = _forward_by_arc(forward, end, source, weights[piece])
            runs = run_offsets(end)
            node = end[runs[:-1]]
            forward[node], lattice.limit[start:stop] = _normalise_scores(
                forward[source] + weights[piece], runs
            )
            first_arc[node], lattice.piece[start:stop], lattice.source[start:stop] = (
                start + runs[:-1],
                piece,
                source,
            )
        return lattice


def _normalise_scores(
    scores: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp of each run, and each score's cumulative probability within its run in fixed point."""
    starts, run_ids = runs[:-1], segment_ids(runs)
    max_scores = np.maximum.reduceat(scores, starts)
    mass = np.exp(scores - max_scores[run_ids])
    total = np.bincount(run_ids, mass)
    cdf = lengths_to_offsets(
        (mass / total[run_ids] * (1 << _DRAW_BITS)).astype(np.int64)
    )
    cdf = cdf[1:] - cdf[starts][run_ids]
    cdf[runs[1:] - 1] = 1 << _DRAW_BITS
    return max_scores + np.log(total), cdf


def _forward_by_arc(
    forward: np.ndarray, ends: np.ndarray, sources: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    forward[ends] = -np.inf
    forward_view = memoryview(forward)
    for end, source, weight in zip(
        memoryview(ends), memoryview(sources), memoryview(weights)
    ):
        node_score = forward_view[end]
        arc_score = forward_view[source] + weight
        forward_view[end] = max(node_score, arc_score) + log1p(
            exp(-abs(node_score - arc_score))
        )
    return forward


def _backtrack(piece_lengths: list[int]) -> np.ndarray:
    path, position = [], len(piece_lengths) - 1
    while position:
        path.append(position)
        position -= piece_lengths[position]
    return np.array(path)


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != np.rint(scores)).any():
        return scores
    zipf_weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + _RANK_OFFSET)
    return np.log(zipf_weights / zipf_weights.sum())
