"""Bitmap filter that prunes most candidate pairs without comparing full shingle sets (Sandes et al. 2020).

Each shingle toggles one signature bit. Two signatures can differ only at bits toggled by a shingle unique to one set,
so their Hamming distance is a lower bound on the size of the symmetric difference and there are no false negatives.
"""

import numpy as np

from scorelake.llm.arrays import Texts, lengths_to_offsets, segment_ids, ranges


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> Texts:
    """Compute a bitmap signature per set. Widths are powers of two, with 2-4 bits per shingle and a 64-bit minimum."""
    widths = np.maximum(
        2 << np.ceil(np.log2(np.maximum(np.diff(offsets), 1))).astype(np.int64), 64
    )
    bit_offsets = lengths_to_offsets(widths)
    set_ids = segment_ids(offsets)
    bits = np.zeros(bit_offsets[-1], np.uint8)
    np.add.at(bits, bit_offsets[set_ids] + (shingles & widths[set_ids] - 1), 1)
    return Texts(np.packbits(bits & 1), bit_offsets // 8)


def find_candidate_components(
    signatures: Texts,
    set_sizes: np.ndarray,
    labels: np.ndarray,
    is_probe: np.ndarray,
    threshold_percent: int,
) -> np.ndarray:
    """Return, for each set, the smallest set index in its connected component of candidate pairs.

    A candidate pair is a probe set and a set with a different label whose signatures pass the bitmap filter.
    """
    words = signatures.data.view(np.uint64)
    starts = signatures.offsets[:-1] // 8
    widths = np.diff(signatures.offsets) // 8
    component_ids = np.arange(len(set_sizes))
    for width in np.unique(widths):
        # XOR-folding a wider signature gives the signature its set would have at this width.
        eligible = np.flatnonzero(
            (widths >= width)
            & (threshold_percent * set_sizes <= 100 * set_sizes[widths == width].max())
        )
        chunks = words[ranges(starts[eligible], widths[eligible])].reshape(-1, width)
        folded = np.bitwise_xor.reduceat(
            chunks, lengths_to_offsets(widths[eligible] // width)[:-1]
        )
        eligible_sizes = set_sizes[eligible]
        eligible_labels = labels[eligible]
        is_native_width = widths[eligible] == width
        for probe in np.flatnonzero(is_probe[eligible]):
            min_difference = np.maximum(
                np.bitwise_count(folded ^ folded[probe]).sum(axis=1, dtype=np.int64),
                abs(eligible_sizes - eligible_sizes[probe]),
            )
            passes_filter = (100 + threshold_percent) * min_difference <= (
                100 - threshold_percent
            ) * (eligible_sizes + eligible_sizes[probe])
            matched_components = component_ids[
                eligible[
                    passes_filter
                    & (eligible_labels != eligible_labels[probe])
                    & (is_native_width | is_native_width[probe])
                ]
            ]
            if (matched_components != component_ids[eligible[probe]]).any():
                matched_components = np.append(
                    matched_components, component_ids[eligible[probe]]
                )
                component_ids[
                    np.isin(component_ids, matched_components, kind="table")
                ] = matched_components.min()
    return component_ids
