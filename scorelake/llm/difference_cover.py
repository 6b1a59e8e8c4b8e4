"""Blockwise suffix sorting to a fixed depth, using a difference-cover sample (Kärkkäinen 2007)."""

from collections.abc import Iterator

import numpy as np

from scorelake.llm.arrays import run_start_mask, read_unaligned

# A minimum difference cover modulo 32: every residue is the difference of two of its members.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)
SUFFIXES_PER_BUCKET = 1 << 16

# For two positions modulo the period, the shift that moves both into the sample.
_SHIFT_TABLE = np.array(
    [
        [
            min(
                (residue - i) % PERIOD
                for residue in COVER
                if (j + residue - i) % PERIOD in COVER
            )
            for j in range(PERIOD)
        ]
        for i in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def iter_sorted_buckets(
    data: np.ndarray,
    suffixes: np.ndarray,
    depth: int,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of the positions in ``suffixes``, sorted by their first ``depth`` bytes, bucket by bucket.

    Each bucket comes with a mask of the suffixes that equal their predecessor up to that depth. Only the cover sample's
    ranks and one bucket are held in memory at a time. Every suffix must be at least ``depth`` bytes long.
    """
    words = read_unaligned(data, ">u4", 2 * PERIOD)
    sample_depth = (depth - PERIOD + 1) // PERIOD * PERIOD
    sample_ranks = (
        _rank_sampled_suffixes(words, len(data), sample_depth)
        if sample_depth > 0
        else None
    )
    prefixes = words[suffixes].astype(np.uint32) >> 8 * max(4 - depth, 0)
    buckets = np.searchsorted(
        np.sort(prefixes)[bucket_suffixes::bucket_suffixes], prefixes
    )
    for bucket in np.flatnonzero(np.bincount(buckets)):
        positions = suffixes[buckets == bucket]
        order, tied = _sort_by_prefix(
            words, positions, depth if sample_ranks is None else PERIOD
        )
        if sample_ranks is not None:
            _break_ties(
                order, tied, positions, words, sample_ranks, sample_depth, depth
            )
        yield positions[order.items], ~run_start_mask(order.groups)


class _PartialSort:
    """State of a partial sort: the item in each slot and the first slot of its tie group."""

    def __init__(self, count: int):
        self.items = np.arange(count)
        self.groups = np.zeros(count, np.int64)

    def refine(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the complete tie groups in ``slots`` by 32-bit ``keys`` and return the slots that remain tied."""
        keys = self.groups[slots] << 32 | keys
        permutation = np.argsort(keys)
        is_group_start = run_start_mask(keys[permutation])
        self.items[slots] = self.items[slots[permutation]]
        self.groups[slots] = np.maximum.accumulate(slots * is_group_start)
        return slots[~(is_group_start & np.roll(is_group_start, -1))]

    def ranks(self) -> np.ndarray:
        ranks = np.empty_like(self.groups)
        ranks[self.items] = self.groups
        return ranks


def _sort_by_prefix(
    words: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[_PartialSort, np.ndarray]:
    order = _PartialSort(len(positions))
    tied = np.arange(len(positions))
    for offset in range(0, depth, 4):
        keys = words[positions[order.items[tied]] + offset].astype(np.int64)
        tied = order.refine(tied, keys >> 8 * max(offset + 4 - depth, 0))
    return order, tied


def _rank_sampled_suffixes(
    words: np.ndarray, size: int, sample_depth: int
) -> np.ndarray:
    """Rank the sampled suffixes by their first ``sample_depth`` bytes.

    Prefix doubling works here because a sampled position plus a multiple of the period is also in the sample.
    """
    positions = (np.arange(0, size, PERIOD)[:, None] + COVER).ravel()
    (order, tied), sorted_depth = _sort_by_prefix(words, positions, PERIOD), PERIOD
    while sorted_depth < sample_depth:
        step = min(sorted_depth, sample_depth - sorted_depth)
        shifted_items = order.items[tied] + step // PERIOD * len(COVER)
        tied = order.refine(tied, order.ranks().take(shifted_items, mode="clip"))
        sorted_depth = sorted_depth + step
    return order.ranks()


def _break_ties(
    order: _PartialSort,
    tied: np.ndarray,
    positions: np.ndarray,
    words: np.ndarray,
    sample_ranks: np.ndarray,
    sample_depth: int,
    depth: int,
) -> None:
    """Quicksort all groups tied on their first ``PERIOD`` bytes at once. A comparison is two rank lookups at any depth."""

    def get_rank(position: np.ndarray) -> np.ndarray:
        return sample_ranks[
            position // PERIOD * len(COVER) + _COVER_INDEX[position % PERIOD]
        ]

    tail_ranks = np.zeros(len(positions), np.int64)
    resolved = np.zeros(len(positions), bool)
    tail_ranks[order.items[tied]] = _sort_by_prefix(
        words, positions[order.items[tied]] + sample_depth, depth - sample_depth
    )[0].ranks()
    while len(tied):
        groups = order.groups[tied]
        items = order.items[tied]
        pivots = order.items[groups + np.bincount(groups)[groups] // 2]
        item_positions = positions[items]
        pivot_positions = positions[pivots]
        shift = _SHIFT_TABLE[item_positions % PERIOD, pivot_positions % PERIOD]
        rank_diff = get_rank(item_positions + shift) - get_rank(pivot_positions + shift)
        comparison = np.sign(
            np.where(rank_diff != 0, rank_diff, tail_ranks[items] - tail_ranks[pivots])
        )
        resolved[items] = comparison == 0
        tied = order.refine(tied, comparison + 1)
        tied = tied[~resolved[order.items[tied]]]
