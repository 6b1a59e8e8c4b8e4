"""Voronoi partitioning by Jaccard distance, and an exact recursive similarity join for a region that fits in a task."""

import numpy as np

from scorelake.llm.arrays import lengths_to_offsets, ranges

NUM_PIVOTS = 8
# Pads the distance bounds to absorb floating-point error. Matches themselves are decided with integer arithmetic.
_TOLERANCE = 1e-9


def assign_voronoi_cells(distances: np.ndarray, percent: int) -> np.ndarray:
    """Build a document-by-cell membership mask from pivot distances, such that every matching pair shares a cell.

    A document's home cell is that of its nearest pivot, or a final outlier cell if no pivot is within twice the join
    radius. By the triangle inequality, a document with a match in pivot p's cell is at most two radii farther from p
    than from its nearest pivot, and at most one radius beyond p's cell radius. Each document is replicated to the
    lower-numbered cells within those bounds.
    """
    num_docs, num_pivots = distances.shape
    radius = 1 - percent / 100
    cell_radius = 2 * radius
    min_distances = distances.min(axis=1)
    home_cells = np.where(
        min_distances <= cell_radius, distances.argmin(axis=1), num_pivots
    )
    bounds = np.minimum(min_distances + 2 * radius, cell_radius + radius) + _TOLERANCE
    membership = np.zeros((num_docs, num_pivots + 1), bool)
    membership[:, :num_pivots] = (distances <= bounds[:, None]) & (
        np.arange(num_pivots) < home_cells[:, None]
    )
    membership[np.arange(num_docs), home_cells] = True
    return membership


class Region:
    """Non-empty shingle sets stored contiguously. ``leaders`` maps each to the first set in its known component."""

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        percent: int,
    ):
        unique_shingles, self._codes = np.unique(shingles, return_inverse=True)
        self._held = np.zeros(len(unique_shingles), np.int32)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._percent = percent
        _, first_idx, label_idx = np.unique(
            labels, return_index=True, return_inverse=True
        )
        self.leaders = first_idx[label_idx]

    def join(self, is_inner: np.ndarray) -> None:
        """Merge the components of all matching pairs, assuming each pair has at least one set flagged in ``is_inner``.

        Sets already in the same component are not compared, so a large cluster of duplicates needs only a few pivots
        rather than an all-pairs comparison.
        """
        stack = [np.arange(len(self.leaders))]
        while stack:
            members = stack.pop()
            pivots = self._pivots(members, is_inner)
            if not len(pivots):
                continue
            distances = self.measure(members, members[pivots])
            is_remaining = distances.all(axis=1)
            members = members[is_remaining]
            if len(self._pivots(members, is_inner)):
                cells = [
                    members[cell]
                    for cell in assign_voronoi_cells(
                        distances[is_remaining], self._percent
                    ).T
                ]
                stack += (
                    cells
                    if sum(len(cell) ** 2 for cell in cells) < len(members) ** 2
                    else [members]
                )

    def measure(self, members: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return member-to-pivot Jaccard distances, and merge members that match a pivot into its component."""
        sizes = self._sizes[members]
        codes = self._codes[ranges(self._starts[members], sizes)]
        starts = lengths_to_offsets(sizes)[:-1]
        distances = np.empty((len(members), len(pivots)))
        for column, pivot in enumerate(pivots):
            pivot_codes = self._codes[self._starts[pivot] :][: self._sizes[pivot]]
            self._held[pivot_codes] = 1
            intersection_sizes = np.add.reduceat(
                self._held[codes], starts, dtype=np.int64
            )
            self._held[pivot_codes] = 0
            union_sizes = sizes + len(pivot_codes) - intersection_sizes
            distances[:, column] = 1 - intersection_sizes / union_sizes
            is_connected = np.zeros(len(self.leaders), bool)
            is_connected[
                self.leaders[
                    members[100 * intersection_sizes >= self._percent * union_sizes]
                ]
            ] = True
            self.leaders[is_connected[self.leaders]] = is_connected.argmax()
        return distances

    def _pivots(self, members: np.ndarray, is_inner: np.ndarray) -> np.ndarray:
        """Return the positions of the next pivots, taken from the smaller of two vertex covers of the missing edges."""
        if len(members) < 2:
            return members[:0]
        leaders = self.leaders[members]
        outside_largest_component = np.flatnonzero(
            leaders != np.bincount(leaders).argmax()
        )
        return min(
            outside_largest_component, np.flatnonzero(is_inner[members]), key=len
        )[:NUM_PIVOTS]
