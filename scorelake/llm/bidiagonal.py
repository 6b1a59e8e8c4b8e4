"""Singular values and right singular vectors of a small square matrix, computed by bidiagonalisation.

Householder reflections reduce the matrix to bidiagonal form (Golub and Kahan 1965), dqds computes the singular values
to high relative accuracy (Fernando and Parlett 1994), and twisted factorisations give the vectors (Dhillon and Parlett
2004). The matrix is never multiplied by its transpose, which would square its condition number.
"""

from math import copysign, sqrt
from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(float).eps)

# Values with a smaller relative gap may share a twist index, so the later one uses a random starting vector.
_TIE_TOLERANCE = 1e-6
# Perturb the shift slightly so that inverse iteration amplifies all vectors of a repeated value equally.
_PERTURBATION_FACTOR = 1 + 64 * EPSILON
_REFINEMENT_STEPS = 3


class Bidiagonal(NamedTuple):
    """An upper bidiagonal matrix B and the right Householder reflectors that produced it."""

    diagonal: np.ndarray
    above: np.ndarray
    reflectors: list[np.ndarray]

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Bidiagonal":
        reduced, reflectors = matrix.astype(float), []
        for i in range(len(reduced)):
            left = _householder_vector(reduced[i:, i])
            reduced[i:, i:] -= np.outer(left, left @ reduced[i:, i:])
            right = _householder_vector(reduced[i, i + 1 :])
            reduced[i:, i + 1 :] -= np.outer(reduced[i:, i + 1 :] @ right, right)
            reflectors.append(right)
        return cls(np.diag(reduced).copy(), np.diag(reduced, 1).copy(), reflectors)

    def squared_singular_values(self) -> np.ndarray:
        """Return all squared singular values in descending order, shifting the qd array until it splits."""
        eigenvalues = []
        pending = [((self.diagonal**2).tolist(), (self.above**2).tolist(), 0.0)]
        while pending:
            q, e, total_shift = pending.pop()
            if not e:
                eigenvalues.append(total_shift + q[0])
            elif min(e) <= EPSILON**2 * total_shift:
                split = e.index(min(e))
                pending += [
                    (q[: split + 1], e[:split], total_shift),
                    (q[split + 1 :], e[split + 1 :], total_shift),
                ]
            else:
                shift = _min_eigenvalue_lower_bound(q, e)
                # The shift is a lower bound, so it can only overshoot through rounding error.
                while (next_qd := _dqds_step(q, e, shift)) is None:
                    shift /= 2
                pending.append((*next_qd, total_shift + shift))
        return np.sort(eigenvalues)[::-1]

    def right_vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return the original matrix's unit right singular vectors as rows.

        ``eigenvalues`` must be the leading positive values of ``squared_singular_values``.
        """
        size = len(self.diagonal)
        rng = np.random.default_rng(0)
        vectors = np.zeros((len(eigenvalues), size))
        for i, eigenvalue in enumerate(eigenvalues):
            factors = _TwistedFactorization(self, eigenvalue * _PERTURBATION_FACTOR)
            prev_vectors = vectors[:i]
            is_tied = (
                i > 0 and eigenvalues[i - 1] - eigenvalue < _TIE_TOLERANCE * eigenvalue
            )
            vector = (
                rng.normal(size=size) if is_tied else np.eye(1, size, factors.twist)[0]
            )
            for _ in range(_REFINEMENT_STEPS):
                vector = factors.solve(vector * eigenvalue)
                vector -= prev_vectors @ vector @ prev_vectors
                vector /= np.linalg.norm(vector)
            vectors[i] = vector
        for i, reflector in reversed(list(enumerate(self.reflectors))):
            vectors[:, i + 1 :] -= np.outer(vectors[:, i + 1 :] @ reflector, reflector)
        return vectors


def _householder_vector(entries: np.ndarray) -> np.ndarray:
    """Return the vector v such that I - vv' zeroes all ``entries`` except the first."""
    if not entries[1:].any():
        return np.zeros(len(entries))
    normal = entries / np.abs(entries).max()
    normal[0] += copysign(np.linalg.norm(normal), normal[0])
    return normal * (sqrt(2) / np.linalg.norm(normal))


def _min_eigenvalue_lower_bound(q: list[float], e: list[float]) -> float:
    """Bound the smallest squared singular value from below by the larger of a Newton step from 0 and Johnson's bound."""
    if min(q) == 0:
        return 0.0
    term = inverse_trace = 0.0
    for q_i, e_prev in zip(q, [0.0, *e]):
        term = (1 + e_prev * term) / q_i
        inverse_trace += term
    off_diagonal = np.sqrt([0.0, *e, 0.0])
    johnson_bound = max(
        float((np.sqrt(q) - (off_diagonal[:-1] + off_diagonal[1:]) / 2).min()), 0.0
    )
    return max(1 / inverse_trace, johnson_bound**2) * (1 - 4 * len(q) * EPSILON)


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Return the qd array with every eigenvalue reduced by ``shift``, or None if one would become negative."""
    next_q, next_e, d = [], [], q[0] - shift
    for q_i, e_prev in zip(q[1:], e):
        if d < 0:
            return None
        pivot = d + e_prev
        next_q.append(pivot)
        next_e.append(q_i * (e_prev / pivot))
        d = q_i * (d / pivot) - shift
    return None if d < 0 else ([*next_q, d], next_e)


class _TwistedFactorization:
    """Factorisation of B'B - shift * I, eliminating from both ends towards ``twist``, the row of the smallest pivot."""

    def __init__(self, matrix: Bidiagonal, shift: float):
        q = matrix.diagonal**2
        e = matrix.above**2
        off_diagonal = matrix.diagonal[:-1] * matrix.above
        tiny = EPSILON * shift
        forward = [-shift]
        backward = [q[-1] - shift]
        for q_i, e_i in zip(q, e):
            forward.append(e_i * forward[-1] / (q_i + forward[-1] or tiny) - shift)
        for q_i, e_i in zip(q[-2::-1], e[::-1]):
            backward.append(q_i * backward[-1] / (e_i + backward[-1] or tiny) - shift)
        forward = np.array(forward)
        backward = np.array(backward[::-1])
        twist_pivots = forward + backward + shift
        twist = self.twist = int(np.abs(twist_pivots).argmin())
        pivots = np.concatenate(
            [
                (q + forward)[:twist],
                [twist_pivots[twist]],
                e[twist:] + backward[twist + 1 :],
            ]
        )
        self._pivots = np.where(pivots == 0, tiny, pivots)
        row_pairs = [(i, i + 1) for i in range(twist)] + [
            (i, i - 1) for i in range(len(q) - 1, twist, -1)
        ]
        self._steps = [
            (outer, inner, off_diagonal[min(outer, inner)] / self._pivots[outer])
            for outer, inner in row_pairs
        ]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        solution = rhs.copy()
        for outer, inner, multiplier in self._steps:
            solution[inner] -= multiplier * solution[outer]
        solution /= self._pivots
        for outer, inner, multiplier in reversed(self._steps):
            solution[outer] -= multiplier * solution[inner]
        return solution
