"""Singular values and right singular vectors of a small square matrix, via bidiagonalisation.

The Gram matrix is never formed, because that would lose half of the significant digits.
See Fernando and Parlett, "Accurate singular values and differential qd algorithms" (1994), and
Dhillon and Parlett, "Orthogonal eigenvectors and relative gaps" (2004).
"""

from typing import NamedTuple

import numpy as np

_EPSILON = float(np.finfo(float).eps)


class Bidiagonal(NamedTuple):
    """The upper bidiagonal factor B of a matrix ``U @ B @ basis.T``, with U and basis orthogonal."""

    diagonal: np.ndarray
    upper: np.ndarray
    basis: np.ndarray


def _compute_householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return ``v`` such that the reflection ``I - v v'`` zeroes all but the vector's first entry."""
    v = vector.copy()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    norm = np.linalg.norm(v)
    return v * (np.sqrt(2) / norm) if norm else v


def bidiagonalise(matrix: np.ndarray) -> Bidiagonal:
    """Bidiagonalise a square matrix with alternating left and right Householder reflections."""
    reduced = np.array(matrix, float)
    basis = np.eye(len(matrix))
    for k in range(len(reduced) - 1):
        v = _compute_householder_vector(reduced[k:, k])
        reduced[k:, k:] -= np.outer(v, v @ reduced[k:, k:])
        v = _compute_householder_vector(reduced[k, k + 1 :])
        for submatrix in (reduced[k:, k + 1 :], basis[:, k + 1 :]):
            submatrix -= np.outer(submatrix @ v, v)
    return Bidiagonal(np.diag(reduced), np.diag(reduced, 1), basis)


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list, list] | None:
    """Return one dqds transform and its pivots, or None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e, pivots = [], [], [q[0] - shift]
    for next_q, off_diag in zip(q[1:], e):
        if pivots[-1] < 0:
            return None
        new_q.append(pivots[-1] + off_diag)
        new_e.append(next_q * (off_diag / new_q[-1]))
        pivots.append(next_q * (pivots[-1] / new_q[-1]) - shift)
    return None if pivots[-1] < 0 else (new_q + pivots[-1:], new_e, pivots)


def _get_candidate_shifts(q: list[float], e: list[float]) -> list[float]:
    """Return candidate shifts, largest first.

    The unshifted pivots give lower and upper bounds on the smallest eigenvalue.
    """
    pivots = _dqds_step(q, e, 0.0)[2]
    upper = min(pivots)
    lower = upper and upper / sum(upper / pivot for pivot in pivots)
    return [(lower + upper) / 2, (7 * lower + upper) / 8, lower, lower / 2, 0.0]


def compute_squared_singular_values(matrix: Bidiagonal) -> np.ndarray:
    """Return all squared singular values in descending order, to nearly full relative precision."""
    eigenvalues = []
    pending = [((matrix.diagonal**2).tolist(), (matrix.upper**2).tolist(), 0.0)]
    while pending:
        q, e, total_shift = pending.pop()
        if not e:
            eigenvalues += [value + total_shift for value in q]
        elif min(e) <= _EPSILON**2 * total_shift:
            split = e.index(min(e))
            pending += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
        else:
            steps = (
                (_dqds_step(q, e, shift), shift)
                for shift in _get_candidate_shifts(q, e)
            )
            pending.append(
                next((*step[:2], total_shift + shift) for step, shift in steps if step)
            )
    return np.sort(eigenvalues)[::-1]


class _TwistedFactorisation:
    """The top-down and bottom-up factorisations of ``B'B - value``, in differential form.

    ``gaps`` holds the pivot magnitude at each twist index, the row where the two meet. The
    eigenvector has a large component where this is smallest, so solving from that row is stable.
    """

    def __init__(self, matrix: Bidiagonal, value: float) -> None:
        q, e = matrix.diagonal**2, matrix.upper**2
        off_diag = matrix.diagonal[:-1] * matrix.upper
        fallback_pivot = _EPSILON * value
        forward = np.full(len(q), -value)
        backward = q - value
        self._lower, self._upper = np.empty((2, len(e)))
        for i in range(len(e)):
            pivot = q[i] + forward[i] or fallback_pivot
            self._lower[i], forward[i + 1] = (
                off_diag[i] / pivot,
                e[i] * forward[i] / pivot - value,
            )
        for i in reversed(range(len(e))):
            pivot = e[i] + backward[i + 1] or fallback_pivot
            self._upper[i], backward[i] = (
                off_diag[i] / pivot,
                q[i] * backward[i + 1] / pivot - value,
            )
        self.gaps = np.abs(forward + backward + value)

    def vector(self, twist_index: int) -> np.ndarray:
        """Return the approximate eigenvector, scaled to be 1 at ``twist_index``."""
        above = np.cumprod(-self._lower[:twist_index][::-1])[::-1]
        return np.concatenate([above, [1.0], np.cumprod(-self._upper[twist_index:])])


def compute_right_singular_vectors(
    matrix: Bidiagonal, squared_values: np.ndarray
) -> np.ndarray:
    """Return the right singular vectors for the leading positive squared singular values.

    The vectors are returned as orthonormal columns. Repeated values would produce duplicate
    vectors, so each vector is orthogonalised against the previous ones, and further twist indices
    are tried until the residual is within tolerance.
    """
    size = len(matrix.diagonal)
    dense = np.diag(matrix.diagonal) + np.diag(matrix.upper, 1)
    vectors = np.zeros((size, len(squared_values)))
    for column, value in enumerate(squared_values):
        # Perturb the shift so that no single vector dominates a repeated value's eigenspace.
        factorisation = _TwistedFactorisation(matrix, value * (1 + 8 * _EPSILON))
        min_residual = np.inf
        previous = vectors[:, :column]
        for twist_index in np.argsort(factorisation.gaps):
            vector = factorisation.vector(twist_index)
            for _ in range(2):
                vector -= previous @ (previous.T @ vector)
                vector /= np.linalg.norm(vector) or 1
            residual = np.linalg.norm(dense.T @ (dense @ vector) - value * vector)
            is_orthogonal = (
                vector.any()
                and np.abs(previous.T @ vector).max(initial=0) < size * _EPSILON
            )
            if is_orthogonal and residual < min_residual:
                vectors[:, column], min_residual = vector, residual
            if min_residual <= 32 * size * _EPSILON * squared_values[0]:
                break
    return matrix.basis @ vectors
