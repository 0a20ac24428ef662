"""Compute the leading eigenpairs of a symmetric matrix.

The matrix is reduced to tridiagonal form with Householder reflections. Bisection on Sturm counts
then finds only the requested eigenvalues, and inverse iteration computes their eigenvectors (Golub
and Van Loan, "Matrix Computations", ch. 8).
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps

# Eigenvalues closer than this fraction of the norm form a cluster and need reorthogonalisation.
_CLUSTER_GAP = 1e-3

# Enough steps to narrow the interval [-1, 1] to below machine precision.
_BISECTION_STEPS = 64

# With a shift accurate to rounding error, one iteration converges; the rest refine the result.
_INVERSE_ITERATIONS = 4


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order and their eigenvectors.

    The eigenvectors are orthonormal columns, each signed so its largest-magnitude entry is positive.
    """
    # Scaling by the 1-norm puts all eigenvalues in [-1, 1].
    norm = np.abs(matrix).sum(axis=0).max(initial=0.0)
    if not norm:
        return np.zeros(count), np.eye(len(matrix), count)
    tridiagonal, reflectors = tridiagonalise(matrix / norm)
    eigenvalues = tridiagonal.leading_values(count)
    eigenvectors = tridiagonal.vectors(eigenvalues)
    for reflector in reversed(reflectors):
        trailing_rows = eigenvectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    signs = np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(count)])
    return eigenvalues * norm, eigenvectors * signs


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix with norm at most 1. ``beside`` holds the off-diagonal."""

    diagonal: np.ndarray
    beside: np.ndarray

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift, using the shifted matrix's negative pivots."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for diag_entry, off_diag_squared in zip(
            self.diagonal, np.append(0.0, self.beside**2)
        ):
            pivots = diag_entry - shifts - off_diag_squared / pivots
            pivots[np.abs(pivots) < _EPSILON**2] = -(_EPSILON**2)
            counts += pivots < 0
        return counts

    def leading_values(self, count: int) -> np.ndarray:
        """Return the largest eigenvalues in descending order, using vectorised bisection."""
        n_smaller = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -1.0)
        high = np.full(count, 1.0)
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            is_above = self.count_below(middle) > n_smaller
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return high

    def vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Compute unit eigenvectors for the descending ``eigenvalues`` by inverse iteration.

        Close eigenvalues would converge to the same vector, so each iteration orthogonalises it
        against the earlier vectors in its cluster. A second pass corrects for cancellation error.
        """
        vectors = np.random.default_rng(0).standard_normal(
            (len(self.diagonal), len(eigenvalues))
        )
        cluster_start, shift = 0, np.inf
        for i, eigenvalue in enumerate(eigenvalues):
            cluster_start = cluster_start if shift - eigenvalue < _CLUSTER_GAP else i
            # Perturb equal shifts, which would keep amplifying the same direction in the cluster.
            shift = min(eigenvalue, shift - 4 * _EPSILON)
            vector = vectors[:, i]
            cluster = vectors[:, cluster_start:i]
            for _ in range(_INVERSE_ITERATIONS):
                vector[:] = self._solve(shift, vector)
                for _ in range(2):
                    vector -= cluster @ (vector @ cluster)
                vector /= np.linalg.norm(vector)
        return vectors

    def _solve(self, shift: float, rhs: np.ndarray) -> list[float]:
        """Solve the shifted system with partial pivoting, clamping pivots away from zero."""
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        # Each row holds three entries starting at the current column, then its right-hand side.
        upper = []
        row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for next_row in zip(
            off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:].tolist()
        ):
            pivot_row, other_row = (
                (next_row, row) if abs(next_row[0]) > abs(row[0]) else (row, next_row)
            )
            upper.append(pivot_row)
            factor = other_row[0] / _clamp_pivot(pivot_row[0])
            second, third, row_rhs = (
                b - factor * a for a, b in zip(pivot_row[1:], other_row[1:])
            )
            row = second, third, 0.0, row_rhs
        reversed_solution = [0.0, 0.0]
        for pivot, second, third, row_rhs in reversed([*upper, row]):
            known_terms = second * reversed_solution[-1] + third * reversed_solution[-2]
            reversed_solution.append((row_rhs - known_terms) / _clamp_pivot(pivot))
        return reversed_solution[:1:-1]


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors that produce it.

    A reflector of length k acts on the last k coordinates.
    """
    work, reflectors = matrix.copy(), []
    for step in range(1, len(work) - 1):
        column = work[step:, step - 1]
        submatrix = work[step:, step:]
        if (
            signed_norm := np.copysign(np.linalg.norm(column), column[0])
        ) ** 2 < _EPSILON**4:
            continue
        reflector = np.append(column[0] + signed_norm, column[1:])
        reflector /= np.linalg.norm(reflector)
        product = 2 * submatrix @ reflector
        update = np.outer(reflector, product - (reflector @ product) * reflector)
        submatrix -= update + update.T
        column[0] = -signed_norm
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


def _clamp_pivot(pivot: float) -> float:
    return pivot if abs(pivot) >= _EPSILON else _EPSILON if pivot >= 0 else -_EPSILON
