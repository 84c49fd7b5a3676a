"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, "Matrix Computations", ch. 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts (the number of eigenvalues
below a given point) then finds only the requested eigenvalues, and inverse iteration finds their eigenvectors.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
# The matrix is scaled so that all eigenvalues lie in [-1, 1], so tolerances are absolute.
_BISECTIONS = 64
_CLUSTER_GAP = 1e-3
_ITERATIONS = 4


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for entry, off_diagonal_sq in zip(
            self.diagonal, [0, *self.beside**2], strict=True
        ):
            pivots = entry - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < _EPSILON**4] = _EPSILON**4
            counts += pivots < 0
        return counts

    def largest_values(self, count: int) -> np.ndarray:
        """Return the ``count`` largest eigenvalues in descending order, using vectorised bisection."""
        n_smaller = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2.0)
        high = np.full(count, 2.0)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            is_above = self.count_below(middle) > n_smaller
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return low

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(T - shift * I) x = rhs`` by Gaussian elimination with partial pivoting.

        Near-zero pivots are treated as rounding error, so shifting by an eigenvalue gives a large multiple of its
        eigenvector.
        """
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        rhs = rhs.tolist()
        # Each row holds the entries of three adjacent columns, followed by its right-hand side.
        upper_rows = []
        row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for next_row in zip(
            off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:], strict=False
        ):
            upper, lower = (
                (next_row, row) if abs(next_row[0]) > abs(row[0]) else (row, next_row)
            )
            factor = lower[0] / upper[0] if upper[0] else 0.0
            upper_rows.append(upper)
            row = (
                lower[1] - factor * upper[1],
                lower[2] - factor * upper[2],
                0.0,
                lower[3] - factor * upper[3],
            )
        solution = [0.0, 0.0]
        for pivot, second, third, rhs_value in reversed([*upper_rows, row]):
            residual = rhs_value - second * solution[-1] - third * solution[-2]
            solution.append(
                residual / (pivot if abs(pivot) > _EPSILON**2 else _EPSILON**2)
            )
        return np.array(solution[:1:-1])

    def vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as rows, given eigenvalues in descending order.

        Inverse iteration would converge to nearly the same vector for close eigenvalues. Within a cluster, the shifts
        are therefore perturbed and each iterate is orthogonalised against the previous eigenvectors.
        """
        eigenvectors = np.random.default_rng(0).normal(
            size=(len(eigenvalues), len(self.diagonal))
        )
        cluster_start, shift = 0, np.inf
        for index, (eigenvalue, vector) in enumerate(
            zip(eigenvalues, eigenvectors, strict=True)
        ):
            if shift - eigenvalue > _CLUSTER_GAP:
                cluster_start = index
            cluster = eigenvectors[cluster_start:index]
            shift = min(eigenvalue, shift - 4 * _EPSILON)
            for _ in range(_ITERATIONS):
                vector[:] = self.solve(shift, vector)
                # Orthogonalise twice to remove the rounding error left by the first pass.
                for _ in range(2):
                    vector -= cluster @ vector @ cluster
                vector /= np.linalg.norm(vector)
        return eigenvectors


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the unit Householder vectors of the reduction.

    Each reflector acts on the trailing coordinates, one fewer at each step.
    """
    matrix, reflectors = matrix.copy(), []
    for step in range(1, len(matrix) - 1):
        column = matrix[step:, step - 1]
        submatrix = matrix[step:, step:]
        if np.abs(column[1:]).max() > _EPSILON**2:
            reflector = column.copy()
            signed_norm = np.copysign(np.linalg.norm(column), column[0])
            reflector[0] += signed_norm
            reflector /= np.linalg.norm(reflector)
            update = 2 * (submatrix @ reflector)
            update -= (reflector @ update) * reflector
            submatrix -= np.stack([reflector, update], axis=1) @ np.stack(
                [update, reflector]
            )
            column[0] = -signed_norm
            reflectors.append(reflector)
    return Tridiagonal(matrix.diagonal().copy(), matrix.diagonal(-1).copy()), reflectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).sum(axis=1).max() or 1.0
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = tridiagonal.largest_values(count)
    eigenvectors = tridiagonal.vectors(eigenvalues)
    for reflector in reversed(reflectors):
        trailing = eigenvectors[:, -len(reflector) :]
        trailing -= 2 * np.outer(trailing @ reflector, reflector)
    return (
        eigenvalues * scale,
        eigenvectors
        * np.sign(eigenvectors[np.arange(count), np.abs(eigenvectors).argmax(axis=1)])[
            :, None
        ],
    )
