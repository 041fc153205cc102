"""Compute only the leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, ch. 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then isolates each
requested eigenvalue, and inverse iteration finds its eigenvector.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = float(np.finfo(float).eps)
# Inverse iteration loses orthogonality between eigenvectors whose eigenvalues are this close, relative to the norm.
_CLUSTER_GAP = 1e-3
# Enough steps to reach full precision on an eigenvalue as small as the rounding error of the largest one.
_BISECTIONS = 110
_INVERSE_ITERATIONS = 4


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its `diagonal` and its off-diagonal (`beside`)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (maximum absolute row sum), an upper bound on the eigenvalues; 1 for the zero matrix."""
        off_diagonal = np.pad(np.abs(self.beside), 1)
        return (
            float((np.abs(self.diagonal) + off_diagonal[:-1] + off_diagonal[1:]).max())
            or 1.0
        )

    def count_below(self, bounds: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each bound, using the number of negative pivots of the shifted matrix."""
        min_pivot = _EPSILON**3 * self.norm
        counts = np.zeros(len(bounds), int)
        pivots = np.ones(len(bounds))
        for diagonal_entry, off_diagonal_entry in zip(
            self.diagonal, np.append(0, self.beside)
        ):
            pivots = diagonal_entry - bounds - off_diagonal_entry**2 / pivots
            pivots[np.abs(pivots) < min_pivot] = min_pivot
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Return the `count` largest eigenvalues in descending order, using vectorized bisection."""
        ranks = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2 * self.norm)
        high = np.full(count, 2 * self.norm)
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            too_high = self.count_below(mid) > ranks
            low = np.where(too_high, low, mid)
            high = np.where(too_high, mid, high)
        return low

    def solve_shifted(self, shift: float, target: np.ndarray) -> np.ndarray:
        """Solve `(matrix - shift * I) x = target` with partial pivoting, clamping tiny pivots to epsilon * norm."""
        size = len(target)
        min_pivot = _EPSILON * self.norm
        diagonal = self.diagonal - shift
        off_diagonal = np.append(self.beside, 0)
        # Each row holds three entries starting at the diagonal, followed by its right-hand side.
        rows = []
        current_row = np.array([diagonal[0], off_diagonal[0], 0, target[0]])
        for i in range(1, size):
            next_row = np.array(
                [off_diagonal[i - 1], diagonal[i], off_diagonal[i], target[i]]
            )
            pivot, other_row = (
                (next_row, current_row)
                if abs(next_row[0]) > abs(current_row[0])
                else (current_row, next_row)
            )
            reduced = (
                other_row - pivot * (other_row[0] / pivot[0]) if pivot[0] else other_row
            )
            rows.append(pivot)
            current_row = np.array([reduced[1], reduced[2], 0, reduced[3]])
        solution = np.zeros(size + 2)
        for i, (pivot, superdiag1, superdiag2, rhs) in reversed(
            list(enumerate([*rows, current_row]))
        ):
            remainder = (
                rhs - superdiag1 * solution[i + 1] - superdiag2 * solution[i + 2]
            )
            solution[i] = remainder / np.copysign(max(abs(pivot), min_pivot), pivot)
        return solution[:size]

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as columns for descending `eigenvalues`, reorthogonalizing within each cluster."""
        vectors = np.random.default_rng(0).standard_normal(
            (len(self.diagonal), len(eigenvalues))
        )
        cluster_start, shift = 0, np.inf
        for i, eigenvalue in enumerate(eigenvalues):
            if shift - eigenvalue > _CLUSTER_GAP * self.norm:
                cluster_start = i
            # Perturb equal shifts, which would otherwise amplify the same direction every time.
            shift = min(eigenvalue, shift - 10 * _EPSILON * self.norm)
            cluster_basis = vectors[:, cluster_start:i]
            vector = vectors[:, i]
            for _ in range(_INVERSE_ITERATIONS):
                vector = self.solve_shifted(shift, vector)
                for _ in range(2):
                    vector -= cluster_basis @ (cluster_basis.T @ vector)
                    vector /= np.linalg.norm(vector)
            vectors[:, i] = vector
        return vectors


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors that produce it, longest first."""
    work, reflectors = matrix.astype(float), []
    for i in range(1, len(work) - 1):
        column, submatrix = work[i:, i - 1], work[i:, i:]
        if not column[1:].any():
            continue
        scale = np.abs(column).max()
        reflector = column / scale
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        update = np.outer(reflector, 2 * (product - reflector * (reflector @ product)))
        submatrix -= update + update.T
        column[0] = -signed_norm * scale
        reflectors.append(reflector)
    return Tridiagonal(np.diag(work), np.diag(work, -1)), reflectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` leading eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    if not (count := min(count, len(matrix))):
        return np.zeros(0), np.zeros((len(matrix), 0))
    scale = np.abs(matrix).max()
    tridiagonal, reflectors = tridiagonalize(matrix / (scale or 1))
    eigenvalues = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.eigenvectors(eigenvalues)
    for reflector in reversed(reflectors):
        vectors[-len(reflector) :] -= 2 * np.outer(
            reflector, reflector @ vectors[-len(reflector) :]
        )
    return eigenvalues * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    )
