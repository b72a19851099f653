"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of a shifted symmetric matrix acts as +1 on eigenvectors with eigenvalues above the shift and as -1
on those below, which gives a projector onto the former. This splits the matrix into two smaller ones that are solved
recursively.
"""

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 30
_MAX_SHIFTS = 30


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a nonsingular square matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. The weights drive `sigma_min`, a lower bound on
    the singular values, towards 1 at the optimal rate: six iterations starting from machine epsilon.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    sigma_min = _EPSILON
    for _ in range(_MAX_ITERATIONS):
        a, b, c = _halley_weights(sigma_min)
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        previous = factor
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        sigma_min = min(
            sigma_min * (a + b * sigma_min**2) / (1 + c * sigma_min**2), 1.0
        )
        if 1 - sigma_min < 10 * _EPSILON and np.linalg.norm(
            factor - previous
        ) < np.cbrt(_EPSILON):
            break
    return factor


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues of a symmetric matrix, descending, and their unit eigenvectors as columns.

    Subspaces that contain none of the top `k` are not split further. Repeated eigenvalues get an arbitrary but
    deterministic orthonormal basis of their eigenspace.
    """
    tolerance = 10 * np.sqrt(len(matrix)) * _EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    eigenvectors = np.empty((len(matrix), 0))
    stack = [(np.eye(len(matrix)), matrix)]
    while stack and eigenvectors.shape[1] < k:
        basis, block = stack.pop()
        if np.linalg.norm(block - np.diag(np.diag(block))) <= tolerance:
            eigenvectors = np.hstack([eigenvectors, basis])
        else:
            stack += [
                (basis @ subspace, _project_onto_basis(block, subspace))
                for subspace in _split_spectrum(block, tolerance, rng)
            ]
    eigenvalues = (eigenvectors * (matrix @ eigenvectors)).sum(axis=0)
    top_indices = np.argsort(-eigenvalues, kind="stable")[:k]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift near the median of the diagonal.

    If the shift coincides with an eigenvalue or leaves all eigenvalues on one side, retry with a random shift within
    their spread.
    """
    size = len(block)
    median = np.median(np.diag(block))
    centred = block - median * np.eye(size)
    spread = np.linalg.norm(centred) / np.sqrt(size)
    for attempt in range(_MAX_SHIFTS):
        shift = spread * rng.uniform(-1, 1) * (1 if attempt else 1e-3)
        projector = (polar_factor(centred - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            initial_basis, _ = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            )
            upper_basis, lower_basis = np.hsplit(
                np.linalg.qr(projector @ initial_basis, "complete").Q, [rank]
            )
            if np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tolerance:
                return lower_basis, upper_basis
    raise np.linalg.LinAlgError("No shift separates the eigenvalues.")


def _project_onto_basis(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    projected = basis.T @ block @ basis
    return (projected + projected.T) / 2


def _halley_weights(sigma_min: float) -> tuple[float, float, float]:
    gamma = np.cbrt(4 * (1 - sigma_min**2) / sigma_min**4)
    root = np.sqrt(1 + gamma)
    a = (
        root
        + np.sqrt(8 - 4 * gamma + 8 * (2 - sigma_min**2) / (sigma_min**2 * root)) / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1
