"""Compute the leading right singular vectors of a tall matrix X by Golub-Kahan-Lanczos bidiagonalization.

Each step computes X v to get the next left vector u, and X^T u to get the next right vector v. Both are
reorthogonalized against all earlier vectors. Their norms form a small bidiagonal matrix, whose SVD gives
the result.

A left vector has one entry per row, so it exists only on the executors. The driver represents it by its
*coefficients*: the short vector w with u = X w. These would grow without bound if X were rank-deficient, so X is
damped by appending the rows tau * I. This preserves its right singular vectors and adds tau^2 to every squared
singular value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Maps a coefficient vector w to X^T u and the squared norm of u, where u = X w.
MatVecProducts = Callable[[np.ndarray], tuple[np.ndarray, float]]

# A residual below this fraction of the largest value is treated as rounding error.
_CONVERGENCE_TOLERANCE = 2e-15

# Squared singular values below this fraction of their sum are treated as zero, and values this close as equal.
_NOISE_TOLERANCE = 1e-13

# A value is ruled out once its residual is below this fraction of its gap to the requested values.
_EXCLUSION_TOLERANCE = 1e-6


class SvdEstimates(NamedTuple):
    """Squared singular values in descending order, their right vectors as rows, and the residual of each pair."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def truncated_svd(
    matvec: MatVecProducts, num_columns: int, sum_of_squares: float, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``rank`` largest nonzero squared singular values and their right vectors as rows.

    ``sum_of_squares`` is the squared Frobenius norm of X. A single run finds a repeated value only once, so the
    iteration restarts from random vectors, orthogonal to all converged ones, until a run finds no qualifying value.
    """
    values = np.empty(0)
    vectors = np.empty((0, num_columns))
    rng = np.random.default_rng(0)
    noise_floor = _NOISE_TOLERANCE * sum_of_squares
    while len(values) < num_columns:
        threshold = (values[rank - 1] if len(values) >= rank else 0) + noise_floor
        if sum_of_squares - values.sum() <= threshold:
            break
        remaining_dims = num_columns - len(values)
        for estimates in bidiagonalize(
            matvec,
            rng.standard_normal(num_columns),
            vectors,
            sum_of_squares / num_columns,
        ):
            converged = estimates.residuals <= _CONVERGENCE_TOLERANCE * (
                max(estimates.values[0], *values[:1], 0) + sum_of_squares / num_columns
            )
            kth_largest = np.sort(np.append(values, estimates.values))[-rank:][0]
            if estimates.residuals[0] <= _EXCLUSION_TOLERANCE * (
                threshold - estimates.values[0]
            ):
                break
            # Past half of the remaining dimensions, running to completion is cheaper than restarting.
            if (
                converged[0]
                and converged[estimates.values >= kth_largest].all()
                and (converged.all() or 2 * len(converged) <= remaining_dims)
            ):
                break
        if estimates.values[0] <= threshold:
            break
        values = np.append(values, estimates.values[converged])
        vectors = np.vstack([vectors, estimates.vectors[converged]])
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[order]
    effective_rank = min(rank, np.count_nonzero(values > noise_floor))
    return values[:effective_rank], vectors[:effective_rank]


def bidiagonalize(
    matvec: MatVecProducts,
    initial_vector: np.ndarray,
    locked: np.ndarray,
    damping: float,
) -> Iterator[SvdEstimates]:
    """Yield the estimates after each step, in the subspace orthogonal to the ``locked`` rows. ``damping`` is tau^2."""
    right_basis = coeff_basis = images = np.empty((0, len(initial_vector)))
    alphas = []
    betas = []
    right_vector = _orthogonalize(initial_vector, locked)
    for steps_left in reversed(range(len(initial_vector) - len(locked))):
        right_vector = right_vector / np.linalg.norm(right_vector)
        coeffs = right_vector - betas[-1] * coeff_basis[-1] if betas else right_vector
        image, squared_norm = matvec(coeffs)
        image = image + damping * coeffs
        squared_norm = squared_norm + damping * coeffs @ coeffs

        # The dot product of an earlier left vector with the new one equals that of its coefficients with X^T u.
        projections = coeff_basis @ image
        alphas.append(np.sqrt(squared_norm - projections @ projections))
        coeff_basis = np.vstack(
            [coeff_basis, (coeffs - projections @ coeff_basis) / alphas[-1]]
        )
        images = np.vstack([images, (image - projections @ images) / alphas[-1]])
        right_basis = np.vstack([right_basis, right_vector])

        right_vector = _orthogonalize(
            images[-1] - alphas[-1] * right_vector, np.vstack([locked, right_basis])
        )
        left_factors, singular_values, right_factors = np.linalg.svd(
            np.diag(alphas) + np.diag(betas, 1)
        )
        betas.append(np.linalg.norm(right_vector) if steps_left else 0.0)
        yield SvdEstimates(
            singular_values**2 - damping,
            right_factors @ right_basis,
            betas[-1] * singular_values * abs(left_factors[-1]),
        )


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalize a vector against the basis rows. A second Gram-Schmidt pass removes cancellation error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
