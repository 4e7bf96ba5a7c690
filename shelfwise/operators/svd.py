"""Truncated SVD of the uncentred user-article matrix X, distributed over users and articles.

MLlib's `computeSVD` holds all article factors in one process. Here they stay partitioned in a
`BlockMatrix`, and only small square matrices, whose size depends on the rank alone, are collected.

The method is subspace iteration (Halko, Martinsson and Tropp, 2011) with Chebyshev filters (Zhou
and Saad, 2007). Each cycle multiplies the basis by a polynomial of X^T X and then estimates the
eigenvectors with Rayleigh-Ritz. Cycles repeat until every requested component has a small residual.

For large matrices, the basis is orthonormalised after every factor of the polynomial. It spans the
same subspace, but no component dominates, so blocks can exchange values in half precision (16 bits).
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ordering import DEFAULT_SEED
from shelfwise.operators.block_matrix import Basis, BlockMatrix
from shelfwise.operators.graph import connected_components
from shelfwise.plans.joins import skew_safe_join
from shelfwise.plans.lineage import materialize, release
from shelfwise.plans.ranking import require_positive

logger = logging.getLogger(__name__)

SPARE_COMPONENTS = 50
# A component has converged when its residual is below this fraction of its eigenvalue.
TOLERANCE = 1e-2
MAX_CYCLES = 100
MAX_DEGREE = 6
# Basis directions with a relative squared norm below this lie beyond the numerical rank of X.
RANK_CUTOFF = 1e-13
# The filter degree is chosen to amplify the basis by at most MAX_STRETCH. The filter is retried if
# `thickness`, the reciprocal condition number of the scaled Gram matrix, drops below MIN_THICKNESS.
MAX_STRETCH = 1e6
MIN_THICKNESS = 1e-7
# Single precision halves the traffic between blocks. It is used while the eigenvalues of the basis
# lie within this ratio, where rounding errors stay far below the tolerance.
SINGLE_PRECISION_RANGE = 1e4
# Half precision requires at least this reciprocal condition number, eigenvalues within this ratio
# and decreasing residuals.
HALVED_THICKNESS = 1e-4
HALVED_RANGE = 1e6


@dataclass(frozen=True)
class _EigenEstimate:
    """Ritz values of X^T X in a basis, with their vectors' coefficients (`mix`) and residuals."""

    basis: Basis
    values: np.ndarray
    mix: np.ndarray
    residuals: np.ndarray
    thickness: float

    def error(self, rank: int) -> float:
        return (self.residuals / self.values)[:rank].max()

    def survives_halving(self) -> bool:
        in_range = self.values[0] < HALVED_RANGE * self.values[-1]
        return in_range and self.thickness >= HALVED_THICKNESS


def truncated_svd(
    pairs: DataFrame, rank: int, seed: int = DEFAULT_SEED, blocks: int | None = None
) -> tuple[np.ndarray, DataFrame]:
    """Return the leading singular values and `(article_id, factors)` for non-empty `pairs`.

    Factors are the entries of the right singular vectors, unscaled. There are fewer than `rank`
    if the matrix has fewer non-zero singular values. Failure to converge raises `RuntimeError`.
    """
    require_positive(rank=rank)
    matrix = BlockMatrix(pairs, blocks)
    with matrix.resident():
        best = _converge(matrix, rank, seed)
    eigenvalues = best.values[:rank]
    factors = materialize(
        matrix.eigenvectors(best.basis, best.mix[:, :rank], eigenvalues)
    )
    release(best.basis.table)
    return np.sqrt(eigenvalues), _zero_decayed_components(factors, pairs).select(
        "article_id", "factors"
    )


def _converge(matrix: BlockMatrix, rank: int, seed: int) -> _EigenEstimate:
    """Iterate to convergence. If half precision fails, retry and continue in higher precision."""
    width = rank + SPARE_COMPONENTS
    max_degree = MAX_DEGREE
    half_precision = not matrix.is_small
    best = _rayleigh_ritz(matrix.random_basis(width, seed, half_precision))
    if half_precision and not best.survives_halving():
        release(best.basis.table)
        best = _rayleigh_ritz(matrix.random_basis(width, seed))
        half_precision = False
    for _ in range(MAX_CYCLES):
        logger.debug("the SVD has a relative residual of %.2g", best.error(rank))
        if best.error(rank) <= TOLERANCE:
            break
        roots = _filter_roots(best, rank, max_degree)
        if half_precision:
            estimate = _filter_in_steps(matrix, best, roots)
            accepted = estimate.survives_halving()
            half_precision = accepted and estimate.error(rank) < best.error(rank)
        else:
            in_range = best.values[0] < SINGLE_PRECISION_RANGE * roots[0]
            precision = (
                np.float32 if in_range and len(best.values) == width else np.float64
            )
            estimate = _rayleigh_ritz(
                matrix.filtered(best.basis, best.mix, roots, precision)
            )
            accepted = estimate.thickness >= MIN_THICKNESS or len(roots) == 1
            if not accepted:
                max_degree = len(roots) - 1
        if accepted:
            best, estimate = estimate, best
        release(estimate.basis.table)
    if best.error(rank) > TOLERANCE:
        raise RuntimeError(
            f"the SVD did not converge: its residual is {best.error(rank):.2g}"
        )
    return best


def _filter_in_steps(
    matrix: BlockMatrix, initial: _EigenEstimate, roots: list[float]
) -> _EigenEstimate:
    estimate = initial
    for root in roots:
        basis = matrix.halved_step(
            estimate.basis, _orthonormal_mix(estimate, root), root
        )
        if estimate is not initial:
            release(estimate.basis.table)
        estimate = _rayleigh_ritz(basis)
        if estimate.thickness < HALVED_THICKNESS:
            break
    return estimate


def _orthonormal_mix(estimate: _EigenEstimate, root: float) -> np.ndarray:
    """Return coefficients that orthonormalise (X^T X / root - 1) V, leading components first."""
    gram, cross, image_gram = estimate.basis.products
    gram = (
        estimate.mix.T
        @ (image_gram / root**2 - (cross + cross.T) / root + gram)
        @ estimate.mix
    )
    scale = 1 / np.sqrt(gram.diagonal().clip(RANK_CUTOFF))
    eigvals, eigvecs = np.linalg.eigh(gram * np.outer(scale, scale))
    r_factor = np.linalg.qr((eigvecs * np.sqrt(eigvals.clip(RANK_CUTOFF))).T, "r")
    return (estimate.mix * scale) @ np.linalg.inv(r_factor)


def _zero_decayed_components(factors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Zero the factors of each connected component in which every row has decayed (`fades`).

    No leading singular vector has support there, so the factors are only noise from the random
    initialisation. A decayed row that is connected to a non-decayed one, however weakly, is kept.
    """
    decayed = factors.filter("fades").select("article_id")
    if decayed.isEmpty():
        return factors
    readers = (
        pairs.join(decayed, "article_id")
        .groupBy("user_id")
        .agg(F.min("article_id").alias("a"))
    )
    edges = skew_safe_join(pairs, readers, "user_id").selectExpr("a", "article_id AS b")
    components = connected_components(edges).withColumnRenamed("node", "article_id")
    active = components.join(decayed, "article_id", "left_anti").selectExpr(
        "component", "true AS kept"
    )
    masked_factors = F.expr(
        "if(fades AND kept IS NULL, array_repeat(0D, size(factors)), factors)"
    )
    active_flags = components.join(active.distinct(), "component")
    return factors.join(active_flags, "article_id", "left").withColumn(
        "factors", masked_factors
    )


def _rayleigh_ritz(basis: Basis) -> _EigenEstimate:
    gram, cross, image_gram = basis.products
    scale = 1 / np.sqrt(gram.diagonal())
    eigvals, eigvecs = np.linalg.eigh(gram * np.outer(scale, scale))
    above_cutoff = eigvals > RANK_CUTOFF * eigvals[-1]
    orthonormal = (
        scale[:, None] * eigvecs[:, above_cutoff] / np.sqrt(eigvals[above_cutoff])
    )
    ritz_values, rotation = np.linalg.eigh(
        orthonormal.T @ (cross + cross.T) @ orthonormal / 2
    )
    ritz_values = ritz_values[::-1]
    coeffs = orthonormal @ rotation[:, ::-1]
    residuals = np.sqrt(
        (np.einsum("ij,ij->j", coeffs, image_gram @ coeffs) - ritz_values**2).clip(0)
    )
    return _EigenEstimate(
        basis, ritz_values, coeffs, residuals, eigvals[0] / eigvals[-1]
    )


def _filter_roots(estimate: _EigenEstimate, rank: int, max_degree: int) -> list[float]:
    """Return the roots of a Chebyshev filter that damps eigenvalues below the basis's smallest.

    The degree is the estimate needed to converge, capped so the top component does not dominate.
    """
    values = estimate.values

    def log_gain(value: float) -> float:
        return max(np.arccosh(2 * value / values[-1] - 1), 0.1)

    required_degree = np.ceil(
        np.log(4 * estimate.error(rank) / TOLERANCE) / log_gain(values[:rank][-1])
    )
    relative_residual = estimate.residuals.max() / values[0]
    max_stable_degree = np.log(2 * MAX_STRETCH / relative_residual) // log_gain(
        values[0]
    )
    degree = int(np.clip(min(required_degree, max_stable_degree), 1, max_degree))
    return (
        values[-1] * (1 + np.cos(np.pi * (np.arange(degree) + 0.5) / degree)) / 2
    ).tolist()
