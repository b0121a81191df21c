"""Variance measures for scoring sums of vectors.

Variance is a quadratic form: the variance of any sum follows from the covariances of its members.
A measure therefore precomputes the covariances of a matrix of vectors, after which scoring a triple
takes three lookups regardless of vector length.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from evenkeel.kernels import exact


class Covariances(NamedTuple):
    """Integer matrices with a common denominator. A sum's score is the minimum across them."""

    matrices: list[np.ndarray]
    denominator: int


Measure = Callable[[np.ndarray], Covariances]


def scaled_covariances(rows: np.ndarray, length: int) -> np.ndarray:
    """Compute covariances scaled by ``length**2`` from vector elements or sketch counters."""
    products = exact.inner_products(rows, rows)
    totals = exact.totals(rows)
    return exact.multiply_exact(products, length) - exact.multiply_exact(
        totals[:, None], totals
    )


def variance(vectors: np.ndarray) -> Covariances:
    """Compute the covariances for scoring by exact population variance."""
    length = vectors.shape[1]
    return Covariances([scaled_covariances(exact.centre(vectors), length)], length**2)


def first_half_variance(vectors: np.ndarray) -> Covariances:
    """Apply `variance` to the first ``length // 2`` positions, using their own mean."""
    return variance(vectors[:, : vectors.shape[1] // 2])


def second_half_variance(vectors: np.ndarray) -> Covariances:
    """Apply `variance` to the positions after the first half, using their own mean."""
    return variance(vectors[:, vectors.shape[1] // 2 :])


def coarse_variance(window_size: int) -> Measure:
    """Return a variance measure that first replaces each element with the mean of its window."""

    def measure(vectors: np.ndarray) -> Covariances:
        centred = exact.centre(vectors)
        length = vectors.shape[1]
        starts = np.arange(0, length, window_size)
        sizes = np.diff(starts, append=length)
        size_lcm = int(np.lcm.reduce(sizes))
        window_sums = np.add.reduceat(centred, starts, axis=1)
        totals = exact.totals(centred)
        products = exact.inner_products(window_sums * (size_lcm // sizes), window_sums)
        matrix = exact.multiply_exact(products, length) - exact.multiply_exact(
            totals[:, None], totals * size_lcm
        )
        return Covariances([matrix], size_lcm * length**2)

    return measure


def pair_variances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact variance of ``left[i] + right[j]`` for every ``i`` and ``j``."""
    length = left.shape[1]
    left = exact.centre(left)
    right = exact.centre(right)
    totals = exact.totals(left)[:, None] + exact.totals(right)
    numerators = (
        exact.multiply_exact(exact.row_sums_of_squares(left), length)[:, None]
        + exact.multiply_exact(exact.row_sums_of_squares(right), length)
        + exact.multiply_exact(exact.inner_products(left, right), 2 * length)
        - exact.multiply_exact(totals, totals)
    )
    return exact.divide(numerators, length**2)


def row_variances(vectors: np.ndarray, length: int | None = None) -> np.ndarray:
    """Compute the exact variance of each row of a 64-bit matrix.

    For sketch counters, ``length`` is the original vector length and the result is an estimate.
    """
    length = length or vectors.shape[1]
    totals = exact.totals(vectors)
    numerators = exact.multiply_exact(
        exact.row_sums_of_squares(vectors), length
    ) - exact.multiply_exact(totals, totals)
    return exact.divide(numerators, length**2)


def window_variances(vectors: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each row's exact variance per tumbling window. The last window may be shorter."""
    tail_start = vectors.shape[1] - vectors.shape[1] % window_size
    windows = [
        vectors[:, :tail_start].reshape(-1, window_size),
        vectors[:, tail_start:],
    ]
    return np.hstack(
        [
            row_variances(batch).reshape(len(vectors), -1)
            for batch in windows
            if batch.size
        ]
    )
