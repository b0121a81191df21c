"""Integer arithmetic without overflow or precision loss.

Each function checks the magnitude of its input first. Typical inputs use BLAS or 64-bit integers;
only inputs that would not fit are promoted to Python integers.
"""

import numpy as np

# Doubles represent every integer up to 2**53; one bit is reserved for rounding error in the norms.
_MAX_EXACT_DOUBLE = 2**52
# Products below this leave enough headroom in 64 bits to sum the pair weights of four vectors.
_MAX_SAFE_PRODUCT = 2**56


def _max_abs(integers) -> int:
    return int(np.max(np.abs(integers), initial=0))


def _max_row_norm(matrix: np.ndarray) -> float:
    return float(np.sqrt(np.einsum("ij,ij->i", matrix, matrix).max(initial=0)))


def totals(vectors: np.ndarray) -> np.ndarray:
    """Return the sum of each row."""
    return vectors.sum(axis=1, dtype=np.int64)


def centre(vectors: np.ndarray) -> np.ndarray:
    """Subtract each row's floored mean, reducing its magnitude without changing its variance."""
    return vectors - (totals(vectors) // vectors.shape[1])[:, None]


def multiply_exact(left: np.ndarray, right) -> np.ndarray:
    """Multiply element-wise without overflow."""
    if _max_abs(left) * _max_abs(right) < _MAX_SAFE_PRODUCT:
        return left * right
    return left.astype(object) * right


def row_sums_of_squares(matrix: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each row of a 64-bit matrix."""
    if _max_abs(matrix) ** 2 * matrix.shape[1] < 2**63:
        return np.einsum("ij,ij->i", matrix, matrix)
    return (matrix.astype(object) ** 2).sum(axis=1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T``, splitting input too large for doubles into high and low bits."""
    left_doubles = left.astype(np.float64)
    right_doubles = left_doubles if right is left else right.astype(np.float64)
    left_norm = _max_row_norm(left_doubles)
    right_norm = _max_row_norm(right_doubles)
    if left_norm * right_norm < _MAX_EXACT_DOUBLE:
        return (left_doubles @ right_doubles.T).astype(np.int64)
    if left_norm < right_norm:
        return inner_products(right, left).T
    base = 1 << (_max_abs(left_doubles).bit_length() // 2)
    high, low = np.divmod(left.astype(np.int64), base)
    return inner_products(high, right).astype(object) * base + inner_products(
        low, right
    )


def divide(numerators: np.ndarray, denominator: int) -> np.ndarray:
    """Divide and round to the nearest double, so that equal fractions give equal results."""
    quotients = (numerators / denominator).astype(np.float64, copy=False)
    if numerators.dtype != object and _max_abs(numerators) > _MAX_EXACT_DOUBLE:
        is_large = np.abs(numerators) > _MAX_EXACT_DOUBLE
        quotients[is_large] = numerators[is_large].astype(object) / denominator
    return quotients
