"""Extract the dominant patterns shared by a cohort's vectors, such as daily seasonality.

Two daily curves offset by half a day are strongly anticorrelated, so among periodic loads a large
fraction of pairs are light (see `evenkeel.kernels.screening`). After the shared patterns are
removed, the residuals are uncorrelated and light pairs are rare again.

*Smooth* loads have almost no residual. For these, the patterns are used as the axes of an index
instead (see `evenkeel.kernels.grid_index`).
"""

import numpy as np

from evenkeel.kernels import exact
from evenkeel.kernels.grid_index import CANDIDATE_COST, GridIndex, search_radius
from evenkeel.kernels.trees import MAX_AXES

MAX_PATTERNS = 16
# A pattern is worth keeping if it prunes this fraction of all pairs from the third-vector search.
_MIN_PATTERN_SHARE = 0.002
# Per-pair cost of an index lookup, expressed as the equivalent number of third vectors tested.
_INDEX_OVERHEAD = 16


def _mean_centre(vectors: np.ndarray) -> np.ndarray:
    centred = exact.centre(vectors)
    return centred - centred.mean(axis=1, keepdims=True)


def _light_pairs(covariances: np.ndarray, tau: float) -> tuple[np.ndarray, np.ndarray]:
    weights = (
        np.add.outer(covariances.diagonal(), covariances.diagonal()) + 4 * covariances
    )
    return np.nonzero(np.triu(weights <= 2 * tau / 3, 1))


def learn_patterns(
    sample: np.ndarray, tau: float, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit patterns for a cohort of ``size`` vectors, plus index axes if an index would be cheaper.

    Both are principal components, returned as orthonormal rows. The number of patterns, possibly
    zero, is chosen to leave few light pairs. They are fitted on one half of the sample and
    validated on the other.
    """
    scaled = _mean_centre(sample) / np.sqrt(sample.shape[1])
    train, holdout = scaled[::2], scaled[1::2]
    covariances = holdout @ holdout.T
    pair_count = max(len(holdout) ** 2 / 2, 1)
    a, b = _light_pairs(covariances, tau)
    light_ratios = [len(a) / pair_count]
    if light_ratios[0] <= min(_MIN_PATTERN_SHARE, _INDEX_OVERHEAD / size):
        return (np.zeros((0, sample.shape[1]), np.float32),) * 2
    patterns = np.linalg.svd(train, full_matrices=False).Vh[:MAX_PATTERNS]
    for loadings in patterns @ holdout.T:
        covariances -= np.outer(loadings, loadings)
        light_ratios.append(len(_light_pairs(covariances, tau)[0]) / pair_count)
    count = np.argmin(light_ratios + _MIN_PATTERN_SHARE * np.arange(len(light_ratios)))

    points = scaled @ patterns[:MAX_AXES].T
    _, candidates = GridIndex(points, search_radius(tau)).cells(
        -points[1::2][a] - points[1::2][b]
    )
    # Hash collisions account for up to one candidate, regardless of cohort size.
    scan_costs = np.clip((candidates - 1) * CANDIDATE_COST / len(points), 0, 1)
    use_index = (
        _INDEX_OVERHEAD + size * scan_costs.sum() / pair_count
        < size * light_ratios[count]
    )
    return patterns[:count].astype(np.float32), patterns[: MAX_AXES * use_index].astype(
        np.float32
    )


def project(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto the axes, scaled so that squared coordinates are per-axis variances."""
    return _mean_centre(vectors) @ axes.T / np.sqrt(vectors.shape[1])


def split_trends(
    vectors: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decompose each vector into a trend and a residual, both rounded to integers.

    The inner product of two trends is ``length ** 2`` times the covariance the patterns explain.
    """
    centred = _mean_centre(vectors)
    loadings = centred @ patterns.T
    components = loadings * np.sqrt(vectors.shape[1]), centred - loadings @ patterns
    return tuple(np.rint(component).astype(np.int64) for component in components)
