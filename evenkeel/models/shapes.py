"""K-means clustering and principal component analysis of the vectors' daily shapes."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, arrow_udf, size

from evenkeel.functions.vectors import is_valid_vector
from evenkeel.kernels import exact
from evenkeel.kernels.arrays import as_lists, as_matrix, per_length
from evenkeel.kernels.count_min import sum_into_buckets
from evenkeel.sources.folders import materialize
from evenkeel.sources.tables import create_local_table

HOURS = 24
# Maximum number of weighted points that summarize a partition during k-means initialization.
_POINTS_PER_TASK = 128
_MAX_SEED_POINTS = 8192
_RESTARTS = 24
_STEPS_PER_RESTART = 100
# Clustering stops once at most this fraction of the shapes would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01
# Shapes have unit norm, so a total variance below this is floating-point noise.
_VARIANCE_EPSILON = 1e-24
_ENTRIES_SCHEMA = "entry bigint, value double"


def daily_shapes(vectors: DataFrame) -> DataFrame:
    """Replace ``vec`` with ``shape``, its hour-of-day means centred and scaled to unit norm.

    Vectors shorter than a day, or with the same mean at every hour, are dropped. The result is
    materialized because models read it many times.
    """

    def compute_shapes(matrix: np.ndarray) -> pa.Array:
        hours = np.arange(matrix.shape[1]) % HOURS
        means = sum_into_buckets(exact.centre(matrix), hours, HOURS) / np.bincount(
            hours
        )
        deviations = means - means[:, :1]
        deviations -= deviations.mean(axis=1, keepdims=True)
        norms = np.linalg.norm(deviations, axis=1, keepdims=True)
        return as_lists(deviations / np.where(norms > 0, norms, 1))

    @arrow_udf("array<double>")
    def daily_shape_udf(column: pa.Array) -> pa.Array:
        return per_length(column, compute_shapes)

    valid_df = vectors.filter(is_valid_vector() & (size("vec") >= HOURS))
    shapes = materialize(
        valid_df.withColumn("shape", daily_shape_udf("vec")).drop("vec")
    )
    return shapes.filter(array_max("shape") > 0)


def cluster_shapes(
    shapes: DataFrame, k: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return each row's ``cluster`` and squared ``distance``, and the centroids.

    The initial centres come from many restarts on a small weighted summary of all shapes, which
    reduces the number of full passes over the data and avoids poor local optima.
    """
    means = _choose_initial_centres(shapes, k, seed)
    centres = means
    for iteration in itertools.count():
        next_means, reassigned_fraction = _lloyd_pass(shapes, centres, means)
        if iteration and reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            break
        centres, means = means, next_means

    @arrow_udf("struct<cluster: int, distance: double>")
    def assign_cluster_udf(column: pa.Array) -> pa.Array:
        points = as_matrix(column)
        clusters = _squared_distances(points, centres).argmin(axis=1).astype(np.int32)
        distances = ((points - means[clusters]) ** 2).sum(axis=1)
        return pa.record_batch(
            {"cluster": clusters, "distance": distances}
        ).to_struct_array()

    other_columns = shapes.drop("shape").columns
    assignments = shapes.withColumn("place", assign_cluster_udf("shape")).select(
        *other_columns, "place.*"
    )
    rows = list(enumerate(means.tolist()))
    return assignments, create_local_table(
        shapes.sparkSession, rows, "cluster int, shape array<double>"
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centres.T, 0)


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``k`` initial centres from the points using weighted k-means++."""
    selected = []
    min_sq_distances = np.full(len(points), 4.0)
    while len(selected) < k and (sampling_weights := weights * min_sq_distances).any():
        selected.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - points[selected[-1]]) ** 2).sum(axis=1)
        )
    return points[selected]


def _update_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign the points and return each non-empty cluster's weighted mean and total weight."""
    nearest = _squared_distances(points, centres).argmin(axis=1)
    sums = np.zeros_like(centres)
    np.add.at(sums, nearest, points * weights[:, None])
    totals = np.bincount(nearest, weights, len(centres))
    return sums[totals > 0] / totals[totals > 0, None], totals[totals > 0]


def _choose_initial_centres(shapes: DataFrame, k: int, seed: int) -> np.ndarray:
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        points = np.empty((0, HOURS))
        weights = np.empty(0)
        for batch in batches:
            points = np.vstack([points, as_matrix(batch["shape"])])
            weights = np.append(weights, batch["weight"])
            seed_points = _kmeans_plus_plus(points, weights, _POINTS_PER_TASK, rng)
            points, weights = _update_centres(points, weights, seed_points)
        yield pa.record_batch({"shape": as_lists(points), "weight": weights})

    schema = "shape array<double>, weight double"
    summary = materialize(
        shapes.selectExpr("shape", "1D AS weight").mapInArrow(
            summarize_partition, schema
        )
    )
    while len(rows := summary.take(_MAX_SEED_POINTS + 1)) > _MAX_SEED_POINTS:
        repartitioned = summary.repartition(
            math.ceil(summary.count() / _MAX_SEED_POINTS)
        )
        summary = materialize(repartitioned.mapInArrow(summarize_partition, schema))
    if not rows:
        return np.empty((0, HOURS))

    points, weights = map(np.array, zip(*rows))
    rng, candidates = np.random.default_rng(seed), []
    for _ in range(_RESTARTS):
        centres = _kmeans_plus_plus(points, weights, k, rng)
        for _ in range(_STEPS_PER_RESTART):
            previous, (centres, _) = centres, _update_centres(points, weights, centres)
            if np.array_equal(previous, centres):
                break
        candidates.append(centres)
    return min(
        candidates,
        key=lambda centres: weights @ _squared_distances(points, centres).min(axis=1),
    )


def _lloyd_pass(
    shapes: DataFrame, previous: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one Lloyd iteration and return the cluster means and the fraction of shapes reassigned."""

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["shape"])
            old_labels, labels = (
                _squared_distances(points, c).argmin(axis=1)
                for c in (previous, centres)
            )
            sums = np.zeros((len(centres), HOURS + 2))
            np.add.at(
                sums,
                labels,
                np.column_stack([points, np.ones(len(points)), old_labels != labels]),
            )
            yield _entries(sums)

    sums = _sum_entries(
        shapes.select("shape").mapInArrow(sum_by_cluster, _ENTRIES_SCHEMA), HOURS + 2
    )
    sizes = sums[:, [HOURS]]
    reassigned_counts = sums[:, -1]
    means = np.where(sizes > 0, sums[:, :HOURS] / np.maximum(sizes, 1), centres)
    return means, reassigned_counts.sum() / max(sizes.sum(), 1)


def principal_shapes(shapes: DataFrame, num_components: int) -> DataFrame:
    """Return the leading eigenvectors of the shapes' covariance matrix, one ``loading`` per row.

    ``explained`` is the explained variance ratio. The result is empty if there is no variance.
    """
    schema = "component int, pos int, explained double, loading double"
    covariance = _covariance(shapes.select("shape"))
    if covariance.trace() < _VARIANCE_EPSILON:
        return create_local_table(shapes.sparkSession, [], schema)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    explained = np.maximum(eigenvalues, 0) / covariance.trace()
    rows = []
    for component in range(1, num_components + 1):
        loadings = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        rows += [
            (component, pos, explained[-component], value)
            for pos, value in enumerate(loadings)
        ]
    return create_local_table(shapes.sparkSession, rows, schema)


def _covariance(shapes: DataFrame) -> np.ndarray:
    """Compute the covariance matrix, shifting by one shape to avoid catastrophic cancellation."""
    origin = shapes.first()
    if origin is None:
        return np.zeros((HOURS, HOURS))

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shifted = np.column_stack(
                [as_matrix(batch["shape"]) - origin[0], np.ones(len(batch))]
            )
            yield _entries(shifted.T @ shifted)

    sums = _sum_entries(shapes.mapInArrow(sum_moments, _ENTRIES_SCHEMA), HOURS + 1)
    moments = sums / sums[-1, -1]
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _entries(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"entry": np.arange(matrix.size), "value": matrix.ravel()})


def _sum_entries(entries: DataFrame, width: int) -> np.ndarray:
    """Sum the small, equally sized partial matrices that tasks emitted via `_entries`."""
    totals = sorted(entries.groupBy("entry").sum("value").collect())
    return np.array([total for _, total in totals]).reshape(-1, width)
