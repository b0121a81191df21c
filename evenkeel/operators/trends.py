"""Learn each large cohort's shared patterns and add trends or projected points to its members.

Patterns only affect search performance. Results are exact regardless of the patterns learned.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col, isnotnull, pmod

from evenkeel.kernels.arrays import as_lists, as_matrix
from evenkeel.kernels.tile import Rows, Tile
from evenkeel.kernels.trends import learn_patterns, project, split_trends
from evenkeel.operators import tiling
from evenkeel.operators.joins import Lookup, row_hash

SAMPLE_SIZE = 256


def cohort_patterns(members: DataFrame, sizes: Lookup, tau: float | str) -> DataFrame:
    """Learn ``patterns`` from a sample of each cohort in ``sizes``.

    ``tau`` is the threshold of the search to speed up, or the name of the column that holds it.
    Smooth cohorts also get ``axes`` and may have no patterns. Cohorts with neither are omitted.
    """

    def fit_patterns(tile: Tile) -> Iterator[Rows]:
        patterns, axes = learn_patterns(
            tile.vectors, tile.bound(tau), tile.shared("size")
        )
        if len(patterns) or len(axes):
            yield {"patterns": patterns.tobytes(), "axes": axes.tobytes() or None}

    is_sampled = pmod(row_hash(members), ceil(col("size") / SAMPLE_SIZE)) == 0
    num_tasks = (
        len(sizes.rows)
        if sizes.rows
        else tiling.shuffle_partitions(members.sparkSession)
    )
    samples = tiling.single_tile_per_group(
        sizes.join(members).filter(is_sampled), sizes.key, 1, num_tasks
    )
    return samples.map(fit_patterns, "patterns binary, axes binary")


def smooth_cohorts(patterns: Lookup | None) -> Lookup | None:
    """Return the keys of the cohorts whose patterns include axes, or None if there are none."""
    if not patterns:
        return None
    return (
        Lookup(patterns.table.dropna(subset="axes").select(patterns.key), patterns.key)
        or None
    )


def with_trends(members: DataFrame, patterns: Lookup) -> DataFrame:
    """Add each member's ``trend`` along its cohort's patterns and the residual, ``rest``."""

    def decompose(matrix: np.ndarray, basis: np.ndarray) -> pa.Array:
        components = split_trends(
            matrix, basis if len(basis) else np.zeros_like(matrix[:1])
        )
        return pa.StructArray.from_arrays(
            list(map(as_lists, components)), ["trend", "rest"]
        )

    @arrow_udf("struct<trend: array<bigint>, rest: array<bigint>>")
    def decompose_udf(vectors: pa.Array, bases: pa.Array) -> pa.Array:
        return _apply_per_basis(vectors, bases, decompose)

    decomposed = patterns.join(members, "left").withColumn(
        "patterns", decompose_udf("vec", "patterns")
    )
    return decomposed.select(*members.columns, "patterns.*")


def with_points(members: DataFrame, patterns: Lookup) -> DataFrame:
    """Return the members of smooth cohorts, each projected onto its cohort's axes as ``point``."""

    @arrow_udf("array<double>")
    def project_udf(vectors: pa.Array, bases: pa.Array) -> pa.Array:
        return _apply_per_basis(
            vectors, bases, lambda matrix, axes: as_lists(project(matrix, axes))
        )

    smooth_members = patterns.join(members).filter(isnotnull("axes"))
    return smooth_members.select(
        *members.columns, project_udf("vec", "axes").alias("point")
    )


def _apply_per_basis(
    vectors: pa.Array,
    bases: pa.Array,
    compute: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> pa.Array:
    """Apply ``compute`` to vectors grouped by length and basis, preserving the input order."""
    encoded_bases = bases.fill_null(b"").dictionary_encode()
    group_keys = (
        encoded_bases.indices.to_numpy().astype(np.int64) << 32
        | vectors.value_lengths()
    )
    order = np.argsort(group_keys)
    results = []
    for indices in np.split(order, np.flatnonzero(np.diff(group_keys[order])) + 1):
        matrix = as_matrix(vectors.take(indices))
        basis = np.frombuffer(encoded_bases[indices[0]].as_py(), np.float32).reshape(
            -1, matrix.shape[1]
        )
        results.append(compute(matrix, basis))
    return pa.concat_arrays(results).take(np.argsort(order))
