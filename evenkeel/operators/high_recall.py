"""Approximate search for cohorts too large for an all-pairs comparison.

The exact search finds light pairs and then their third vectors; see `evenkeel.kernels.screening`.
Both steps look for anticorrelated vectors. This module uses locality-sensitive filtering: each
vector is bucketed by the few random directions on which it has a large positive or negative
projection, and only vectors with opposite signs on the same direction are compared. The cost is
subquadratic. See Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching
with Applications to Lattice Sieving", SODA 2016.

The direction of a nearly flat vector is uninformative, so it is compared with all other vectors.
Vectors are replicated to each of their buckets, so they are bit-packed to reduce shuffle size.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, sort_array

from evenkeel.functions.columns import records
from evenkeel.functions.vectors import variance
from evenkeel.kernels import bit_packing, exact, screening
from evenkeel.kernels.arrays import as_lists, per_length
from evenkeel.kernels.tile import Rows, Tile
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.tiling import Tiles, grid_tiles
from evenkeel.operators.trends import with_trends
from evenkeel.sources.folders import materialize

_LABELS = ("line", "id")
_PAIR_SCHEMA = "x_line bigint, y_line bigint, x_id string, y_id string"

# A vector is nearly flat if its variance is at most this multiple of tau. For all other vectors,
# the bounds below give the minimum anticorrelation within a light pair, and between a pair's sum
# and its third vector.
_NEAR_FLAT_FACTOR = 2
_PAIR_ANTICORRELATION = 1 / 2 - 1 / (6 * _NEAR_FLAT_FACTOR)
_THIRD_ANTICORRELATION = math.sqrt(1 - 1 / _NEAR_FLAT_FACTOR)

# Cost of shuffling one vector, measured in inner products.
_COPY_COST = 2000
# There are many cells, so only very large ones are worth splitting.
_MAX_UNSPLIT_CELL_SIZE = 16_384
_DIRECTION_BATCH_SIZE = 512
_ELEMENTS_PER_BATCH = 1 << 20


class Directions(NamedTuple):
    """``count`` random directions with a projection threshold of ``reach`` standard deviations."""

    count: int
    reach: float

    @classmethod
    def cheapest(cls, vectors: int, opposition: float, miss: float) -> "Directions":
        """Minimize cost for a false negative rate of ``miss`` at anticorrelation ``opposition``."""
        candidates = []
        for reach in np.arange(1, 6, 0.25).tolist():
            count = math.ceil(
                -math.log(miss) / (2 * _joint_tail_probability(reach, opposition))
            )
            tail_prob = NormalDist().cdf(-reach)
            cost = count * (1 + 2 * tail_prob * _COPY_COST + tail_prob**2 * vectors)
            candidates.append((cost, cls(count, reach)))
        return min(candidates)[1]

    def leanings(self, vec: str, seed: int) -> Column:
        """Return a vector's bucket ids: 1-based direction indices, signed by the projection."""

        def project(matrix: np.ndarray) -> pa.Array:
            centred = exact.centre(matrix)
            rng = np.random.default_rng(seed)
            assignments = []
            normalized = (centred - centred.mean(axis=1, keepdims=True)).astype(
                np.float32
            )
            normalized /= np.maximum(
                np.linalg.norm(normalized, axis=1, keepdims=True), 1e-9
            )
            for start in range(0, self.count, _DIRECTION_BATCH_SIZE):
                shape = matrix.shape[1], min(_DIRECTION_BATCH_SIZE, self.count - start)
                projections = normalized @ rng.standard_normal(shape, dtype=np.float32)
                rows, columns = np.nonzero(np.abs(projections) >= self.reach)
                signs = np.where(projections[rows, columns] > 0, 1, -1)
                assignments.append((rows, signs * (start + columns + 1)))
            rows, bucket_ids = map(np.concatenate, zip(*assignments))
            offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(matrix))))
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), bucket_ids[np.argsort(rows)]
            )

        @arrow_udf("array<bigint>")
        def assign_buckets_udf(column: pa.Array) -> pa.Array:
            return per_length(column, project, _ELEMENTS_PER_BATCH)

        return assign_buckets_udf(vec)


def _joint_tail_probability(
    reach: float, correlation: float, step: float = 0.01
) -> float:
    """Return the probability that two correlated standard normals both exceed ``reach``."""
    normal = NormalDist()
    stddev = math.sqrt(1 - correlation**2)
    grid = np.arange(reach + step / 2, reach + 6, step)
    return step * sum(
        normal.pdf(x) * normal.cdf((correlation * x - reach) / stddev) for x in grid
    )


def high_recall_flat_triples(
    cohorts: Cohorts, tau: float, miss: float = 0.01
) -> DataFrame:
    """Find flat triples, returning each member's ``line`` and ``id`` and the exact ``var``.

    Each triple is missed with probability at most ``miss``, regardless of cohort size.
    """
    sums = _find_light_pairs(cohorts, tau, miss / 2)
    members = cohorts.members.withColumn("flat", variance() <= _NEAR_FLAT_FACTOR * tau)
    return _deduplicate_triples(
        _find_third_members(sums, members, cohorts, tau, miss / 2), cohorts.keys
    )


def _find_light_pairs(cohorts: Cohorts, tau: float, miss: float) -> DataFrame:
    """Find distinct light pairs with high recall, returning each pair's sum as ``vec``.

    Vectors that share patterns are bucketed by their residuals after removing those patterns.
    """
    directions = Directions.cheapest(cohorts.largest_group, _PAIR_ANTICORRELATION, miss)
    members, vector_col = cohorts.members, "vec"
    if patterns := cohorts.patterns(tau):
        members = with_trends(members, patterns)
        vector_col = "rest"
    bucket_cols = {
        "flat": variance(vector_col) <= _NEAR_FLAT_FACTOR * tau,
        "leanings": directions.leanings(vector_col, seed=1),
    }
    bucketed = materialize(
        _with_packed_vectors(members.withColumns(bucket_cols).drop("rest"))
    )
    tiles = _build_opposing_tiles(bucketed, bucketed, cohorts, one_way=True)
    sums = tiles.map(
        lambda tile: _light_pair_sums(tile, tau), f"{_PAIR_SCHEMA}, vec array<bigint>"
    )
    return sums.dropDuplicates([*cohorts.keys, "x_line", "y_line"])


def _find_third_members(
    sums: DataFrame, members: DataFrame, cohorts: Cohorts, tau: float, miss: float
) -> DataFrame:
    """Find, with high recall, the vectors that make a pair's sum flat. May return duplicates."""
    directions = Directions.cheapest(
        cohorts.largest_group, _THIRD_ANTICORRELATION, miss
    )
    left, right = (
        materialize(
            _with_packed_vectors(
                side.withColumn("leanings", directions.leanings("vec", seed=2))
            )
        )
        for side in (sums.withColumn("id", col("x_id")), members)
    )
    tiles = _build_opposing_tiles(left, right, cohorts, one_way=False)
    schema = f"{_PAIR_SCHEMA}, z_line bigint, z_id string, var double"
    return tiles.map(lambda tile: _match_third_members(tile, tau), schema).filter(
        "y_id != z_id"
    )


def _with_packed_vectors(df: DataFrame) -> DataFrame:
    @arrow_udf("binary")
    def pack_vectors_udf(vectors: pa.Array) -> pa.Array:
        return per_length(vectors, lambda matrix: bit_packing.pack(matrix[:, None]))

    return df.withColumn("vec", pack_vectors_udf("vec"))


def _build_opposing_tiles(
    left: DataFrame, right: DataFrame, cohorts: Cohorts, one_way: bool
) -> Tiles:
    """Build tiles pairing each left row with right rows that are in an opposite bucket or flat.

    ``cell`` is the bucket id, or 0 for flat rows. In a self-join, ``one_way`` prevents a direction
    from producing the same pair in both orders.
    """
    left_cells = "filter(leanings, n -> n > 0)" if one_way else "leanings"
    right_cells = "filter(leanings, n -> n < 0)" if one_way else "leanings"
    left = left.withColumn("cell", expr(f"explode(array_append({left_cells}, 0L))"))
    right = right.withColumn(
        "cell", expr(f"explode(if(flat, array(0L), transform({right_cells}, n -> -n)))")
    )
    sides = left.drop("leanings"), right.drop("leanings")
    return grid_tiles(
        *sides, [*cohorts.cohort_keys, "cell"], block_size=_MAX_UNSPLIT_CELL_SIZE
    )


def _light_pair_sums(tile: Tile, tau: float) -> Iterator[Rows]:
    batch_size = max(_ELEMENTS_PER_BATCH // tile.shared("vec_length"), 1)
    for pairs in screening.light_pairs(tile, tau):
        for start in range(0, len(pairs), batch_size):
            batch = pairs[start : start + batch_size]
            x, y = batch.each(tile.vectors)
            yield batch.labels(_LABELS) | {"vec": as_lists(x.astype(np.int64) + y)}


def _match_third_members(tile: Tile, tau: float) -> Iterator[Rows]:
    for matches in screening.flat_pairs(tile, tau):
        sums, thirds = (
            matches.tile.rows.drop_columns("vec").take(idx) for idx in matches.members
        )
        pair = {
            f"{name}_{label}": sums[f"{name}_{label}"]
            for name in "xy"
            for label in _LABELS
        }
        yield pair | {
            "z_line": thirds["line"],
            "z_id": thirds["id"],
            "var": matches.score(),
        }


def _deduplicate_triples(triples: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate triples that were found through multiple pairs or directions."""
    members = records({"id": col(f"{n}_id"), "line": col(f"{n}_line")} for n in "xyz")
    distinct = triples.select(
        *keys, sort_array(members).alias("members"), "var"
    ).distinct()
    label_cols = [
        distinct.members[i][label].alias(f"{name}_{label}")
        for label in _LABELS
        for i, name in enumerate("xyz")
    ]
    return distinct.select(*keys, *label_cols, "var")
