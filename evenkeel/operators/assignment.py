"""Partition each cohort into triples so that no pairwise swap lowers their total variance."""

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from evenkeel.kernels import measures
from evenkeel.kernels.tile import Combinations, Rows, Tile
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup
from evenkeel.operators.ordering import top_k
from evenkeel.operators.tiling import disjoint_tiles, grid_tiles, schema_of
from evenkeel.sources.folders import materialize

_ASSIGNMENT_SCHEMA = "id string, group_id string, var double"
# Swaps only involve pairs, so a task can hold more vectors than in a scan of triples.
_BLOCKS_PER_SWAP_TILE = 2
# Maximum groups routed to one anchor per round. The rest anchor themselves and retry next round.
_GROUPS_PER_ANCHOR = 4
_GROUP_BATCH_SIZE = 64


def assign_triples(cohorts: Cohorts) -> DataFrame:
    """Assign each unique ``id`` to a triple, returning its ``group_id`` (smallest id) and ``var``.

    Up to two vectors per cohort remain unassigned and get nulls. The result is a local optimum: no
    swap of two vectors, including unassigned ones, lowers the total variance.
    """
    assignments = cohorts.small_tiles(1).map(_assign_single_tile, _ASSIGNMENT_SCHEMA)
    if cohorts.crowded:
        assignments = assignments.unionByName(
            _assign_large_cohorts(cohorts).select(assignments.columns)
        )
    return assignments.drop("vec_length")


def _assign_single_tile(tile: Tile) -> Iterator[Rows]:
    yield _assignment_columns(tile, _improve_by_swaps(tile, _order_by_variance(tile)))


def _order_by_variance(tile: Tile) -> np.ndarray:
    """Sort row indices by ascending variance, since only vectors of similar scale can cancel out."""
    (covariances,), _ = tile.derive(measures.variance)
    return np.lexsort([tile.ranks, covariances.diagonal().astype(np.float64)])


def _swap_deltas(covariances: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compute the change in the triples' total variance from swapping each pair of positions."""
    num_assigned = len(order) // 3 * 3
    groups = np.arange(len(order)) // 3
    ordered_cov = covariances[np.ix_(order, order[:num_assigned])]
    group_cov = np.repeat(
        ordered_cov[:, 0::3] + ordered_cov[:, 1::3] + ordered_cov[:, 2::3], 3, axis=1
    )
    # cost[a, b]: variance that the vector at position a would contribute at position b.
    cost = np.zeros_like(covariances)
    cost[:, :num_assigned] = covariances.diagonal()[order, None] + 2 * (
        group_cov - ordered_cov
    )
    deltas = cost - cost.diagonal()
    return np.where(groups[:, None] == groups, 0, deltas + deltas.T)


def _improve_by_swaps(tile: Tile, order: np.ndarray) -> np.ndarray:
    """Swap rows until no swap lowers the variance. Every three entries of ``order`` form a triple."""
    (covariances,), _ = tile.derive(measures.variance)
    order = order.copy()
    while True:
        deltas = _swap_deltas(covariances, order)
        partners = deltas.argmin(axis=1)
        gains = -deltas.min(axis=1)
        if not gains.any():
            return order
        # Swaps on disjoint pairs of groups are independent, so apply many in one pass.
        modified_groups = set()
        for a in sorted(np.flatnonzero(gains), key=gains.__getitem__, reverse=True):
            if modified_groups.isdisjoint(groups := (a // 3, partners[a] // 3)):
                modified_groups.update(groups)
                order[[a, partners[a]]] = order[[partners[a], a]]


def _assignment_columns(tile: Tile, order: np.ndarray) -> dict:
    """Build the output columns, with rows in the given order."""
    num_assigned = len(order) // 3 * 3
    ids = tile.rows["id"]
    triples = Combinations(tile, order[:num_assigned].reshape(-1, 3).T)
    groups = pa.array(
        np.arange(len(order)) // 3, mask=np.arange(len(order)) >= num_assigned
    )
    return {
        "id": ids.take(order),
        "group_id": triples.labels()["x_id"].take(groups),
        "var": pa.array(triples.score()).take(groups),
    }


def _assign_large_cohorts(cohorts: Cohorts) -> DataFrame:
    """Optimize large cohorts in bounded-size tiles, co-locating groups that benefit from a swap.

    A group (the ``team`` column) is a triple or a cohort's unassigned vectors. In each round, one
    job compares the groups just optimized with all others, and those with an improving swap are
    co-located with their best partners. The rest are inactive for that round. A cohort with no
    active groups has converged and is excluded from later rounds.
    """
    keys = cohorts.cohort_keys
    schema = f"{_ASSIGNMENT_SCHEMA}, team string, {schema_of(cohorts.members, ['vec'])}, has_met boolean"
    num_tiles = ceil(3 * count("*") / (_BLOCKS_PER_SWAP_TILE * cohorts.block_size))
    initial_tiles = cohorts.neighbour_tiles(_BLOCKS_PER_SWAP_TILE)
    state = materialize(
        initial_tiles.map(
            lambda tile: [_build_group_state(tile, _order_by_variance(tile))], schema
        )
    )
    converged = []
    for iteration in itertools.count():
        tiles = grid_tiles(
            state.filter("has_met"), state, keys, "team", cohorts.block_size
        )
        proposals = tiles.map(
            _propose_swaps, "team string, change double, partner string"
        )
        anchors = Lookup(_choose_anchors(proposals, keys, iteration), [*keys, "team"])
        if not anchors:
            return reduce(DataFrame.unionByName, converged, state)
        active_cohorts = Lookup(
            anchors.table.groupBy(keys).agg(num_tiles.alias("meetings")), keys
        )
        converged.append(materialize(active_cohorts.join(state, "anti")))
        with_anchors = anchors.join(active_cohorts.join(state), "left")
        inactive_rows = with_anchors.filter("host IS NULL").withColumn(
            "has_met", lit(False)
        )
        tile_id = pmod(xxhash64("host", lit(iteration)), "meetings")
        active_rows = with_anchors.filter("host IS NOT NULL").withColumn(
            "tile", tile_id
        )
        optimized = disjoint_tiles(active_rows, keys, 1, initial_tiles.tasks).map(
            _optimize_tile, schema
        )
        # Repartition the inactive rows so the partition count does not grow with every round.
        inactive_rows = inactive_rows.select(optimized.columns).repartition(
            initial_tiles.tasks, "id"
        )
        state = materialize(optimized.unionByName(inactive_rows))


def _build_group_state(tile: Tile, order: np.ndarray) -> Rows:
    """Optimize an assignment and return its output columns plus the state for later rounds."""
    order = _improve_by_swaps(tile, order)
    columns = _assignment_columns(tile, order)
    group_keys = columns["group_id"].fill_null(columns["id"][-1])
    return columns | {
        "team": group_keys,
        "vec": tile.rows["vec"].take(order),
        "has_met": True,
    }


def _optimize_tile(tile: Tile) -> Iterator[Rows]:
    """Jointly optimize the groups in a tile. Unassigned rows (null ``group_id``) sort last."""
    order = _order_by_variance(tile)
    yield _build_group_state(
        tile, order[pc.sort_indices(tile.rows["group_id"].take(order)).to_numpy()]
    )


def _propose_swaps(tile: Tile) -> Iterator[Rows]:
    """Yield groups with an improving swap and their best ``partner``, per grid tile batch pair."""
    group_keys, groups = np.unique(tile.column("team"), return_inverse=True)
    is_unassigned = tile.rows["group_id"].is_null().to_numpy(zero_copy_only=False)
    for left, right in itertools.product(
        *(_split_on_group_boundaries(groups, span) for span in tile.spans)
    ):
        rows = np.concatenate([left, right[~np.isin(groups[right], groups[left])]])
        rows = rows[np.lexsort([groups[rows], is_unassigned[rows]])]
        (covariances,), _ = measures.variance(tile.vectors[rows])
        order = np.arange(len(rows))
        deltas = _swap_deltas(covariances, order).astype(np.float64)
        for axis in (0, 1):
            deltas = np.minimum.reduceat(deltas, order[::3], axis)
        batch_groups = groups[rows[::3]]
        best_deltas = deltas.min(axis=1)
        partners = np.where(
            deltas == best_deltas[:, None], batch_groups, len(group_keys)
        ).min(axis=1)
        can_improve = best_deltas < 0
        yield {
            "team": group_keys[batch_groups[can_improve]],
            "change": best_deltas[can_improve],
            "partner": group_keys[partners[can_improve]],
        }


def _split_on_group_boundaries(groups: np.ndarray, span: slice) -> list[np.ndarray]:
    """Split a span's row indices into non-empty batches, keeping each group in one batch."""
    rows = span.start + np.argsort(groups[span])
    _, starts = np.unique(groups[rows], return_index=True)
    return np.split(rows, starts[::_GROUP_BATCH_SIZE])[1:]


def _choose_anchors(
    proposals: DataFrame, keys: Sequence[str], iteration: int
) -> DataFrame:
    """Map each group (``team``) with an improving swap to the anchor (``host``) that sets its tile.

    A hash-based priority decides whether the group or its best partner is the anchor. The two
    groups in a cohort's best swap propose each other and compute the same priorities, so every
    round makes progress.
    """

    def hash_priority(group_col: str) -> Column:
        return struct(
            F.hash(group_col, lit(iteration)).alias("lot"), col(group_col).alias("name")
        )

    best_swaps = proposals.groupBy(*keys, "team").agg(
        F.min(struct("change", "partner")).alias("best")
    )
    best_swaps = materialize(best_swaps.select(*keys, "team", "best.*"))
    candidates = best_swaps.withColumn(
        "host", least(hash_priority("team"), hash_priority("partner"))["name"]
    )
    accepted = top_k(
        candidates, [*keys, "host"], ["change", "team"], _GROUPS_PER_ANCHOR
    )
    return (
        best_swaps.unionByName(accepted, allowMissingColumns=True)
        .groupBy(*keys, "team")
        .agg(coalesce(F.max("host"), "team").alias("host"))
    )
