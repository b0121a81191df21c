"""Prune the tiles of a sketch search using precomputed bounds, before shuffling vectors to them.

A tree partitions each crowded cohort into blocks of similar magnitude and direction. One pass over
all pairs, far cheaper than one over all triples, computes the weight ranges of each block pair (see
`evenkeel.kernels.sketch_bounds`). Joining those narrow rows bounds the estimates within each tile.
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, expr, get, when

from evenkeel.kernels import sketch_bounds
from evenkeel.kernels.count_min import CountMin
from evenkeel.kernels.sketch_bounds import Cell
from evenkeel.kernels.tile import Tile
from evenkeel.kernels.trees import project_onto_principal_axes
from evenkeel.operators import tiling
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.tiling import Tiles
from evenkeel.sources.folders import materialize

_SIDES = ("ab", "ac", "bc")

# Count ordered selections without replacement, then subtract those with a duplicate id. At least
# one block pair must have no duplicate ids (twins), or a triple could hold one id three times.
_TRIPLE_COUNT_SQL = """
(a_size * (b_size - int(a = b)) * (c_size - int(a = c) - int(b = c))
  - ab_twins * (c_size - int(a = c) - int(b = c))
  - ac_twins * (b_size - int(a = b) - int(b = c))
  - bc_twins * (a_size - int(a = b) - int(a = c)))
div CASE WHEN a = c THEN 6 WHEN a = b OR b = c THEN 2 ELSE 1 END
"""
_IS_COUNTABLE_SQL = "least(ab_twins, ac_twins, bc_twins) = 0"


class BoundedTiles:
    """Tiles of the crowded cohorts, classified by comparing their bounds with the grid cells."""

    def __init__(self, cohorts: Cohorts, cells: Sequence[Cell]) -> None:
        self._keys = cohorts.cohort_keys
        self._cells = cells
        self._shapes = shapes = list(dict.fromkeys(shape for shape, _ in cells))

        def project_members(tile: Tile, is_sampled: np.ndarray) -> np.ndarray:
            zero_factors = np.zeros((len(tile), 1))
            factors = np.hstack(
                [
                    next(sketch_bounds.covariance_factors(tile, s), zero_factors)
                    for s in shapes
                ]
            )
            return project_onto_principal_axes(factors, factors[is_sampled])

        self._members = tiling.assign_blocks_by_tree(
            cohorts.members, cohorts.scan_layout(), project_members
        )
        leaves = self._members.withColumnRenamed("block", "leaf")
        block_pairs = cohorts.wide_tiles(leaves, keep_together="leaf").map(
            lambda tile: sketch_bounds.block_ranges(tile, shapes),
            sketch_bounds.RANGES_SCHEMA,
        )
        self._triangles = _triangles(materialize(block_pairs), self._keys)

    def _range(self, shape: CountMin) -> list[Column]:
        """Return a tile's lower and upper estimate bounds, both null for other sketch shapes."""

        def row_bound(bound_name: str, row: int) -> Column:
            side_weights = (
                col(f"{side}_{bound_name}")[self._shapes.index(shape)]
                for side in _SIDES
            )
            return sum(get(weights, row) for weights in side_weights) / 2

        return [
            array_min(
                array(*(row_bound(bound_name, row) for row in range(shape.depth)))
            )
            for bound_name in ("lows", "highs")
        ]

    def _some_pass(self, cell: Cell) -> Column:
        return cell[1].may_pass(*self._range(cell[0])).eqNullSafe(True)

    def _all_pass(self, cell: Cell) -> Column:
        return cell[1].must_pass(*self._range(cell[0])).eqNullSafe(True) & expr(
            _IS_COUNTABLE_SQL
        )

    def _is_undecided(self) -> Column:
        return reduce(
            operator.or_, (self._some_pass(c) & ~self._all_pass(c) for c in self._cells)
        )

    def _tiles(self, condition: Column) -> Tiles:
        block_triples = self._triangles.filter(condition)
        tile_blocks = block_triples.select(
            *self._keys, array("a", "b", "c").alias("blocks")
        )
        return tiling.chosen_tiles(self._members, tile_blocks, self._keys)

    def with_matches(self) -> Tiles:
        """Return the tiles that may contain a match for any cell."""
        return self._tiles(reduce(operator.or_, map(self._some_pass, self._cells)))

    def undecided(self) -> Tiles:
        """Return the tiles whose match count for some cell cannot be derived from the bounds."""
        return self._tiles(self._is_undecided())

    def decided_counts(self) -> DataFrame:
        """Return the per-cell match ``counts`` of each tile that the bounds fully decide."""
        counts = [
            when(self._all_pass(cell), expr(_TRIPLE_COUNT_SQL)) for cell in self._cells
        ]
        decided = self._triangles.filter(~self._is_undecided())
        return decided.select(*self._keys, array(*counts).alias("counts"))


def _triangles(block_pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per block triple ``a <= b <= c``, with the statistics of its three pairs."""

    def select_side(name: str, *size_exprs: str) -> DataFrame:
        stat_exprs = (
            f"{column} AS {name}_{column}" for column in ("twins", "lows", "highs")
        )
        block_exprs = f"a AS {name[0]}", f"b AS {name[1]}"
        return block_pairs.select(
            *keys, *map(expr, (*block_exprs, *size_exprs, *stat_exprs))
        ).hint("merge")

    # The first join fans out, so its input size is a poor basis for the partition count.
    num_partitions = tiling.shuffle_partitions(block_pairs.sparkSession)
    return (
        select_side("ab", "a_size", "b_size")
        .repartition(num_partitions, *keys, "b")
        .join(select_side("bc", "b_size AS c_size"), [*keys, "b"])
        .join(select_side("ac"), [*keys, "a", "c"])
    )
