"""Build the tiles for the indexed search of smooth cohorts; see `evenkeel.kernels.grid_index`.

A tree partitions the members into blocks by their points, splitting on one axis while that helps
and then on the next. The negated sum of two blocks overlaps only a few third blocks, so the number
of tiles grows roughly quadratically with the number of blocks rather than cubically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from evenkeel.kernels.arrays import as_matrix
from evenkeel.kernels.grid_index import MARGIN, STRETCH, search_radius
from evenkeel.kernels.trees import MAX_AXES
from evenkeel.operators import tiling
from evenkeel.operators.joins import Lookup
from evenkeel.operators.tiling import Tiles


def index_tiles(
    members: DataFrame, layout: Lookup, tau: float | str, fresh: str | None = None
) -> Tiles:
    """Use each member's ``point`` to find the layout's tiles that may hold a low-variance triple.

    If ``fresh`` names a column flagging new members, the triple must include one. With few new
    members, the number of tiles grows only linearly with the number of blocks.
    """
    assigned_members = tiling.assign_blocks_by_tree(
        members,
        layout,
        lambda tile, _: as_matrix(tile.rows["point"]),
        lambda tile: search_radius(tile.bound(tau)),
    )
    return tiling.chosen_tiles(
        assigned_members,
        _offsetting_blocks(assigned_members, layout.key, tau, fresh),
        layout.key,
    )


def _offsetting_blocks(
    assigned_members: DataFrame,
    keys: Sequence[str],
    tau: float | str,
    fresh: str | None,
) -> DataFrame:
    """Find triples of ``blocks`` whose summed bounding box is within search radius of the origin."""
    boxes = {"whole": _bounding_box(lit(True))} | (
        {"fresh": _bounding_box(col(fresh))} if fresh else {}
    )
    block_struct = struct("block", *(box.alias(name) for name, box in boxes.items()))
    candidates = (
        assigned_members.groupBy(*keys, "block")
        .agg(block_struct.alias("_block"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("_block")).alias("_blocks"))
    )
    start_index, blocks = lit(0), []
    for name in ("_a", "_b", "_c"):
        candidates = candidates.withColumn(
            name, explode(sequence(start_index, size("_blocks") - 1))
        )
        start_index = col(name)
        blocks.append(get("_blocks", start_index))
    tau_col = col(tau) if isinstance(tau, str) else lit(tau)
    radius = sqrt(greatest(tau_col, lit(0))) * STRETCH + MARGIN
    a, b, c = blocks
    within_radius = candidates.filter(_gap(a.whole, b.whole, c.whole) <= radius)
    if fresh:
        orderings = (a, b, c), (b, a, c), (c, a, b)
        distances = (
            when(x.fresh.isNotNull(), _gap(x.fresh, y.whole, z.whole))
            for x, y, z in orderings
        )
        within_radius = within_radius.filter(least(*distances) <= radius)
    return within_radius.select(*keys, array(a.block, b.block, c.block).alias("blocks"))


def _bounding_box(condition: Column) -> Column:
    """Aggregate points matching ``condition`` into ``lows`` and ``highs``; null if none match."""
    coordinates = [
        when(condition, zeroifnull(get("point", axis))) for axis in range(MAX_AXES)
    ]
    lows, highs = (array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max))
    return when(bool_or(condition), struct(lows.alias("lows"), highs.alias("highs")))


def _gap(*boxes: Column) -> Column:
    """Return the Euclidean distance from the origin to the Minkowski sum of the boxes."""
    axis_distances = [
        greatest(
            sum(b.lows[axis] for b in boxes), -sum(b.highs[axis] for b in boxes), lit(0)
        )
        for axis in range(MAX_AXES)
    ]
    return sqrt(sum(distance**2 for distance in axis_distances))
