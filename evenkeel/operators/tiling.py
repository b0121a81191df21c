"""Partition a search into tiles, each small enough for one task.

Each group of vectors is partitioned into blocks, by hash or by similarity. A tile holds one block
for each member of a combination, and every combination belongs to exactly one tile. A single
shuffle replicates vectors to the tiles that need them; the combinations are never shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.kernels.tile import Kernel, Rows, Tile
from evenkeel.kernels.trees import Tree
from evenkeel.operators.joins import Lookup, row_hash
from evenkeel.operators.ordering import running_totals
from evenkeel.sources.folders import materialize

# Vectors per block for exhaustive scans, giving about 17 million triples per tile.
BLOCK_SIZE = 256
# Maximum elements in a block used only for matrix products (32 MB).
_MAX_BLOCK_ELEMENTS = 8_000_000
# Per-row overhead excluding the vector, measured in elements.
_ROW_OVERHEAD = 16
# Maximum elements in the sample used to build a tree, and minimum sampled points per split.
_MAX_TREE_ELEMENTS = 2_000_000
_MIN_POINTS_PER_CUT = 64
_VECTORS_PER_TASK = 5_000
_MAX_TASKS = 100_000
# A large group may span only a few input splits. Above this replication factor, repartition by
# block first to spread the replication across many tasks.
_HIGH_REPLICATION_FACTOR = 16
# Relative tolerance that widens norm bounds to cover rounding errors.
_TOLERANCE = 1e-9


class Pruning(NamedTuple):
    """Rule for pruning tiles using the triangle inequality.

    ``square`` is a member's squared norm, such as its variance. ``is_wanted`` takes the lower and
    upper bounds of that value for a sum within a tile, and returns whether to keep the tile.

    When searching by several norms, pass the largest squared norm as ``square`` and the smallest
    as ``least_square``. If ``ceiling`` names a column of per-member bounds, that column holds the
    tile's maximum when ``is_wanted`` is evaluated.
    """

    square: Column
    is_wanted: Callable[[Column, Column], Column]
    least_square: Column | None = None
    ceiling: str | None = None


@dataclass(frozen=True)
class Tiles:
    """Rows annotated with their ``tile``, their ``block`` and the tile's ``blocks``."""

    rows: DataFrame
    keys: Sequence[str]
    tasks: int

    def map(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on every tile, returning the keys followed by the ``schema`` columns."""
        output_schema = StructType.fromDDL(
            f"{schema_of(self.rows, self.keys)}, {schema}"
        )
        arrow_schema = to_arrow_schema(output_schema)

        def run_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from Tile.of(batches).run(kernel, arrow_schema)

        # Assign tiles to tasks round-robin; hash partitioning them would cause skew.
        num_tasks = max(min(self.tasks, _MAX_TASKS), 1)
        task_id = pmod(F.hash(*self.keys) + col("tile").cast("bigint"), lit(num_tasks))
        return (
            self.rows.withColumn("task", task_id.cast("int"))
            .repartitionById(num_tasks, "task")
            .groupBy("task", *self.keys, "tile")
            .applyInArrow(run_tile, output_schema)
        )


def map_all(tilings: Sequence[Tiles], kernel: Kernel, schema: str) -> DataFrame:
    """Run one kernel on several sets of tiles with the same keys and union the results."""
    return reduce(
        DataFrame.unionByName, (tiles.map(kernel, schema) for tiles in tilings)
    )


def schema_of(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the schema of the given columns as a DDL string."""
    types = dict(df.dtypes)
    return ", ".join(f"`{column}` {types[column]}" for column in columns)


def choose_task_count(spark: SparkSession, vectors: int) -> int:
    """Choose a task count for small tiles by vector count, as bytes are a poor proxy for cost."""
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(vectors / (cores * _VECTORS_PER_TASK))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used when the data size is unknown."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def wide_blocks_sql(
    spark: SparkSession,
    size: str,
    block_size: int = BLOCK_SIZE,
    length: str = "vec_length",
) -> str:
    """Return SQL for the number of blocks to split ``size`` vectors into for a matrix product.

    Each extra block replicates every vector once more, so use only enough blocks to keep the cores
    busy and each block within its memory limit.
    """
    for_parallelism = math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism))
    for_memory = f"ceil({size} * ({length} + {_ROW_OVERHEAD}) / {_MAX_BLOCK_ELEMENTS})"
    return f"int(greatest({for_memory}, least(ceil({size} / {block_size}), {for_parallelism}), 1))"


def single_tile_per_group(
    members: DataFrame, keys: Sequence[str], arity: int, num_tasks: int
) -> Tiles:
    """Build one tile per group, for groups that are known to be small."""
    return disjoint_tiles(members.withColumn("tile", lit(0)), keys, arity, num_tasks)


def disjoint_tiles(
    members: DataFrame, keys: Sequence[str], arity: int, num_tasks: int
) -> Tiles:
    """Build single-block tiles from members that already have a ``tile`` column."""
    blocks = array_repeat(lit(0), arity)
    return Tiles(
        members.withColumns({"block": lit(0), "blocks": blocks}), keys, num_tasks
    )


def neighbour_tiles(
    members: DataFrame, sizes: Lookup, norm: Column, tile_size: int
) -> Tiles:
    """Range-partition each group in ``sizes`` by ``norm`` into tiles of about ``tile_size``.

    No member is replicated, and every tile except a group's last has a multiple of three members.
    """
    tile_count_sql = f"ceil(size / {tile_size})"
    df = _with_rank(sizes.join(members), sizes.key, norm)
    tile = F.expr(f"((_rank - 1) div 3) * {tile_count_sql} div ceil(size / 3)").alias(
        "tile"
    )
    return disjoint_tiles(
        df.select(*members.columns, tile),
        sizes.key,
        3,
        *_sum_over_layout(sizes, tile_count_sql),
    )


def block_tiles(
    members: DataFrame,
    layout: Lookup,
    arity: int,
    pruning: Pruning | None = None,
    keep_together: str | None = None,
) -> Tiles:
    """Build one tile per combination of ``arity`` blocks, with replacement, within each group.

    ``layout`` gives each group's ``size`` and ``block_count``. With ``pruning``, members are
    partitioned by norm and tiles are pruned before the shuffle. Otherwise members are partitioned
    by hash, or by the integer column ``keep_together``.
    """
    num_blocks, num_tiles = _sum_over_layout(
        layout, "block_count", _multisets_sql("block_count", arity)
    )
    df = layout.join(members)
    if pruning:
        df = _assign_blocks_by_norm(df, layout.key, pruning)
    else:
        partition_key = col(keep_together) if keep_together else row_hash(members)
        df = df.withColumn("block", pmod(partition_key, "block_count").cast("int"))
    if arity * num_tiles > _HIGH_REPLICATION_FACTOR * num_blocks:
        df = df.repartition(min(num_blocks, _MAX_TASKS), *layout.key, "block")

    # Replicate each row for every non-decreasing combination of the tile's other blocks.
    other_block_cols = [f"_block_{index}" for index in range(1, arity)]
    min_block = lit(0)
    for block_col in other_block_cols:
        df = df.withColumn(
            block_col, explode(sequence(min_block, col("block_count") - 1))
        )
        min_block = col(block_col)
    if pruning:
        blocks = [col(name) for name in ("block", *other_block_cols)]
        lows, highs = (
            [get(bounds, block) for block in blocks] for bounds in ("_lows", "_highs")
        )
        upper_bound = sum(highs)
        lower_bound = greatest(
            lit(0), *(low + high - upper_bound for low, high in zip(lows, highs))
        )
        if pruning.ceiling:
            max_ceiling = greatest(*(get("_ceilings", block) for block in blocks))
            df = df.withColumn(pruning.ceiling, max_ceiling)
        df = df.where(pruning.is_wanted(lower_bound**2, upper_bound**2))
    tile_blocks = sort_array(array("block", *other_block_cols))
    df = df.select(*members.columns, "block", tile_blocks.alias("blocks"))
    return Tiles(df.withColumn("tile", _tile_number(arity)), layout.key, num_tiles)


def assign_blocks_by_tree(
    members: DataFrame,
    layout: Lookup,
    get_points: Callable[[Tile, np.ndarray], np.ndarray],
    get_granularity: Callable[[Tile], float] = lambda _: math.inf,
) -> DataFrame:
    """Assign each member to a ``block`` of near neighbours and materialize the result; see `Tree`.

    Each group in ``layout`` is hash-partitioned into parts of bounded size. The first part is the
    sample and is replicated to every task. Each task builds the same tree from it and uses that
    tree to assign its own part. ``get_points`` receives a mask of the task's sampled rows.
    """
    part_count_sql = (
        f"int(ceil(size * (size(vec) + {_ROW_OVERHEAD}) / {_MAX_TREE_ELEMENTS}))"
    )
    df = (
        layout.join(members)
        .withColumns({"_hash": row_hash(members), "_parts": F.expr(part_count_sql)})
        .withColumn("_own", F.expr("int(pmod(_hash, _parts))"))
        .withColumn(
            "tile",
            F.expr("explode(if(_own = 0, sequence(0, _parts - 1), array(_own)))"),
        )
    )
    value_cols = members.drop(*layout.key).columns

    def assign_blocks(tile: Tile) -> Iterator[Rows]:
        tile = Tile(tile.rows.sort_by("_hash"))
        hashes = tile.column("_hash")
        part_ids = tile.column("_own")
        num_blocks = tile.shared("block_count")
        is_sampled = part_ids == part_ids.min()
        is_owned = part_ids == tile.shared("tile")
        points = get_points(tile, is_sampled)
        min_points = _MIN_POINTS_PER_CUT if tile.shared("_parts") > 1 else 1
        tree = Tree.grow(
            points[is_sampled],
            hashes[is_sampled],
            num_blocks,
            get_granularity(tile),
            min_points,
        )
        owned_rows = tile.rows.filter(is_owned)
        blocks = tree.blocks_of(points[is_owned], hashes[is_owned])
        yield {name: owned_rows[name] for name in value_cols} | {"block": blocks}

    (num_tasks,) = _sum_over_layout(
        layout, part_count_sql.replace("size(vec)", "vec_length")
    )
    schema = f"{schema_of(members, value_cols)}, block int"
    return materialize(
        disjoint_tiles(df, layout.key, 1, num_tasks).map(assign_blocks, schema)
    )


def chosen_tiles(dealt: DataFrame, chosen: DataFrame, keys: Sequence[str]) -> Tiles:
    """Build one tile for each sorted triple of ``blocks`` in ``chosen``.

    ``dealt`` holds the members, each already assigned to a ``block``.
    """
    chosen = materialize(chosen.withColumn("tile", _tile_number(3)))
    num_tiles, num_blocks = chosen.selectExpr(
        "count(*)", "ifnull(max(blocks[2]), 0) + 1"
    ).first()
    # Each block is replicated by one task, so even a small table is replicated in parallel.
    num_tasks = min(
        max(num_blocks, shuffle_partitions(dealt.sparkSession)),
        max(num_tiles, 1),
        _MAX_TASKS,
    )
    tile_blocks = chosen.withColumn("block", explode(array_distinct("blocks"))).hint(
        "merge"
    )
    df = dealt.repartition(num_tasks, *keys, "block").join(
        tile_blocks, [*keys, "block"]
    )
    return Tiles(df, keys, num_tiles)


def _with_rank(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Add ``_rank``, the row number within each group in ascending ``sort_key`` order."""
    df = materialize(df.withColumns({"_order": sort_key, "_tie": row_hash(df)}))
    return running_totals(df, keys, ["_order", "_tie"], {"_rank": lit(1)})


def _assign_blocks_by_norm(
    df: DataFrame, keys: Sequence[str], pruning: Pruning
) -> DataFrame:
    """Range-partition each group by norm into equal-sized blocks.

    Per-block bounds are added in ``_lows``, ``_highs`` and, if applicable, ``_ceilings``.
    """
    least_square = (
        pruning.square if pruning.least_square is None else pruning.least_square
    )
    df = df.withColumns({"_norm": sqrt(pruning.square), "_least": sqrt(least_square)})
    block = F.expr("int((_rank - 1) * least(block_count, size) div size)")
    bound_aggs = {
        "_lows": F.min("_least") * (1 - _TOLERANCE),
        "_highs": F.max("_norm") * (1 + _TOLERANCE),
    }
    sort_key = col("_norm")
    if pruning.ceiling:
        bound_aggs["_ceilings"] = F.max(pruning.ceiling)
        # One high ceiling prevents pruning any tile of its block, so colocate such members.
        sort_key = when(2 * sqrt(pruning.ceiling) > sort_key, -sort_key).otherwise(
            sort_key
        )
    df = materialize(_with_rank(df, keys, sort_key).withColumn("block", block))
    bounds = (
        df.groupBy(*keys, "block")
        .agg(*(agg.alias(name) for name, agg in bound_aggs.items()))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("block", *bound_aggs))).alias("blocks"))
        .select(*keys, *(col(f"blocks.{name}").alias(name) for name in bound_aggs))
    )
    return Lookup(bounds, keys).join(df)


def grid_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    keep_together: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> Tiles:
    """Tile the per-group cross join of ``left`` (block 0) and ``right`` (block 1).

    Each pair of rows appears in exactly one tile. If a side has the ``keep_together`` column, its
    rows with the same value go to the same tiles. ``keys`` must include ``vec_length``.
    """

    def tag_side(side: DataFrame, block: int) -> DataFrame:
        hash_col = (
            xxhash64(keep_together) if keep_together in side.columns else row_hash(side)
        )
        return side.withColumns({"block": lit(block), "_hash": hash_col})

    spark = left.sparkSession
    df = tag_side(left, 0).unionByName(tag_side(right, 1), allowMissingColumns=True)
    grid_sizes = df.groupBy(*keys).agg(
        F.expr(wide_blocks_sql(spark, "count_if(block = 0)", block_size)).alias(
            "_height"
        ),
        F.expr(wide_blocks_sql(spark, "count_if(block = 1)", block_size)).alias(
            "_width"
        ),
    )
    layout = Lookup(grid_sizes.where("_height > 1 OR _width > 1"), keys)
    num_blocks, num_tiles = _sum_over_layout(
        layout, "_height + _width", "bigint(_height) * _width"
    )

    # Hash each left row to a grid row and each right row to a grid column, then replicate along it.
    df = layout.join(df, "left").fillna(1, ["_height", "_width"])
    df = df.withColumn("_own", F.expr("pmod(_hash, if(block = 0, _height, _width))"))
    if 2 * num_tiles > _HIGH_REPLICATION_FACTOR * num_blocks:
        df = df.repartition(shuffle_partitions(spark), *keys, "block", "_own")
    replica_index = F.expr("explode(sequence(0, if(block = 0, _width, _height) - 1))")
    tile = F.expr(
        "if(block = 0, _own * _width + _along, bigint(_along) * _width + _own)"
    )
    df = (
        df.withColumn("_along", replica_index)
        .withColumns({"tile": tile, "blocks": F.expr("array(0, 1)")})
        .drop("_hash", "_height", "_width", "_own", "_along")
    )
    return Tiles(df, keys, max(num_tiles, shuffle_partitions(spark)))


def _sum_over_layout(layout: Lookup, *exprs: str) -> list[int]:
    """Sum SQL expressions over a layout's groups, avoiding a Spark job for very small layouts."""
    if layout.rows is None:
        return list(
            layout.table.selectExpr(*(f"sum({expr})" for expr in exprs)).first()
        )
    rows = layout.table.selectExpr(*exprs).collect()
    return [sum(row[index] for row in rows) for index in range(len(exprs))]


def _multisets_sql(num_items: str, size: int) -> str:
    """Return SQL for the number of ways to choose ``size`` of ``num_items`` with replacement."""
    rising_factorial = " * ".join(
        f"bigint({num_items} + {offset})" for offset in range(size)
    )
    return f"({rising_factorial}) div {math.factorial(size)}"


def _tile_number(arity: int) -> Column:
    """Map sorted ``blocks`` to a dense zero-based tile id using the combinatorial number system."""
    return F.expr(
        " + ".join(_multisets_sql(f"blocks[{i}]", i + 1) for i in range(arity))
    )
