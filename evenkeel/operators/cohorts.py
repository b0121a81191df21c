"""Cohorts (groups of vectors that may be combined) and scans over their combinations."""

import copy
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from evenkeel.functions.sketches import flatten_packed_sketch, has_packed_sketches
from evenkeel.functions.vectors import is_valid_vector, variance
from evenkeel.kernels import screening
from evenkeel.kernels.grid_index import indexed_triples
from evenkeel.kernels.tile import Combinations, Kernel, Reducer, Rows, Tile
from evenkeel.operators import tiling
from evenkeel.operators.joins import Lookup
from evenkeel.operators.smooth import index_tiles
from evenkeel.operators.tiling import BLOCK_SIZE, Pruning, Tiles
from evenkeel.operators.trends import (
    cohort_patterns,
    smooth_cohorts,
    with_points,
    with_trends,
)
from evenkeel.sources.folders import materialize

# Variance threshold: a constant, or the name of a key column with a per-group threshold.
Tau = float | str

# With fewer blocks, most of a large cohort's triples would be skewed into one or two tiles.
_MIN_BLOCKS = 4
_MAX_FULL_SCAN_BLOCKS = 4

# Internal columns that searches add to member rows during tiling.
_RESERVED_COLUMNS = set(
    "axes block block_count blocks leaf pack partners patterns place point rest salt salts size "
    "task tile trend".split()
)


class Cohorts:
    """The valid vectors of a table, grouped by ``keys`` and vector length.

    ``vectors`` must have ``vec``, non-null key columns and a non-null ``id``. Other columns are
    passed through. Duplicate ids are allowed if another column distinguishes their rows; rows with
    the same id are never combined. The input is read more than once, so it must be deterministic.

    A cohort of up to ``block_size`` vectors fits in one tile. Larger ones (see `crowded`) are split.
    A task holds three blocks in memory, so lower ``block_size`` for vectors of 100,000+ elements.
    """

    def __init__(
        self, vectors: DataFrame, keys: Sequence[str] = (), block_size: int = BLOCK_SIZE
    ) -> None:
        if conflicts := _RESERVED_COLUMNS.intersection(vectors.columns):
            raise ValueError(
                f"rename or drop the columns {sorted(conflicts)}, which searches use"
            )
        self.spark = vectors.sparkSession
        self.vectors = vectors
        self.keys = list(keys)
        self.cohort_keys = [*keys, "vec_length"]
        self.block_size = block_size
        self._patterns: dict[Tau, Lookup | None] = {}

    @cached_property
    def members(self) -> DataFrame:
        """The rows with a valid vector, with ``vec_length`` added."""
        return self.vectors.filter(is_valid_vector()).withColumn(
            "vec_length", F.size("vec")
        )

    def sizes(self) -> DataFrame:
        """Return the row count of each cohort as ``size``."""
        return self.members.groupBy(self.cohort_keys).agg(count("*").alias("size"))

    @cached_property
    def _census(self) -> Row:
        """Upper bounds on the total and largest cohort size, computed from the key columns only."""
        group_counts = self.vectors.groupBy(self.keys).count()
        return group_counts.selectExpr(
            "coalesce(sum(count), 0) AS vectors", "coalesce(max(count), 0) AS largest"
        ).collect()[0]

    @property
    def largest_group(self) -> int:
        """An upper bound on the size of any cohort."""
        return self._census.largest

    @cached_property
    def crowded(self) -> Lookup | None:
        """The sizes of the large cohorts (over ``block_size`` rows), or None if there are none."""
        if self.keys and self.largest_group <= self.block_size:
            return None
        return (
            Lookup(self.sizes().filter(col("size") > self.block_size), self.cohort_keys)
            or None
        )

    def split(self, size: int | None = None) -> tuple[Self, DataFrame | None]:
        """Split into cohorts of up to ``size`` vectors and the members of larger cohorts, if any.

        ``size`` defaults to the limit up to which a full scan outperforms several pruned searches.
        """
        size = size or _MAX_FULL_SCAN_BLOCKS * self.block_size
        if self.largest_group <= size:
            return self, None
        larger = Lookup(self.sizes().filter(col("size") > size), self.cohort_keys)
        if not larger:
            return self, None
        smaller = type(self)(
            larger.join(self.members, "anti"), self.keys, self.block_size
        )
        return smaller, larger.join(self.members, "semi")

    def small_tiles(self, arity: int) -> Tiles:
        """Build one tile for each cohort of up to ``block_size`` vectors."""
        return self._small_tiles(self.members, arity)

    def _small_tiles(self, members: DataFrame, arity: int) -> Tiles:
        members = self.crowded.join(members, "anti") if self.crowded else members
        # Without keys there is only one cohort per vector length, so a count job is not worthwhile.
        num_tasks = tiling.choose_task_count(
            self.spark, self._census.vectors if self.keys else 1
        )
        return tiling.single_tile_per_group(members, self.cohort_keys, arity, num_tasks)

    def crowded_members(self) -> DataFrame:
        """Return the members of the large cohorts."""
        return self.crowded.join(self.members, "semi")

    def neighbour_tiles(self, blocks: int) -> Tiles:
        """Partition large cohorts into tiles of ``blocks`` blocks with similar variance."""
        size = blocks * self.block_size
        return tiling.neighbour_tiles(self.members, self.crowded, variance(), size)

    def _layout(self, block_count: str) -> Lookup:
        """Return the large cohorts with ``block_count``, given as a SQL expression on ``size``."""
        layout = self.crowded.table.withColumn("block_count", expr(block_count))
        return Lookup(layout, self.cohort_keys, stored=True)

    def scan_layout(self) -> Lookup:
        """Return a block layout sized so that one task can scan all triples across three blocks."""
        return self._layout(
            f"int(greatest(ceil(size / {self.block_size}), {_MIN_BLOCKS}))"
        )

    def _wide_layout(self) -> Lookup:
        return self._layout(tiling.wide_blocks_sql(self.spark, "size", self.block_size))

    def wide_tiles(self, members: DataFrame, keep_together: str | None = None) -> Tiles:
        """Build two-block tiles that cover every pair of members within each large cohort."""
        return tiling.block_tiles(members, self._wide_layout(), 2, None, keep_together)

    def patterns(self, tau: Tau) -> Lookup | None:
        """Return any shared patterns in large cohorts that would slow a search for ``tau``."""
        if self.crowded and tau not in self._patterns:
            learned_patterns = cohort_patterns(self.members, self.crowded, tau)
            self._patterns[tau] = Lookup(learned_patterns, self.cohort_keys) or None
        return self._patterns.get(tau)

    def split_smooth(
        self, tau: Tau, fresh: str | None = None
    ) -> tuple[Self, Tiles | None]:
        """Split into cohorts that need no index and index tiles for the smooth cohorts, if any."""
        keys = self.cohort_keys
        patterns = self.patterns(tau)
        smooth = smooth_cohorts(patterns)
        if not smooth:
            return self, None
        others = copy.copy(self)
        others.members = smooth.join(self.members, "anti")
        others.crowded = (
            Lookup(smooth.join(self.crowded.table, "anti"), keys, stored=True) or None
        )
        layout = Lookup(
            smooth.join(self._wide_layout().table, "semi"), keys, stored=True
        )
        return others, index_tiles(
            with_points(self.members, patterns), layout, tau, fresh
        )

    def screening_tiles(self) -> list[Tiles]:
        """Build tiles that cover every pair once, kept few and large for matrix multiplication."""
        return [
            self.small_tiles(2),
            *([self.wide_tiles(self.members)] if self.crowded else []),
        ]

    def map_tiles(
        self, arity: int, kernel: Kernel, schema: str, pruning: Pruning | None = None
    ) -> DataFrame:
        """Run ``kernel`` on tiles that cover every combination of ``arity`` members exactly once.

        The result has the cohort keys and ``vec_length``, followed by the columns of ``schema``.
        """
        tilings = [self.small_tiles(arity)]
        if self.crowded:
            tilings.insert(
                0, tiling.block_tiles(self.members, self.scan_layout(), arity, pruning)
            )
        return tiling.map_all(tilings, kernel, schema)

    def scan(
        self,
        reducer: Reducer,
        schema: str,
        arity: int = 3,
        pruning: Pruning | None = None,
    ) -> DataFrame:
        """Apply ``reducer`` to all combinations in chunks. Tasks emit only the reduced rows."""

        def kernel(tile: Tile) -> Iterator[Rows]:
            return map(reducer, tile.combinations())

        return self.map_tiles(arity, kernel, schema, pruning)

    def scan_flat(
        self, tau: Tau, reducer: Reducer, schema: str, fresh: str | None = None
    ) -> DataFrame:
        """Like `scan`, but only for triples whose variance is at most ``tau``.

        Large cohorts use light pairs as candidates; see `evenkeel.kernels.screening`. If there are
        few light pairs, they are materialized and tested against every third vector. If there are
        many, the third vector is found by index lookup; see `evenkeel.kernels.grid_index`.

        ``fresh`` optionally names a non-null boolean column. The search is then limited to triples
        with at least one flagged member, which allows incremental updates of an earlier result.
        """

        def scan_exhaustive(tile: Tile) -> Iterator[Rows]:
            threshold = tile.bound(tau)
            for triples in tile.combinations():
                if matches := triples[triples.score() <= threshold].holding(fresh):
                    yield reducer(matches)

        def scan_indexed(tile: Tile) -> Iterator[Rows]:
            return map(reducer, indexed_triples(tile, tile.bound(tau), fresh))

        result = self.small_tiles(3).map(scan_exhaustive, schema)
        others, smooth_tiles = self.split_smooth(tau, fresh)
        if smooth_tiles:
            result = smooth_tiles.map(scan_indexed, schema).unionByName(result)
        if not others.crowded:
            return result
        members, packed_pairs = others.light_pairs(tau)
        tiles = tiling.grid_tiles(
            packed_pairs, members, self.cohort_keys, "pack", self.block_size
        )
        return complete_light_pairs(tiles, tau, reducer, schema, fresh).unionByName(
            result
        )

    def light_pairs(self, tau: Tau) -> tuple[DataFrame, DataFrame]:
        """Return the large cohorts' members (with trends where useful) and packed light pairs."""

        def find_pairs(tile: Tile) -> Iterator[Combinations]:
            return screening.light_pairs(tile, tile.bound(tau))

        members = self.crowded_members()
        if patterns := self.patterns(tau):
            members = materialize(with_trends(members, patterns).drop("rest"))
        return members, materialize(pack_pairs(self.wide_tiles(members), find_pairs))


class SketchCohorts(Cohorts):
    """Cohorts over the output of `sketch_build`, for searches that score by sketch.

    Sketches of different shapes form different cohorts. ``vec`` holds the row-major sketch values.
    """

    def __init__(
        self,
        sketches: DataFrame,
        keys: Sequence[str] = (),
        block_size: int = BLOCK_SIZE,
    ) -> None:
        super().__init__(sketches, keys, block_size)
        self.cohort_keys = [*keys, "vec_length", "width", "depth"]

    @cached_property
    def members(self) -> DataFrame:
        """All sketches, flattened into ``vec``."""
        if "vec" in self.vectors.columns:
            return self.vectors
        flatten = (
            flatten_packed_sketch if has_packed_sketches(self.vectors) else F.flatten
        )
        return self.vectors.withColumn("vec", flatten("sketch")).drop("sketch", "eps")

    def small_tiles(self, arity: int) -> Tiles:
        """Build one tile per small cohort. Packed sketches are shuffled without unpacking."""
        if not has_packed_sketches(self.vectors):
            return super().small_tiles(arity)
        return self._small_tiles(
            self.vectors.withColumnRenamed("sketch", "vec").drop("eps"), arity
        )

    def _wide_layout(self) -> Lookup:
        blocks_sql = tiling.wide_blocks_sql(
            self.spark, "size", self.block_size, "width * depth"
        )
        return self._layout(blocks_sql)


def pack_pairs(
    tiles: Tiles, find_pairs: Callable[[Tile], Iterable[Combinations]]
) -> DataFrame:
    """Encode ``find_pairs`` results as member rows with ``pack``, ``place`` and ``partners``."""
    members = tiles.rows.drop(*tiles.keys, "tile", "block", "blocks")
    schema = f"{tiling.schema_of(members, members.columns)}, {screening.PACK_SCHEMA}"
    return tiles.map(lambda tile: map(screening.pack, find_pairs(tile)), schema)


def complete_light_pairs(
    tiles: Tiles, tau: Tau, reducer: Reducer, schema: str, fresh: str | None = None
) -> DataFrame:
    """Match packed light pairs with third vectors in each grid tile and reduce the flat triples."""
    return tiles.map(
        lambda tile: map(
            reducer, screening.closed_triples(tile, tile.bound(tau), fresh)
        ),
        schema,
    )


def pool_cohorts(store: DataFrame, block_size: int = BLOCK_SIZE) -> Cohorts:
    """Build per-pool cohorts from a store with ``vec_id``, ``pool_id`` and ``vec`` columns."""
    return Cohorts(store.withColumnRenamed("vec_id", "id"), ["pool_id"], block_size)
