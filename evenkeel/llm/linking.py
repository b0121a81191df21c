"""Verify links within candidate groups, using tasks of bounded size.

Each task emits only a spanning forest of its links. A group of thousands of near duplicates
therefore produces thousands of rows rather than millions, with the same connected components.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from evenkeel.kernels.forests import union_sets
from evenkeel.llm.words import segment_indices
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import salted_join
from evenkeel.sources.folders import materialize

# Takes the payloads and offsets of several tiles and returns the matching row pairs in each tile.
Verifier = Callable[[pa.Array, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]

_ANCHORS = 32
# With at most this many non-core blocks, pairing blocks replicates each member only a few times.
_FEW_BLOCKS = 2


def spanning_links(
    members: DataFrame,
    verify: Verifier,
    block_weight: int,
    link_oversized_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return id pairs (``a``, ``b``) with the same connectivity as each group's verified links.

    ``members`` has the long columns ``group``, ``id`` and ``weight``, plus a ``payload`` for
    ``verify``. It is read more than once. Each group is hash-partitioned into blocks of about
    ``block_weight``, and a few anchors are replicated to every block. Members linked to the
    anchors' largest component form the core and are already connected, so blocks are then compared
    pairwise only to cover non-core members. A very large group of near duplicates thus takes linear
    work, and no group loses a link. Members whose optional ``hub`` column is true are always
    anchors.

    A group is *oversized* if its non-core members fill many blocks, which take quadratic work to
    compare pairwise. If ``link_oversized_groups`` is given, it receives the members of all
    oversized groups and returns their links.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"),
        ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    members_with_sizes = salted_join(
        members, group_sizes.filter("members > 1"), ["group"]
    )
    anchor_count = least(lit(_ANCHORS), col("members") / col("blocks") / 2)
    is_anchor = pmod(xxhash64("id", "group"), col("members")) < anchor_count
    if "hub" in members.columns:
        is_anchor |= col("hub")
    block_ids = when(is_anchor, expr("sequence(0, blocks - 1)"))
    block_ids = block_ids.otherwise(array(pmod(xxhash64("id"), col("blocks"))))
    tiled_members = members_with_sizes.select(
        "*", is_anchor.alias("anchor"), explode(block_ids).alias("tile")
    )
    block_roots = materialize(
        _link_tiles(tiled_members.withColumn("split", col("blocks") > 1), verify)
    )
    core_flags = (
        block_roots.filter("split")
        .groupBy("group", "id")
        .agg(F.max("core").alias("core"))
    )
    links = _roots_to_links(block_roots)
    if block_roots.filter("split").isEmpty():
        return links
    split_members = materialize(members.join(core_flags, ["group", "id"]))
    block_counts = _layout(split_members, block_weight)
    is_oversized = col("loose") > _FEW_BLOCKS
    if link_oversized_groups and not block_counts.filter(is_oversized).isEmpty():
        oversized_groups = salted_join(
            split_members, block_counts.filter(is_oversized), ["group"]
        )
        links = links.unionByName(
            link_oversized_groups(materialize(oversized_groups.select(members.columns)))
        )
        block_counts = block_counts.filter(~is_oversized)
    return links.unionByName(
        _roots_to_links(
            _link_tiles(_assign_block_pairs(split_members, block_counts), verify)
        )
    )


def find_link_components(links: DataFrame) -> DataFrame:
    """Return each linked ``id`` with the minimum id of its connected component as ``group``."""
    roots = connected_components(links)
    return roots.selectExpr(
        "explode(array(node, root)) AS id", "root AS group"
    ).distinct()


def _roots_to_links(roots: DataFrame) -> DataFrame:
    return roots.filter("id != root").selectExpr("id AS a", "root AS b")


def _layout(members: DataFrame, block_weight: int) -> DataFrame:
    """Count each group's core (``firm``) and non-core (``loose``) blocks."""

    def count_blocks(is_core: bool) -> Column:
        weight = when(col("core") == is_core, col("weight")).otherwise(0)
        return ceil(F.sum(weight) / block_weight)

    return members.groupBy("group").agg(
        count_blocks(False).alias("loose"), count_blocks(True).alias("firm")
    )


def _assign_block_pairs(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign members to tiles of two blocks, at least one of which is a non-core block."""
    members_with_blocks = salted_join(
        members, block_counts.filter("loose > 0"), ["group"]
    ).withColumn(
        "own",
        expr("if(core, loose + pmod(xxhash64(id), firm), pmod(xxhash64(id), loose))"),
    )
    other_blocks = explode(expr("sequence(0, if(core, loose, loose + firm) - 1)"))
    return (
        members_with_blocks.withColumn("other", other_blocks)
        .filter("other != own OR loose + firm = 1")
        .withColumn(
            "tile", expr("least(own, other) * (loose + firm) + greatest(own, other)")
        )
        .withColumns({"anchor": lit(False), "split": lit(False)})
    )


def _link_tiles(tiled_members: DataFrame, verify: Verifier) -> DataFrame:
    """Find the component ``root`` of each linked member within each of its tiles.

    Members of ``split`` groups are returned even if unlinked, along with their ``core`` flag.
    """

    def find_tile_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in _rebatch_by_tile(batches):
            roots = np.arange(len(rows))
            for left, right in verify(rows["payload"], offsets):
                roots = union_sets(roots, left, right)
            tile_indices, _ = segment_indices(np.diff(offsets))
            is_anchor, is_split = (
                rows[name].to_numpy(False) for name in ("anchor", "split")
            )
            leaders = _select_leader_anchors(
                rows["payload"],
                tile_indices,
                np.flatnonzero(is_anchor & is_split),
                verify,
            )
            result = rows.select(["group", "id", "split"])
            result = result.append_column("root", rows["id"].take(roots))
            result = result.append_column(
                "core", pa.array(np.isin(roots, roots[leaders]))
            )
            yield result.filter(is_split | (roots != np.arange(len(rows))))

    return (
        tiled_members.select("group", "tile", "id", "anchor", "split", "payload")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "id")
        .mapInArrow(
            find_tile_roots,
            "group long, id long, split boolean, root long, core boolean",
        )
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries and yield each with its tile offsets."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group = pending["group"].to_numpy()
        tile = pending["tile"].to_numpy()
        tile_starts = 1 + np.flatnonzero(
            (group[1:] != group[:-1]) | (tile[1:] != tile[:-1])
        )
        if len(tile_starts):
            yield pending[: tile_starts[-1]], np.append(0, tile_starts)
            pending = pending[tile_starts[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def _select_leader_anchors(
    payloads: pa.Array, tile_indices: np.ndarray, anchors: np.ndarray, verify: Verifier
) -> np.ndarray:
    """Return the first anchor of the largest anchor-only connected component in each tile.

    All tiles of a group hold the same anchors in the same order, so they select the same leader.
    """
    if not len(anchors):
        return anchors
    tile_starts = np.flatnonzero(np.diff(tile_indices[anchors], prepend=-1))
    roots = np.arange(len(anchors))
    for left, right in verify(
        payloads.take(anchors), np.append(tile_starts, len(anchors))
    ):
        roots = union_sets(roots, left, right)
    component_sizes = np.bincount(roots, minlength=len(anchors))
    return anchors[np.lexsort((-component_sizes, tile_indices[anchors]))[tile_starts]]


def find_pairs_within_tiles(
    offsets: np.ndarray, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs in each tile that satisfy ``predicate``, one matrix diagonal at a time."""
    tile_sizes = np.diff(offsets)
    left = np.arange(offsets[-1])
    remaining = np.repeat(offsets[1:], tile_sizes) - left
    for distance in range(1, tile_sizes.max(initial=0)):
        left = left[remaining > distance]
        remaining = remaining[remaining > distance]
        matched = left[predicate(left, left + distance)]
        if len(matched):
            yield matched, matched + distance
