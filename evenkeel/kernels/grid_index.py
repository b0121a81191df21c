"""A spatial index for finding a pair's third vector when smooth loads produce many light pairs.

A smooth load is approximately a linear combination of a few basis vectors, and its *point* holds
its coordinates in that basis. Projection never increases a norm, so the points of a flat triple sum
to within ``sqrt(tau)`` of the origin. The third point is therefore within that radius of the
negated sum of the other two, where a grid lookup finds it without a full scan. No matches are lost
for non-smooth loads; their pairs just get more candidates or fall back to a matrix product.
"""

import math
from collections.abc import Iterator

import numpy as np

from evenkeel.kernels import screening
from evenkeel.kernels.arrays import ELEMENTS_PER_CHUNK, as_matrix
from evenkeel.kernels.measures import row_variances
from evenkeel.kernels.screening import SIDE, Reporter
from evenkeel.kernels.tile import CHUNK_SIZE, Combinations, Tile

# The search radius is padded by this factor and margin to cover all rounding error in the points.
STRETCH, MARGIN = 1 + 1e-5, 0.05
# Approximate cost of one grid candidate, relative to one third vector in a matrix product.
CANDIDATE_COST = 32
# Up to this fraction of new members, there are fewer pairs with a new member than light pairs.
_FEW_FRESH = 1 / 8

# Scoring builds a matrix over all members, so triples with little overlap use small batches.
_MIN_CANDIDATE_SPARSITY = 96
_MAX_SHARED_ROWS = 2_048


def search_radius(tau: float) -> float:
    """Return an upper bound on the norm of a flat triple's summed points."""
    return math.sqrt(max(tau, 0)) * STRETCH + MARGIN


class GridIndex:
    """A spatial hash grid that replicates each point to every cell within ``reach`` of it.

    A query then reads only one cell. Axes with little spread are not partitioned.
    """

    def __init__(self, points: np.ndarray, reach: float) -> None:
        self.points, self.reach = points, reach
        self._axes = np.flatnonzero(points.std(axis=0) > reach / 2)
        self._factors = (
            np.random.default_rng(0).integers(1 << 63, size=len(self._axes)) * 2 + 1
        )
        grid_coords = points[:, self._axes] / (2 * reach)
        rows = np.arange(len(points))
        keys = self._keys(points)
        sq_dists = np.zeros(len(points))
        # Cells are ``2 * reach`` wide, so only the nearer neighbour on each axis can be in range.
        for offsets, factor in zip((grid_coords % 1).T, self._factors):
            new_sq_dists = sq_dists + np.minimum(offsets, 1 - offsets)[rows] ** 2
            in_range = np.flatnonzero(new_sq_dists <= 0.25)
            key_deltas = np.where(offsets < 0.5, -factor, factor)[rows[in_range]]
            keys = np.append(keys, keys[in_range] + key_deltas)
            rows = np.append(rows, rows[in_range])
            sq_dists = np.append(sq_dists, new_sq_dists[in_range])
        self._bits = (2 * len(rows)).bit_length()
        entries = np.sort(self._buckets(keys) << 32 | rows)
        entries = entries[np.diff(entries, prepend=-1) > 0]
        self._rows = entries.astype(np.int32)
        self._sizes = np.bincount(entries >> 32, minlength=1 << self._bits).astype(
            np.int32
        )
        self._ends = np.cumsum(self._sizes, dtype=np.int32)

    def _keys(self, points: np.ndarray) -> np.ndarray:
        return (
            np.floor(points[:, self._axes] / (2 * self.reach)).astype(np.int64)
            @ self._factors
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) >> 64 - self._bits).view(np.int64)

    def cells(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's cell and the number of candidates in it."""
        buckets = self._buckets(self._keys(targets))
        return buckets, self._sizes[buckets]

    def near(
        self, targets: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of (target, point) indices for all pairs within ``reach`` of each other."""
        sizes = self._sizes[cells]
        ends = np.cumsum(sizes, dtype=np.int64)
        for chunk in np.split(
            np.arange(len(cells)), np.flatnonzero(np.diff(ends // CHUNK_SIZE)) + 1
        ):
            target_idx = np.repeat(chunk, sizes[chunk])
            offsets = self._ends[cells[chunk]] - np.cumsum(sizes[chunk])
            point_idx = self._rows[
                np.arange(len(target_idx)) + np.repeat(offsets, sizes[chunk])
            ]
            deltas = targets.take(target_idx, axis=0) - self.points.take(
                point_idx, axis=0
            )
            is_near = np.einsum("ij,ij->i", deltas, deltas) <= self.reach**2
            yield target_idx[is_near], point_idx[is_near]


def indexed_triples(
    tile: Tile, tau: float, fresh: str | None = None
) -> Iterator[Combinations]:
    """Find the flat triples in a three-block tile whose members have a ``point``.

    Each block is indexed in turn and probed with the light pairs between the other two to find
    their third vectors. Light pairs are consumed as they are generated and never leave the task.

    If ``fresh`` names a column flagging new members, only triples with a new member are returned.
    When there are few, their pairs probe the index instead, so existing members are never compared
    with each other.
    """
    search = _TileSearch(tile, tau)
    if fresh and tile.column(fresh).mean() <= _FEW_FRESH:
        return search.from_members(search.tile.column(fresh))
    return filter(
        None, (matches.holding(fresh) for matches in search.from_light_pairs())
    )


class _TileSearch:
    """Search strategies over a tile whose blocks are sorted along the first axis."""

    def __init__(self, tile: Tile, tau: float) -> None:
        points = as_matrix(tile.rows["point"])
        order = np.lexsort([points[:, 0], tile.column("block")])
        self.tile = Tile(tile.rows.take(order))
        self.points = points[order]
        self.tau = tau
        chunks = np.split(self.tile.vectors, range(SIDE, len(tile), SIDE))
        self.lifted = np.vstack([screening.lift(chunk) for chunk in chunks])

    def from_light_pairs(self) -> Iterator[Combinations]:
        """Yield all flat triples, each found from its minimum-weight pair."""
        for third_block, other_blocks in self._turns():
            grid = GridIndex(self.points[third_block], search_radius(self.tau))
            pairs = _light_candidate_pairs(
                grid, self.points[:, 0], self.lifted, *other_blocks, self.tau
            )
            for a, b in pairs:
                yield from self._complete(
                    a, b, grid, third_block, screening.filter_flat_triples
                )

    def from_members(self, is_selected: np.ndarray) -> Iterator[Combinations]:
        """Yield the flat triples with a selected member, each found from its first such member."""

        def filter_matches(
            candidates: Combinations, tau: float
        ) -> Iterator[Combinations]:
            a, b, c = candidates.members
            is_canonical = (
                (b < c) & ((a < b) | ~is_selected[b]) & ((a < c) | ~is_selected[c])
            )
            if candidates := candidates[is_canonical].with_different_ids():
                triples = self.tile.pick(*candidates.members)
                if matches := triples[triples.score() <= tau]:
                    yield matches

        for first_block, (second_block, third_block) in self._turns():
            if len(
                selected_rows := first_block.start
                + np.flatnonzero(is_selected[first_block])
            ):
                grid = GridIndex(self.points[third_block], search_radius(self.tau))
                for a, b in _candidate_pairs(
                    grid, self.points[:, 0], selected_rows, second_block
                ):
                    yield from self._complete(a, b, grid, third_block, filter_matches)

    def _turns(self) -> Iterator[tuple[slice, list[slice]]]:
        """Yield each distinct block together with the other two."""
        spans = self.tile.spans
        for i, span in enumerate(spans):
            if span not in spans[:i]:
                yield span, spans[:i] + spans[i + 1 :]

    def _complete(
        self,
        a: np.ndarray,
        b: np.ndarray,
        grid: GridIndex,
        third_block: slice,
        reporter: Reporter,
    ) -> Iterator[Combinations]:
        """Look up each pair's third vectors, falling back to a full block scan for dense cells."""
        tile = self.tile
        tau = self.tau
        lifted = self.lifted[third_block]
        targets = -(self.points.take(a, axis=0) + self.points.take(b, axis=0))
        cells, sizes = grid.cells(targets)
        is_dense = sizes * CANDIDATE_COST > len(grid.points)
        dense = np.flatnonzero(is_dense)
        sparse = np.flatnonzero(~is_dense & (sizes > 0))
        yield from screening.close(
            tile, a[dense], b[dense], third_block, lifted, tau, reporter
        )
        for target_idx, point_idx in grid.near(targets[sparse], cells[sparse]):
            members = (
                a[sparse[target_idx]],
                b[sparse[target_idx]],
                point_idx + third_block.start,
            )
            yield from _verify_candidates(Combinations(tile, members), tau, reporter)


def _candidate_pairs(
    grid: GridIndex, coords: np.ndarray, first_rows: np.ndarray, second_block: slice
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row pairs whose negated sum of first-axis ``coords`` is in grid range."""
    min_sum = -grid.points[-1, 0] - grid.reach
    max_sum = -grid.points[0, 0] + grid.reach
    starts, stops = np.searchsorted(
        coords[second_block], [[min_sum], [max_sum]] - coords[first_rows]
    )
    sizes = stops - starts
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_SIZE)) + 1
    for chunk in np.split(np.arange(len(first_rows)), boundaries):
        offsets = np.repeat(
            second_block.start + stops[chunk] - np.cumsum(sizes[chunk]), sizes[chunk]
        )
        yield np.repeat(first_rows[chunk], sizes[chunk]), np.arange(
            len(offsets)
        ) + offsets


def _light_candidate_pairs(
    grid: GridIndex,
    coords: np.ndarray,
    lifted: np.ndarray,
    left: slice,
    right: slice,
    tau: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks covering all light pairs whose negated first-axis sum is in grid range."""
    min_sum = -grid.points[-1, 0] - grid.reach
    max_sum = -grid.points[0, 0] + grid.reach
    for start in range(left.start, left.stop, SIDE):
        stop = min(start + SIDE, left.stop)
        bounds = min_sum - coords[stop - 1], max_sum - coords[start]
        right_start, right_stop = right.start + np.searchsorted(coords[right], bounds)
        right_start = max(right_start, start)
        length = lifted.shape[1] - 2
        for a, b in screening.screen(
            lifted[start:stop], lifted[right_start:right_stop], length, 4, 2 * tau / 3
        ):
            a, b = a + start, b + right_start
            sums = coords[a] + coords[b]
            is_candidate = (a < b) & (sums >= min_sum) & (sums <= max_sum)
            yield a[is_candidate], b[is_candidate]


def _verify_candidates(
    candidates: Combinations, tau: float, reporter: Reporter
) -> Iterator[Combinations]:
    """Filter candidates by exact variance and pass the flat ones to ``reporter`` in batches."""
    vectors = candidates.tile.vectors
    batch_size = max(ELEMENTS_PER_CHUNK // vectors.shape[1], 1)
    is_flat = np.zeros(len(candidates), bool)
    for start in range(0, len(candidates), batch_size):
        x, y, z = candidates[start : start + batch_size].each(vectors)
        is_flat[start : start + batch_size] = (
            row_variances(x.astype(np.int64) + y + z) <= tau
        )
    matches = candidates[is_flat]
    num_rows = len(np.unique(matches.members))
    use_single_batch = (
        num_rows <= _MAX_SHARED_ROWS
        and num_rows**2 < 9 * _MIN_CANDIDATE_SPARSITY * len(matches)
    )
    batch_size = len(matches) if use_single_batch else _MIN_CANDIDATE_SPARSITY
    for start in range(0, len(matches), batch_size):
        yield from reporter(matches[start : start + batch_size], tau)
