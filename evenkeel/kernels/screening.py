"""Find low-variance sums without enumerating every combination.

Define the weight of a pair as ``var(a) + var(b) + 4 * cov(a, b)``. The three pair weights of a
triple sum to twice its variance, so a triple with variance at most ``tau`` (a *flat* triple)
contains a *light pair*, whose weight is at most ``2 * tau / 3``. Unless both vectors are nearly
constant, this requires a correlation of about -0.5 or less, which is rare. Finding the light pairs
and testing only those against every third vector takes two matrix products, with no false
negatives.

Such negative correlations are common among periodic loads. Members may therefore have a ``trend``
(see `evenkeel.kernels.trends`), and the trends' weight is subtracted from each pair's weight. The
trend weights of a triple sum to a square, so a flat triple contains a light pair for any trends.

Most third vectors can be ruled out from a few coordinates. With many pairs and third vectors, the
second product therefore runs on low-dimensional projections, and only the remaining candidates are
multiplied at full length.

The products use single precision, with a margin that covers the worst-case rounding error.
Candidates that pass are rescored with exact integer arithmetic.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.kernels import exact
from evenkeel.kernels.arrays import chunk_slices
from evenkeel.kernels.tile import CHUNK_SIZE, Combinations, Rows, Tile

# The columns that `pack` adds to the rows of a tile.
PACK_SCHEMA = "pack string, place int, partners array<int>"

# Number of rows per operand in each chunk of a matrix product.
SIDE = 1024
_MAX_FLOAT32_LENGTH = 1 << 16
_PROJECTION_AXES = 32
# A low-dimensional product is only fast if its result fits in the CPU cache.
_PROJECTIONS_PER_CHUNK = 128
# A projection's variance is reduced by this fraction to cover rounding errors in its coordinates.
_PROJECTION_TOLERANCE = 1e-5
_MIN_PAIR_SPARSITY = 48

# A search may find the same triple in several orders. Given candidates and the threshold, a
# reporter scores them exactly and deduplicates them by emitting each flat triple in only one order.
Reporter = Callable[[Combinations, float], Iterator[Combinations]]


def lift(vectors: np.ndarray, trends: np.ndarray | None = None) -> np.ndarray:
    """Convert vectors to augmented rows ``(u, t, v, 1)``.

    Inner products of ``u`` give the vectors' covariances, and those of ``t`` give the trends'
    covariances. ``v`` is a lower bound on the vector's variance minus the trend's variance.
    """
    count, length = vectors.shape
    trends = np.zeros((count, 0)) if trends is None else trends / length
    width = length + trends.shape[1]
    dtype = np.float32 if length <= _MAX_FLOAT32_LENGTH else np.float64
    margin = 2 * (width + 8) * float(np.finfo(dtype).eps)
    lifted = np.ones((count, width + 2), dtype=dtype)
    # Work in chunks: the float64 intermediates need several times the memory of the result.
    for chunk in chunk_slices(np.full(count, length)):
        centred = exact.centre(vectors[chunk])
        scaled = (centred - centred.mean(axis=1, keepdims=True)) / np.sqrt(length)
        lifted[chunk, :length], lifted[chunk, length:width] = scaled, trends[chunk]
        total_var, trend_var = (
            np.einsum("ij,ij->i", x, x) for x in (scaled, trends[chunk])
        )
        lifted[chunk, width] = total_var * (1 - margin) - trend_var * (1 + margin)
    return lifted


def screen(
    probes: np.ndarray, lifted: np.ndarray, length: int, cross: int, limit: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs, including all with ``var + var + cross * cov <= limit``."""
    for start, mask in _screening_masks(probes, lifted, length, cross, limit):
        rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
        if len(rows):
            yield rows, columns + start


def _screening_masks(
    probes: np.ndarray,
    lifted: np.ndarray,
    length: int,
    cross: int,
    limit: float,
    step: int = SIDE,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's column offset and a boolean mask of the pairs that pass `screen`."""
    # (cross * u, -cross * t, 1, v) times (u, t, v, 1) gives the whole bound in one product.
    scaled = probes[:, :length]
    trends = probes[:, length:-2]
    probes = np.hstack([cross * scaled, -cross * trends, probes[:, [-1, -2]]])
    for start in range(0, len(lifted), step):
        yield start, probes @ lifted[start : start + step].T <= limit


class _ProjectedRows:
    """Lifted rows reduced to their coordinates along a few axes plus their residual norm.

    Two residuals cancel most when they point in opposite directions. Assuming they do gives a lower
    bound on the variance of a sum for any axes. The axes are a sample's principal directions.
    """

    def __init__(self, lifted: np.ndarray) -> None:
        sample = lifted[:: len(lifted) // SIDE, :-2]
        sample = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1)
        axes = sample[:_PROJECTION_AXES].T
        for _ in range(4):
            power_iterate = sample.T @ (sample @ axes.astype(sample.dtype))
            axes = np.linalg.qr(power_iterate.astype(np.float64)).Q
        self._axes, self._lifted = axes, lifted
        self._outlines = self._shorten(lifted)

    def _shorten(self, lifted: np.ndarray) -> np.ndarray:
        """Project rows, keeping the `lift` layout with the residual norm in place of the trend."""
        projections = np.ones((len(lifted), _PROJECTION_AXES + 3), lifted.dtype)
        projections[:, -2] = lifted[:, -2] * (1 - _PROJECTION_TOLERANCE)
        for chunk in chunk_slices(np.full(*lifted.shape)):
            scaled = lifted[chunk, :-2].astype(np.float64)
            projections[chunk, :-3] = points = scaled @ self._axes
            projections[chunk, -3] = np.linalg.norm(
                scaled - points @ self._axes.T, axis=1
            )
        return projections

    def screen(
        self, probes: np.ndarray, tau: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like `screen`, for the sums of a probe and a row with a variance of at most ``tau``."""
        probe_hits = np.zeros(len(probes), bool)
        row_hits = np.zeros(len(self._lifted), bool)
        queries = self._shorten(probes)
        step = _PROJECTIONS_PER_CHUNK
        for start, mask in _screening_masks(
            queries, self._outlines, _PROJECTION_AXES, 2, tau, step
        ):
            probe_hits |= mask.any(axis=1)
            row_hits[start : start + step] = mask.any(axis=0)
        probe_hits = np.flatnonzero(probe_hits)
        row_hits = np.flatnonzero(row_hits)
        probes = probes[probe_hits]
        length = len(self._axes)
        for start in range(0, len(row_hits), SIDE):
            chunk = row_hits[start : start + SIDE]
            for rows, columns in screen(probes, self._lifted[chunk], length, 2, tau):
                # Scoring builds a matrix over all members, so emit sparse pairs in small batches.
                step = (
                    _MIN_PAIR_SPARSITY
                    if len(rows) <= _MIN_PAIR_SPARSITY**2
                    else len(rows)
                )
                for i in range(0, len(rows), step):
                    yield probe_hits[rows[i : i + step]], chunk[columns[i : i + step]]


def _screen_pairs(
    tile: Tile, trends: np.ndarray, cross: int, limit: float
) -> Iterator[Combinations]:
    """Screen the pairs across a tile's two blocks, or within the block if there is only one."""
    left, right = tile.spans
    length = tile.vectors.shape[1]
    lifted = lift(tile.vectors[right], trends[right])
    for start in range(left.start, left.stop, SIDE):
        chunk = slice(start, min(start + SIDE, left.stop))
        probes = lift(tile.vectors[chunk], trends[chunk])
        offset = max(start, right.start)
        for rows, columns in screen(
            probes, lifted[offset - right.start :], length, cross, limit
        ):
            a, b = rows + start, columns + offset
            if pairs := Combinations(tile, [a, b])[a < b].with_different_ids():
                yield pairs


def flat_pairs(tile: Tile, tau: float) -> Iterator[Combinations]:
    """Yield the pairs in a tile whose sum has a variance of at most ``tau``."""
    for candidates in _screen_pairs(tile, np.zeros((len(tile), 0)), 2, tau):
        pairs = tile.pick(*candidates.members)
        yield pairs[pairs.score() <= tau]


def light_pairs(tile: Tile, tau: float) -> Iterator[Combinations]:
    """Return a tile's light pairs, possibly with a few false positives near the threshold."""
    return _screen_pairs(tile, tile.trends, 4, 2 * tau / 3)


def pack(pairs: Combinations) -> Rows:
    """Encode a chunk of light pairs as an adjacency list with one row per vector.

    A row's ``partners`` are the forward offsets of its paired vectors within the pack. The pack id
    is nondeterministic, so the output must be materialized before it is shuffled.
    """
    compacted = pairs.tile.pick(*pairs.members)
    (first, second), rows = compacted.members, compacted.tile.rows
    offsets = np.searchsorted(first, np.arange(len(rows) + 1)).astype(np.int32)
    return dict(zip(rows.column_names, rows.columns)) | {
        "pack": uuid.uuid4().hex,
        "place": np.arange(len(rows)),
        "partners": pa.ListArray.from_arrays(
            offsets, (second - first).astype(np.int32)
        ),
    }


def closed_triples(
    tile: Tile, tau: float, fresh: str | None = None
) -> Iterator[Combinations]:
    """Extend the packed light pairs in a tile's first block with vectors from its second block.

    A triple may contain several light pairs, so it is emitted only for the lightest to avoid
    duplicates. If ``fresh`` names a flag column, pairs with no flagged member are tested only
    against flagged vectors.
    """
    if fresh:
        tile = Tile(tile.rows.sort_by([("block", "ascending"), (fresh, "ascending")]))
    # Sort only the row indices by pack to avoid copying all vectors.
    order = pc.sort_indices(
        tile.rows, [(name, "ascending") for name in ("block", "pack", "place")]
    )
    partners = tile.rows["partners"].take(order)
    order = order.to_numpy().astype(np.int64)
    thirds = tile.spans[1]
    positions = partners.value_parent_indices().to_numpy()
    first = order[positions]
    second = order[positions + partners.flatten().to_numpy()]
    lifted = lift(tile.vectors[thirds])
    is_fresh = tile.column(fresh) if fresh else np.ones(len(tile), bool)
    has_fresh = is_fresh[first] | is_fresh[second]
    num_old = np.count_nonzero(~is_fresh[thirds])
    yield from close(tile, first[has_fresh], second[has_fresh], thirds, lifted, tau)
    fresh_span = slice(thirds.start + num_old, thirds.stop)
    yield from close(
        tile, first[~has_fresh], second[~has_fresh], fresh_span, lifted[num_old:], tau
    )


def close(
    tile: Tile,
    first: np.ndarray,
    second: np.ndarray,
    thirds: slice,
    lifted: np.ndarray,
    tau: float,
    report: Reporter | None = None,
) -> Iterator[Combinations]:
    """Yield flat triples by testing each pair against every vector in ``thirds``.

    ``lifted`` holds the lifted third vectors. The default reporter expects light pairs.
    """
    report = report or filter_flat_triples
    length = lifted.shape[1] - 2
    use_projection = (
        min(len(first), len(lifted)) >= SIDE and length >= 3 * _PROJECTION_AXES
    )
    projected = _ProjectedRows(lifted) if use_projection else None
    for start in range(0, len(first), SIDE):
        a = first[start : start + SIDE]
        b = second[start : start + SIDE]
        sums = lift(tile.vectors[a].astype(np.int64) + tile.vectors[b])
        hits = (
            projected.screen(sums, tau)
            if projected
            else screen(sums, lifted, length, 2, tau)
        )
        for rows, columns in hits:
            yield from report(
                Combinations(tile, [a[rows], b[rows], columns + thirds.start]), tau
            )


def filter_flat_triples(candidates: Combinations, tau: float) -> Iterator[Combinations]:
    """Yield any flat candidate triples whose first two members are their lightest pair."""
    x, y, z = candidates.each(candidates.tile.ranks)
    if candidates := candidates[(x != y) & (x != z) & (y != z)]:
        triples = candidates.tile.pick(*candidates.members)
        if matches := triples[(triples.score() <= tau) & _last_is_heaviest(triples)]:
            yield matches


def flat_quadruples(tile: Tile, tau: float) -> Iterator[Combinations]:
    """Yield the quadruples in a tile whose sum has a variance of at most ``tau``.

    Removing a quadruple's heaviest member leaves at most half of its total pair weight, so only
    triples within half of the limit are tested against a fourth vector.
    """
    (weights,), denominator = tile.pair_weights(4)
    limit = tau * denominator
    for index, span in enumerate(tile.spans):
        if span in tile.spans[:index] or span.start == span.stop:
            continue
        weights_to_fourth = weights[:, span]
        step = max(CHUNK_SIZE // (span.stop - span.start), 1)
        for triples in tile.combinations(tile.spans[:index] + tile.spans[index + 1 :]):
            light_triples = triples[2 * triples.over_pairs(weights) <= limit]
            for start in range(0, len(light_triples), step):
                chunk = light_triples[start : start + step]
                slack = limit - chunk.over_pairs(weights)
                rows, columns = np.nonzero(
                    sum(chunk.each(weights_to_fourth)) <= slack[:, None]
                )
                if len(rows):
                    yield _extend_to_quadruples(chunk[rows], columns + span.start)


def _extend_to_quadruples(triples: Combinations, fourth: np.ndarray) -> Combinations:
    """Extend triples with a fourth row, provided it has a distinct id and the highest weight."""
    ranks = triples.tile.ranks
    is_distinct = np.logical_and.reduce(
        [rank != ranks[fourth] for rank in triples.each(ranks)]
    )
    quadruples = Combinations(triples.tile, [*triples.members, fourth])[is_distinct]
    return quadruples[_last_is_heaviest(quadruples)]


def _last_is_heaviest(combinations: Combinations) -> np.ndarray:
    """Check if the last member has the highest total pair weight, breaking ties by largest id."""
    members = combinations.members
    (weights,), _ = combinations.tile.pair_weights(len(members))
    if (trends := combinations.tile.trends).any():
        products = exact.inner_products(trends, trends)
        weights = (
            weights
            - np.add.outer(products.diagonal(), products.diagonal())
            - 4 * products
        )
    totals = [0] * len(members)
    for a, b in itertools.combinations(range(len(members)), 2):
        weight = weights[members[a], members[b]]
        totals[a], totals[b] = totals[a] + weight, totals[b] + weight
    *rest, (last_total, last_rank) = zip(
        totals, combinations.each(combinations.tile.ranks)
    )
    return np.logical_and.reduce(
        [
            (total < last_total) | ((total == last_total) & (rank < last_rank))
            for total, rank in rest
        ]
    )
