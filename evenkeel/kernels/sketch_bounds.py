"""Bound the sketch estimates of groups of triples to avoid scoring each one individually.

For each sketch row, twice a triple's estimate equals the sum of its three pair weights (see
`evenkeel.kernels.screening`). A weight grows with the magnitude of the two loads and with their
correlation. The minimum and maximum weights between blocks therefore bound all triples in a tile,
and those against the third block bound all triples that share a pair.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

from evenkeel.kernels import exact
from evenkeel.kernels.count_min import CountMin, StoredEstimate
from evenkeel.kernels.measures import Measure
from evenkeel.kernels.tile import Combinations, Rows, Tile
from evenkeel.thresholds import Threshold

# A predicate on a triple: whether its estimate for a sketch shape passes a threshold.
Cell = tuple[CountMin, Threshold]

RANGES_SCHEMA = (
    "a int, b int, a_size bigint, b_size bigint, twins bigint, "
    "lows array<array<double>>, highs array<array<double>>"
)

# Weight bounds are widened by this fraction of the two variances to cover rounding errors.
_TOLERANCE = 1e-9
_PARTNERS_PER_CHUNK = 2_048


def get_sketch_measure(tile: Tile, shape: CountMin) -> Measure | None:
    """Return the estimator for a shape, or None if the tile stores sketches of another shape."""
    if not _has_sketches(tile):
        return shape.estimate
    if (tile.shared("width"), tile.shared("depth")) != (shape.width, shape.depth):
        return None
    return StoredEstimate(tile.shared("vec_length"), shape)


def _has_sketches(tile: Tile) -> bool:
    return {"width", "depth"}.issubset(tile.rows.column_names)


def covariance_factors(tile: Tile, shape: CountMin) -> Iterator[np.ndarray]:
    """Yield one matrix per distinct sketch row, whose inner products are that row's covariances."""
    if not (measure := get_sketch_measure(tile, shape)):
        return
    length = tile.shared("vec_length")
    for counters in (measure if _has_sketches(tile) else shape).distinct_counters(
        tile.vectors
    ):
        quotient, remainder = np.divmod(exact.totals(counters)[:, None], length)
        # A single column represents the zeros that would pad the counters to the vector length.
        padding = -(quotient + remainder / length) * np.sqrt(length - counters.shape[1])
        yield np.hstack([counters - quotient - remainder / length, padding]) / np.sqrt(
            length
        )


def block_ranges(tile: Tile, shapes: Sequence[CountMin]) -> Iterator[Rows]:
    """Compute statistics for each block pair ``a <= b`` in a tile, using ``leaf`` as the block id.

    ``lows`` and ``highs`` bound the pair weights for each shape and distinct sketch row.
    ``twins`` counts the pairs of distinct rows, one from each block, that share an id.
    """
    tile = Tile(tile.rows.sort_by([("block", "ascending"), ("leaf", "ascending")]))
    left, right = tile.spans
    leaves = tile.column("leaf")
    edges = np.flatnonzero(np.diff(leaves, prepend=-1, append=-1))
    pairings = [
        (
            slice(start, stop),
            edges[(edges >= max(start, right.start)) & (edges <= right.stop)],
        )
        for start, stop in zip(edges, edges[1:])
        if left.start <= start < left.stop and right.start < right.stop
    ]
    ranges = [
        [_weight_ranges(x, pairings) for x in covariance_factors(tile, shape)]
        for shape in shapes
    ]
    for i, (span, bounds) in enumerate(pairings):
        duplicates = np.bincount(tile.ranks[span], minlength=len(tile) + 1)[tile.ranks]
        duplicates[span] -= 1
        rows = []
        for j, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            blocks = (leaves[span.start], span.stop - span.start), (
                leaves[start],
                stop - start,
            )
            (a, a_size), (b, b_size) = sorted(blocks)
            weight_bounds = {
                name: [[row[i][side, j] for row in shape] for shape in ranges]
                for side, name in enumerate(("lows", "highs"))
            }
            sizes = {
                "a_size": a_size,
                "b_size": b_size,
                "twins": duplicates[start:stop].sum(),
            }
            rows.append({"a": a, "b": b} | sizes | weight_bounds)
        yield rows


def _weight_ranges(
    factor: np.ndarray, pairings: list[tuple[slice, np.ndarray]]
) -> list[np.ndarray]:
    """Return the minimum and maximum weight between each row span and each of its paired blocks."""
    variances = np.einsum("ij,ij->i", factor, factor)
    ranges = []
    for span, bounds in pairings:
        lows, highs = [], []
        for start in range(bounds[0], bounds[-1], _PARTNERS_PER_CHUNK):
            partners = slice(start, min(start + _PARTNERS_PER_CHUNK, bounds[-1]))
            weights = 4 * factor[span] @ factor[partners].T + variances[span, None]
            self_pairs = np.arange(
                max(span.start, partners.start), min(span.stop, partners.stop)
            )
            weights[self_pairs - span.start, self_pairs - start] = np.nan
            margin = _TOLERANCE * (variances[span].max() + variances[partners])
            lows.append(np.fmin.reduce(weights) + variances[partners] - margin)
            highs.append(np.fmax.reduce(weights) + variances[partners] + margin)
        starts = bounds[:-1] - bounds[0]
        min_weights = np.fmin.reduceat(np.concatenate(lows), starts)
        max_weights = np.fmax.reduceat(np.concatenate(highs), starts)
        ranges.append(np.nan_to_num([min_weights, max_weights]))
    return ranges


def prune_triples(
    tile: Tile, cells: Sequence[Cell], counting: bool
) -> tuple[dict[Cell, int], Iterator[Combinations]]:
    """Prune triples by bounds on their first two members, and return counts and remaining triples.

    Triples that cannot pass any cell are pruned. If ``counting`` is set, triples whose outcome is
    known for every cell are also pruned, and those that pass are counted. Counts are returned for
    each cell that the tile can evaluate.
    """
    first, second, third = tile.spans
    measures = {shape: get_sketch_measure(tile, shape) for shape, _ in cells}
    cells = [(shape, threshold) for shape, threshold in cells if measures[shape]]
    a, b = np.ogrid[first, second]
    num_triples = (a < b) * (third.stop - np.maximum(b + 1, third.start))
    if not (cells and num_triples.any()):
        return {}, iter(())
    ranges = {
        shape: _pair_score_bounds(tile, measure)
        for shape, measure in measures.items()
        if measure
    }
    # With duplicate ids, the number of valid triples per pair is unknown.
    counting = counting and tile.ranks.max() == len(tile)
    accepted = {cell: cell[1].must_pass(*ranges[cell[0]]) & counting for cell in cells}
    undecided = (cell[1].may_pass(*ranges[cell[0]]) & ~accepted[cell] for cell in cells)
    needs_scoring = reduce(np.logical_or, undecided)
    rows, columns = np.nonzero(needs_scoring & (num_triples > 0))
    pass_counts = {
        cell: int(num_triples[accepted[cell] & ~needs_scoring].sum()) for cell in cells
    }
    return pass_counts, tile.completions(rows + first.start, columns + second.start)


def _pair_score_bounds(tile: Tile, measure: Measure) -> tuple[np.ndarray, np.ndarray]:
    """Return exact score bounds for the triples that extend each pair from the first two blocks."""
    first, second, third = tile.spans
    matrices, denominator = tile.pair_weights(3, measure)
    is_self = np.arange(len(tile))[:, None] == np.arange(third.start, third.stop)
    lows, highs = [], []
    for weights in matrices:
        min_weights = weights[:, third].min(axis=1)
        max_weights = np.where(is_self, min_weights[:, None], weights[:, third]).max(
            axis=1
        )
        lows.append(
            weights[first, second] + min_weights[first, None] + min_weights[second]
        )
        highs.append(
            weights[first, second] + max_weights[first, None] + max_weights[second]
        )
    return tuple(
        exact.divide(reduce(np.minimum, sums), denominator) for sums in (lows, highs)
    )
