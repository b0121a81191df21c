"""Searches that score combinations from their members' Count-Min sketches.

Given `SketchCohorts`, the approximate searches read only stored sketches. They also accept cohorts
of raw vectors, which are then sketched per tile; this shuffles less data when vectors are shorter
than their sketches. Merged sketches are never materialized per triple: a merged row's sum of
squares is derived from the inner products of the members' rows.

For crowded cohorts, tiles are pruned by their bounds before being built; see
`evenkeel.operators.sketch_tiles`. Large cohorts use the low-variance search to find low estimates.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
)

from evenkeel.functions.columns import WIDE_INT_TYPE, records
from evenkeel.functions.sketches import (
    row_estimates,
    rows_as_vectors,
    stored_rows_as_vectors,
)
from evenkeel.functions.vectors import variance
from evenkeel.kernels import exact, measures
from evenkeel.kernels.arrays import as_decimals
from evenkeel.kernels.count_min import STANDARD_SKETCHES, CountMin
from evenkeel.kernels.sketch_bounds import Cell, get_sketch_measure, prune_triples
from evenkeel.kernels.tile import Combinations, Rows, Tile
from evenkeel.operators.cohorts import Cohorts, SketchCohorts
from evenkeel.operators.reports import sum_partial_counts, tightest_tau
from evenkeel.operators.search import TRIPLE_IDS, TRIPLE_SCHEMA, make_listing_reducer
from evenkeel.operators.sketch_tiles import BoundedTiles
from evenkeel.operators.sketches import has_shape
from evenkeel.operators.tiling import Pruning, map_all
from evenkeel.sources.folders import materialize
from evenkeel.thresholds import (
    CALM_THRESHOLDS,
    VOLATILE_THRESHOLDS,
    Threshold,
    above,
    below,
    get_loosest_threshold,
    tau_field_ddl,
)


class SketchSearch(NamedTuple):
    """Thresholds with the same direction, each evaluated with every sketch shape."""

    shapes: Sequence[CountMin]
    thresholds: Sequence[Threshold]


SEARCH_BELOW = SketchSearch((CountMin(0.01), CountMin(0.001)), CALM_THRESHOLDS)
SEARCH_ABOVE = SketchSearch(STANDARD_SKETCHES, VOLATILE_THRESHOLDS)

_MOMENT_FIELD = f", second_moment {WIDE_INT_TYPE}"


def approx_search(
    cohorts: Cohorts, threshold: Threshold, shapes: Sequence[CountMin]
) -> DataFrame:
    """Find the triples whose estimate ``est`` passes the threshold, for each shape's ``eps``."""
    shapes = list(dict.fromkeys(shapes))
    matches = _matches(
        cohorts, [(shape, threshold) for shape in shapes], with_moments=False
    )
    eps = lit([float(shape.eps) for shape in shapes])[col("cell")].alias("eps")
    return matches.select(*cohorts.keys, eps, *TRIPLE_IDS, "est")


def approx_search_below(cohorts: Cohorts, tau: float, *shapes: CountMin) -> DataFrame:
    """Find triples estimated below ``tau``. Non-negative vectors yield no false positives."""
    return approx_search(cohorts, below(tau), shapes)


def approx_search_above(cohorts: Cohorts, tau: float, *shapes: CountMin) -> DataFrame:
    """Find triples estimated above ``tau``. Non-negative vectors yield no false negatives."""
    return approx_search(cohorts, above(tau), shapes)


def approx_search_grid(
    cohorts: Cohorts, grid: Sequence[SketchSearch], groups: DataFrame | None = None
) -> DataFrame:
    """Count the matches (``n``) per group and grid cell in a single scan.

    Tiles and pairs whose bounds decide all cells are counted in bulk, and such tiles are not built.
    ``groups`` lists the groups to report on and defaults to all groups in the vector table.
    """
    labels = _labelled_cells(grid)
    cells = list(labels)

    def count_matches(tile: Tile) -> Iterator[Rows]:
        counts, candidates = prune_triples(tile, cells, counting=True)
        measure_by_shape = {
            shape: get_sketch_measure(tile, shape) for shape, _ in counts
        }
        for triples in candidates:
            estimates = {
                shape: triples.score(measure)
                for shape, measure in measure_by_shape.items()
            }
            for shape, threshold in counts:
                counts[shape, threshold] += np.count_nonzero(
                    threshold.passes(estimates[shape])
                )
        yield [labels[cell] | {"n": n} for cell, n in counts.items()]

    tau_field = tau_field_ddl(threshold.tau for _, threshold in cells)
    schema = f"mode string, eps double, delta double, {tau_field}, w int, n bigint"
    partial_counts = cohorts.small_tiles(3).map(count_matches, schema)
    if cohorts.crowded:
        tiles = BoundedTiles(cohorts, cells)
        cell_counts = records(
            labels[cell] | {"n": col("counts")[i]} for i, cell in enumerate(cells)
        )
        decided = tiles.decided_counts().select(
            *cohorts.cohort_keys, inline(cell_counts)
        )
        partial_counts = (
            tiles.undecided()
            .map(count_matches, schema)
            .unionByName(decided)
            .unionByName(partial_counts)
        )
    groups = cohorts.vectors.select(cohorts.keys) if groups is None else groups
    return sum_partial_counts(partial_counts, groups, list(labels.values()), ["n"])


def graded_matches(cohorts: SketchCohorts, grid: Sequence[SketchSearch]) -> DataFrame:
    """Return a grid's matches per mode and shape, each with the tightest ``tau`` it passes.

    ``second_moment`` is the minimum sum of squared counters over the rows of the merged sketch.
    """
    searches = defaultdict(list)
    for shape, threshold in _labelled_cells(grid):
        searches[shape, threshold.mode].append(threshold)
    cells = [
        (shape, get_loosest_threshold(thresholds))
        for (shape, _), thresholds in searches.items()
    ]
    cell_labels = records(
        {
            "eps": shape.eps,
            "delta": shape.delta,
            "mode": mode,
            "tau": tightest_tau(thresholds, "est"),
        }
        for (shape, mode), thresholds in searches.items()
    )
    matches = _matches(cohorts, cells, with_moments=True).withColumn(
        "cell", cell_labels[col("cell")]
    )
    result_cols = "cell.mode", "cell.tau", "second_moment", "est"
    return matches.select(
        *cohorts.keys, "cell.eps", "cell.delta", *TRIPLE_IDS, *result_cols
    )


def count_graded(
    matches: DataFrame, groups: DataFrame, grid: Sequence[SketchSearch]
) -> DataFrame:
    """Compute the `approx_search_grid` counts from the same grid's stored `graded_matches`."""
    labels = _labelled_cells(grid)

    def count_cell_matches(shape: CountMin, threshold: Threshold) -> dict[str, Any]:
        is_same_shape = (col("eps") == shape.eps) & (col("delta") == shape.delta)
        is_match = (
            is_same_shape
            & (col("mode") == threshold.mode)
            & threshold.passes(col("est"))
        )
        return labels[shape, threshold] | {"n": count_if(is_match)}

    cell_counts = records(count_cell_matches(*cell) for cell in labels).alias("cells")
    partial_counts = (
        matches.groupBy(groups.columns)
        .agg(cell_counts)
        .select(*groups.columns, inline("cells"))
    )
    return sum_partial_counts(partial_counts, groups, list(labels.values()), ["n"])


def _labelled_cells(grid: Sequence[SketchSearch]) -> dict[Cell, dict[str, Any]]:
    return {
        (s, t): {
            "mode": t.mode,
            "eps": s.eps,
            "delta": s.delta,
            "tau": t.tau,
            "w": s.width,
        }
        for search in grid
        for s in search.shapes
        for t in search.thresholds
    }


def _matches(cohorts: Cohorts, cells: Sequence[Cell], with_moments: bool) -> DataFrame:
    """Return one row per triple and matching cell, with the ``cell`` index and ``est``."""
    cells_by_index = dict(enumerate(cells))
    below_cells = {
        i: cell for i, cell in cells_by_index.items() if cell[1].mode != "above"
    }
    scan_cohorts, large_cohorts = cohorts.split() if below_cells else (cohorts, None)
    results = [_scan(scan_cohorts, cells_by_index, with_moments)]
    if large_cohorts is not None:
        large_cohorts = type(cohorts)(large_cohorts, cohorts.keys, cohorts.block_size)
        results.append(_search_each_row(large_cohorts, below_cells, with_moments))
        if above_cells := {
            i: cell for i, cell in cells_by_index.items() if i not in below_cells
        }:
            results.append(_scan(large_cohorts, above_cells, with_moments))
    return reduce(DataFrame.unionByName, results)


def _scan(cohorts: Cohorts, cells: dict[int, Cell], with_moments: bool) -> DataFrame:
    """Compute `_matches` by scoring every triple that the bounds cannot prune."""

    def search_tile(tile: Tile) -> Iterator[Rows]:
        applicable_cells, candidates = prune_triples(
            tile, list(cells.values()), counting=False
        )
        measure_by_shape = {
            shape: get_sketch_measure(tile, shape) for shape, _ in applicable_cells
        }
        for triples in candidates:
            scores = {
                shape: triples.score(measure)
                for shape, measure in measure_by_shape.items()
            }
            for cell_index, (shape, threshold) in cells.items():
                if (
                    shape in scores
                    and (is_match := threshold.passes(scores[shape])).any()
                ):
                    matches = triples[is_match]
                    rows = matches.labels() | {
                        "cell": cell_index,
                        "est": scores[shape][is_match],
                    }
                    if with_moments:
                        rows |= _recover_second_moments(
                            matches, measure_by_shape[shape], shape.depth
                        )
                    yield rows

    tilings = [cohorts.small_tiles(3)]
    if cohorts.crowded:
        tilings.insert(0, BoundedTiles(cohorts, list(cells.values())).with_matches())
    schema = f"cell int, {TRIPLE_SCHEMA}, est double" + _MOMENT_FIELD * with_moments
    return map_all(tilings, search_tile, schema).drop(
        *cohorts.cohort_keys[len(cohorts.keys) :]
    )


def _search_each_row(
    cohorts: Cohorts, cells: dict[int, Cell], with_moments: bool
) -> DataFrame:
    """Compute `_matches` for upper-bound thresholds without enumerating all triples.

    An estimate passes if any sketch row's estimate does, so each row is searched as a vector set.
    """
    members = cohorts.members
    label_cols = members.drop(*cohorts.cohort_keys, "vec").columns

    def explode_sketch_rows(
        cell_index: int, shape: CountMin, threshold: Threshold
    ) -> DataFrame:
        shape_members = members
        padded_rows = rows_as_vectors("vec", shape)
        if isinstance(cohorts, SketchCohorts):
            shape_members = members.filter(has_shape([shape]))
            padded_rows = stored_rows_as_vectors("vec", "vec_length", shape)
        cell_cols = lit(cell_index).alias("cell"), lit(float(threshold.tau)).alias(
            "bound"
        )
        exploded_rows = posexplode(padded_rows).alias("r", "vec")
        return shape_members.select(
            *cohorts.keys, *label_cols, *cell_cols, exploded_rows
        )

    rows = reduce(
        DataFrame.unionByName,
        (explode_sketch_rows(i, *cell) for i, cell in cells.items()),
    )
    row_cohorts = Cohorts(
        materialize(rows), [*cohorts.keys, "cell", "bound", "r"], cohorts.block_size
    )
    to_rows, schema = make_listing_reducer(members, 3, label_cols)

    def filter_matches(candidates: Combinations) -> Rows:
        matches = candidates[
            cells[candidates.tile.shared("cell")][1].passes(candidates.score())
        ]
        return to_rows(matches) | (
            _recover_second_moments(matches, measures.variance, 1)
            if with_moments
            else {}
        )

    row_matches = row_cohorts.scan_flat(
        "bound", filter_matches, schema + _MOMENT_FIELD * with_moments
    )
    row_matches = row_matches.drop("bound", "r", "vec_length").withColumnRenamed(
        "var", "est"
    )
    score_cols = ["est", "second_moment"] if with_moments else ["est"]
    min_scores = row_matches.groupBy(row_matches.drop(*score_cols).columns).agg(
        *(F.min(c).alias(c) for c in score_cols)
    )
    return min_scores.select(*cohorts.keys, "cell", *TRIPLE_IDS, *score_cols)


def _recover_second_moments(
    triples: Combinations, measure: measures.Measure, depth: int
) -> Rows:
    """Recover sums of squares from unrounded estimates, given ``depth`` sketch rows per member."""
    length = triples.tile.shared("vec_length")
    numerators, denominator = triples.fractions(measure)
    totals = sum(triples.each(triples.tile.derive(exact.totals))) // depth
    second_moments = (
        numerators // (denominator // length**2) + exact.multiply_exact(totals, totals)
    ) // length
    return {"second_moment": as_decimals(second_moments)}


def sketch_pair_covariances(cohorts: Cohorts, shape: CountMin) -> DataFrame:
    """Estimate every pair's ``inner_product`` and covariance (``cov_est``) from sketches."""

    def estimate_covariances(pairs: Combinations) -> Rows:
        tile = pairs.tile
        length = pairs.tile.shared("vec_length")
        products = reduce(
            np.minimum, map(pairs.over_pairs, tile.derive(shape.inner_products))
        )
        totals = pairs.each(tile.derive(exact.totals))
        covariances = exact.divide(
            exact.multiply_exact(products, length) - exact.multiply_exact(*totals),
            length**2,
        )
        return pairs.labels() | {
            "inner_product": as_decimals(products),
            "cov_est": covariances,
        }

    schema = f"x_id string, y_id string, inner_product {WIDE_INT_TYPE}, cov_est double"
    return cohorts.scan(estimate_covariances, schema, arity=2).drop("vec_length")


def filter_and_verify(cohorts: Cohorts, tau: float, shape: CountMin) -> DataFrame:
    """Prefilter by sketch for variances above ``tau`` and flag true positives as ``confirmed``.

    The sketch can only rule out triples with no negative elements, so all others are verified too.
    """

    def verify_candidates(triples: Combinations) -> Rows:
        estimates = triples.score(shape.estimate)
        has_negatives = np.logical_or.reduce(
            triples.each(triples.tile.derive(_has_negatives))
        )
        is_candidate = (estimates > tau) | has_negatives
        triples = triples[is_candidate]
        estimates = estimates[is_candidate]
        if not triples:
            return []
        variances = triples.score()
        exceeds_tau = (estimates > tau) | (variances > tau)
        return triples[exceeds_tau].labels() | {
            "est": estimates[exceeds_tau],
            "var": variances[exceeds_tau],
        }

    max_variance = greatest(array_max(row_estimates("vec", [shape])), variance())
    pruning = Pruning(max_variance, above(tau).may_pass)
    results = cohorts.scan(
        verify_candidates, f"{TRIPLE_SCHEMA}, est double, var double", pruning=pruning
    )
    return results.drop("vec_length").withColumn("confirmed", col("var") > tau)


def _has_negatives(vectors: np.ndarray) -> np.ndarray:
    return vectors.min(axis=1) < 0


def refine_adaptively(
    cohorts: Cohorts, tau: float, shapes: Sequence[CountMin]
) -> DataFrame:
    """Filter each group's triples to those estimated above ``tau``, using one shape per ``step``.

    A group stops once a step keeps nothing, or a step after the first removes nothing. Triples are
    filtered independently, so a single scan produces the counts for all steps.
    """

    def refine(triples: Combinations) -> Rows:
        step_counts = []
        for step, shape in enumerate(shapes, start=1):
            input_count = len(triples)
            triples = triples[triples.score(shape.estimate) > tau]
            step_counts.append(
                {
                    "step": step,
                    "eps": shape.eps,
                    "entered": input_count,
                    "kept": len(triples),
                }
            )
            if not triples:
                break
        return step_counts

    prior_steps_window = Window.partitionBy(cohorts.keys).orderBy("step")
    prior_steps_window = prior_steps_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        cohorts.scan(refine, "step int, eps double, entered bigint, kept bigint")
        .groupBy(*cohorts.keys, "step", "eps")
        .agg(F.sum("entered").alias("entered"), F.sum("kept").alias("kept"))
        .withColumn(
            "stops",
            count_if(expr("step > 1 AND kept = entered")).over(prior_steps_window),
        )
        .filter("stops = 0")
        .drop("stops")
    )
