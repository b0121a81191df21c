"""Test that sketch searches use bounds to prune or bulk-count tiles without changing results."""

import itertools

import numpy as np
import pytest

from evenkeel.jobs.sketch_store import search_sketches
from evenkeel.kernels.count_min import CountMin
from evenkeel.operators import sketch_search, tiling
from evenkeel.operators.cohorts import Cohorts, SketchCohorts
from evenkeel.operators.sketch_search import SketchSearch
from evenkeel.operators.sketches import sketch_build
from evenkeel.sources.folders import materialize
from evenkeel.thresholds import above, at_most, below
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import EDGE_CASE_IDS, INT_MAX, make_offsetting_vectors, table
from tests.test_pruning import SCHEMA, loads_to_rows

# Number of tiles formed from 16 blocks.
TOTAL_TILES = 816


@pytest.fixture
def shuffled(monkeypatch):
    """Return a function that counts the tiles the latest search shuffled vectors to."""
    recorded_tiles = []
    original_chosen_tiles = tiling.chosen_tiles

    def spy_chosen_tiles(*args) -> tiling.Tiles:
        recorded_tiles.append(original_chosen_tiles(*args))
        return recorded_tiles[-1]

    monkeypatch.setattr(tiling, "chosen_tiles", spy_chosen_tiles)
    return lambda: recorded_tiles[-1].rows.select("tile").distinct().count()


def generate_equal_variance_loads(kind: str) -> np.ndarray:
    """Generate 160 loads of variance 10,000: random-phase daily curves, or noise with two correlated triples."""
    rng = np.random.default_rng(0)
    loads = np.sin(
        np.arange(168) * 2 * np.pi / 24 + rng.uniform(0, 2 * np.pi, (160, 1))
    )
    if kind == "noise":
        loads = rng.normal(0, 1, loads.shape)
        loads[:6] = np.repeat(loads[:2], 3, axis=0) + 0.2 * loads[:6]
    return np.rint(100 * loads / loads.std(axis=1, keepdims=True)).astype(np.int64)


@pytest.mark.parametrize(("kind", "tau"), [("curves", 89_500), ("noise", 75_000)])
def test_selective_search_prunes_most_tiles_for_equal_variance_loads(
    spark, shuffled, kind, tau
):
    loads = generate_equal_variance_loads(kind)
    shape = CountMin(0.001)
    triples, scores = brute_force.score_all_triples(loads, shape)
    matches = zip(triples[scores > tau].tolist(), scores[scores > tau].tolist())
    expected = [
        (shape.eps, *(f"v{n:04}" for n in triple), score) for triple, score in matches
    ]
    cohorts = Cohorts(table(spark, loads_to_rows(loads), SCHEMA), block_size=10)
    assert_rows(sketch_search.approx_search_above(cohorts, tau, shape), expected)
    assert expected and shuffled() < TOTAL_TILES / 6


def compute_grid_counts(
    loads: np.ndarray, ids: list[str], grid: list[SketchSearch]
) -> list[tuple]:
    counts = []
    for shapes, thresholds in grid:
        for shape in shapes:
            triples, scores = brute_force.score_all_triples(loads, shape)
            x, y, z = np.unique(ids, return_inverse=True)[1][triples.T]
            scores = scores[(x != y) & (x != z) & (y != z)]
            counts += [
                (t.mode, shape.eps, t.tau, int(t.passes(scores).sum()))
                for t in thresholds
            ]
    return counts


@pytest.mark.parametrize("distinct_ids", [160, 80])
def test_tiles_resolved_by_bounds_are_counted_without_shuffle(
    spark, shuffled, distinct_ids
):
    loads = generate_equal_variance_loads("curves")
    # Duplicate IDs are assigned to curves of opposite phase, which fall in different blocks.
    ids = (
        (np.argsort(np.argsort(np.arctan2(*loads.T[[0, 6]]))) % distinct_ids)
        .astype(str)
        .tolist()
    )
    shapes = [CountMin(0.01), CountMin(0.05)]
    grid = [
        SketchSearch(shapes, [above(-1e6), above(2e6)]),
        SketchSearch(shapes, [below(2e6)]),
    ]
    cohorts = Cohorts(
        table(spark, list(zip(range(160), ids, loads.tolist())), SCHEMA), [], 10
    )
    counts_df = sketch_search.approx_search_grid(cohorts, grid).select(
        "mode", "eps", "tau", "n"
    )
    assert_rows(counts_df, compute_grid_counts(loads, ids, grid))
    assert shuffled() == 0


def test_grid_search_scans_only_tiles_spanning_a_threshold(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(tiling, "_MAX_TREE_ELEMENTS", 100 * (168 + 16))
    monkeypatch.setattr(tiling, "_MIN_POINTS_PER_CUT", 2)
    loads = generate_equal_variance_loads("curves")
    loads[150:] = loads[:10]
    ids = [f"v{n % 150 if n % 9 else 0}" for n in range(160)]
    grid = [SketchSearch([CountMin(0.01)], [above(60_000)])]
    cohorts = Cohorts(
        table(spark, list(zip(range(160), ids, loads.tolist())), SCHEMA), [], 10
    )
    counts_df = sketch_search.approx_search_grid(cohorts, grid).select(
        "mode", "eps", "tau", "n"
    )
    assert_rows(counts_df, compute_grid_counts(loads, ids, grid))
    assert 0 < shuffled() < 0.7 * TOTAL_TILES


def test_grid_search_handles_ties_duplicate_ids_and_extreme_loads(spark):
    shape = CountMin(0.25)
    vectors = [
        *make_offsetting_vectors(9, 14, seed=1),
        *make_offsetting_vectors(7, 14, seed=2, swing=10**9),
    ]
    members = list(zip(EDGE_CASE_IDS * 2, [*vectors, *[[0] * 14] * 5, [INT_MAX] * 14]))
    estimates = [
        brute_force.estimate(brute_force.summed(*vecs), shape)
        for ids, vecs in (zip(*triple) for triple in itertools.combinations(members, 3))
        if len(set(ids)) == 3
    ]
    thresholds = [at_most(0), below(0), above(0), below(900), above(10**9)]
    expected = [(t.mode, t.tau, sum(map(t.passes, estimates))) for t in thresholds]
    vectors = table(spark, [(n, *member) for n, member in enumerate(members)], SCHEMA)
    grid = [SketchSearch([shape], [threshold]) for threshold in thresholds]
    counts_df = sketch_search.approx_search_grid(Cohorts(vectors, block_size=3), grid)
    assert_rows(counts_df.select("mode", "tau", "n"), expected)


def test_stored_cohort_matches_and_counts_are_independent_of_block_size(spark, folder):
    shapes = [CountMin(0.25), CountMin(0.1)]
    grid = [
        SketchSearch(shapes, [above(6_000), above(9_000)]),
        SketchSearch(shapes, [below(900)]),
    ]
    vectors_df = table(
        spark, loads_to_rows(np.array(make_offsetting_vectors(20, 14, seed=1))), SCHEMA
    )
    sketches_df = materialize(sketch_build(vectors_df, *shapes))
    matches = search_sketches(sketches_df, [], grid, folder).collect()
    assert {row.tau for row in matches} == {900, 6_000, 9_000}
    assert_rows(
        sketch_search.graded_matches(SketchCohorts(sketches_df, [], 3), grid), matches
    )
    expected_counts_df = sketch_search.approx_search_grid(Cohorts(vectors_df), grid)
    assert_rows((folder / "counts").read(), expected_counts_df.collect())
