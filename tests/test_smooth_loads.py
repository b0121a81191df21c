"""Test that indexed search over smooth loads is exact and scales quadratically."""

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.kernels import grid_index, screening
from evenkeel.kernels.arrays import as_lists
from evenkeel.kernels.count_min import CountMin
from evenkeel.kernels.grid_index import GridIndex
from evenkeel.kernels.tile import Tile
from evenkeel.kernels.trees import Tree
from evenkeel.kernels.trends import learn_patterns, project
from evenkeel.operators import cohorts as cohorts_module
from evenkeel.operators import search, sketch_search, sql_search, tiling
from evenkeel.operators.cohorts import Cohorts, SketchCohorts
from evenkeel.operators.sketches import sketch_build
from evenkeel.sources.folders import materialize
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import table
from tests.test_pruning import SCHEMA, generate_daily_loads, loads_to_rows


def generate_smooth_loads(
    count: int, length: int = 168, swing: float = 300, seed: int = 0
) -> np.ndarray:
    """Generate noise-free daily curves from three harmonics. Every tenth nearly offsets two others."""
    rng = np.random.default_rng(seed)
    angles = np.outer([1, 2, 3], np.arange(length) * 2 * np.pi / 24)
    weights = rng.normal(0, swing / 2, (count, 6))
    weights[2::10] = (
        rng.normal(0, 10, (count // 10, 6)) - weights[::10] - weights[1::10]
    )
    return np.rint(weights @ np.vstack([np.sin(angles), np.cos(angles)])).astype(
        np.int64
    )


def find_matches(
    loads: np.ndarray, ids: list[str], tau: float, shape: CountMin | None = None
):
    triples, scores = brute_force.score_all_triples(loads, shape)
    matches = zip(triples[scores <= tau].tolist(), scores[scores <= tau].tolist())
    rows = [(*sorted({ids[n] for n in triple}), score) for triple, score in matches]
    return [row for row in rows if len(row) == 4]


@pytest.fixture
def indexed(monkeypatch) -> list[tiling.Tiles]:
    """Record the tiles of every indexed search started by the test."""
    recorded_tiles = []
    original_index_tiles = cohorts_module.index_tiles

    def spy_index_tiles(*args) -> tiling.Tiles:
        recorded_tiles.append(original_index_tiles(*args))
        return recorded_tiles[-1]

    monkeypatch.setattr(cohorts_module, "index_tiles", spy_index_tiles)
    return recorded_tiles


@pytest.mark.parametrize("spreads", [[9, 9], [3] * 8, [50, 2, 0.1, 0], [0.1]])
def test_grid_index_returns_each_point_within_radius_once(spreads):
    rng = np.random.default_rng(0)
    points = rng.normal(0, spreads, (600, len(spreads))).round()
    targets = points + rng.normal(0, 0.8, points.shape).round()
    grid = GridIndex(points, reach=2.01)
    neighbors = np.hstack(list(grid.near(targets, grid.cells(targets)[0])))
    distances = np.linalg.norm(targets[:, None] - points, axis=2)
    assert sorted(neighbors.T.tolist()) == np.argwhere(distances <= 2.01).tolist()


@pytest.mark.parametrize(("sampled", "largest"), [(30_000, 302), (3_000, 600)])
def test_tree_balances_blocks_with_many_duplicate_points(sampled, largest):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 100, (30_000, 3))
    points[::3] = 7
    hashes = rng.integers(-(2**63), 2**63, len(points))
    tree = Tree.grow(points[:sampled], hashes[:sampled], 100, min_points=64)
    block_sizes = np.bincount(tree.blocks_of(points, hashes))
    assert len(block_sizes) == 100 and block_sizes.max() <= largest


def test_axes_are_learned_only_for_loads_that_benefit_from_indexing():
    noise = np.random.default_rng(0).normal(0, 1, (256, 168))
    datasets = (
        generate_smooth_loads(250),
        generate_daily_loads(250),
        (300 * noise).astype(int),
        (14 * noise).astype(int),
    )
    assert [len(learn_patterns(loads, 410, 4_000)[1]) for loads in datasets] == [
        8,
        0,
        0,
        0,
    ]


def test_indexed_search_cost_scales_quadratically(monkeypatch):
    costs = []
    original_cells = GridIndex.cells
    original_close = screening.close

    def spy_cells(grid, targets):
        result = original_cells(grid, targets)
        costs[-1] += len(targets) + result[1].sum()
        return result

    def spy_close(tile, first, second, thirds, *args):
        costs[-1] += len(first) * (thirds.stop - thirds.start)
        return original_close(tile, first, second, thirds, *args)

    monkeypatch.setattr(GridIndex, "cells", spy_cells)
    monkeypatch.setattr(screening, "close", spy_close)
    for count in (2_000, 4_000, 8_000):
        loads = generate_smooth_loads(count)
        costs.append(0)
        columns = {
            "id": [f"v{n}" for n in range(count)],
            "vec": as_lists(loads),
            "point": as_lists(
                project(loads, learn_patterns(loads[:256], 410, count)[1])
            ),
            "block": [0] * count,
            "blocks": [[0, 0, 0]] * count,
        }
        match_batches = grid_index.indexed_triples(Tile(pa.record_batch(columns)), 410)
        assert sum(map(len, match_batches)) > count / 20
    assert (
        costs[1] < 4.6 * costs[0]
        and costs[2] < 4.6 * costs[1]
        and costs[2] < 8_000**2 / 4
    )


def test_tile_count_scales_quadratically_with_block_count(spark, monkeypatch):
    monkeypatch.setattr(tiling, "_MAX_BLOCK_ELEMENTS", 100 * (24 + 16))
    monkeypatch.setattr(tiling, "_MAX_TREE_ELEMENTS", 2_000 * (24 + 16))

    def count_tiles(num_vectors: int) -> int:
        vectors_df = table(
            spark,
            loads_to_rows(generate_smooth_loads(num_vectors, 24, swing=3_000)),
            SCHEMA,
        )
        remaining_cohorts, tiles = Cohorts(vectors_df).split_smooth(410)
        assert not remaining_cohorts.crowded
        return tiles.tasks

    assert count_tiles(4_000) < min(4.5 * count_tiles(2_000), 40**2 * 1.5)


def test_smooth_loads_mixed_with_flat_noisy_and_duplicate_loads(
    spark, monkeypatch, indexed
):
    monkeypatch.setattr(tiling, "_MAX_BLOCK_ELEMENTS", 50 * (48 + 16))
    rng = np.random.default_rng(1)
    smooth_loads = generate_smooth_loads(280, 48)
    edge_cases = [
        rng.integers(0, 25, (14, 48)),
        rng.integers(-99, 99, (14, 48)),
        smooth_loads[:12] + 5,
    ]
    loads = np.vstack([smooth_loads, *edge_cases]) + 1_000
    ids = [f"v{n % 310:03}" for n in range(len(loads))]
    noisy_loads = generate_daily_loads(270)
    rows = [*zip(range(len(ids)), ids, loads.tolist()), *loads_to_rows(noisy_loads)]
    vectors_df = table(spark, [(n, *row[1:]) for n, row in enumerate(rows)], SCHEMA)
    expected = find_matches(loads, ids, 410) + find_matches(
        noisy_loads, [row[1] for row in rows[320:]], 410
    )

    assert_rows(search.flat_triples(Cohorts(vectors_df), 410), expected)
    vectors_df.createOrReplaceTempView("smooth")
    assert_rows(
        sql_search.triple_search_sql(spark, "smooth", "flat_smooth", 410), expected
    )
    lengths = [
        tiles.rows.select("vec_length").distinct().collect() for tiles in indexed
    ]
    assert lengths == [[(48,)]] * 2


def test_indexed_search_handles_per_group_thresholds_and_large_amplitudes(
    spark, indexed
):
    small_loads = generate_smooth_loads(260, 24)
    large_loads = generate_smooth_loads(260, 24, swing=3e8)
    large_loads[2::10] = 7 - large_loads[::10] - large_loads[1::10]
    rows = [
        (tau, *row)
        for tau, loads in [(2_000, small_loads), (0, large_loads)]
        for row in loads_to_rows(loads)
    ]
    ids = [row[1] for row in loads_to_rows(small_loads)]
    expected = [(2_000, *match) for match in find_matches(small_loads, ids, 2_000)]
    expected += [(0, *ids[n : n + 3], 0.0) for n in range(0, 260, 10)]
    cohorts = Cohorts(table(spark, rows, f"tau int, {SCHEMA}"), ["tau"])
    assert_rows(search.flat_triples(cohorts, "tau"), expected)
    assert indexed[0].rows.select("tau").distinct().count() == 2


@pytest.mark.parametrize("stored", [False, True])
def test_approx_search_below_uses_index_for_smooth_loads(spark, indexed, stored):
    loads = generate_smooth_loads(260, 24)
    shapes = [CountMin(0.15), CountMin(0.001)]
    rows = loads_to_rows(loads)
    cohorts = Cohorts(table(spark, rows, SCHEMA), block_size=64)
    if stored:
        sketches_df = materialize(sketch_build(cohorts.vectors, *shapes, trimmed=True))
        cohorts = SketchCohorts(sketches_df, block_size=64)
    ids = [row[1] for row in rows]
    expected = [
        (s.eps, *m)
        for s in shapes
        for m in find_matches(loads, ids, 400, s)
        if m[-1] < 400
    ]
    assert_rows(sketch_search.approx_search_below(cohorts, 400, *shapes), expected)
    assert len(expected) > 20 and len(indexed) == 1
