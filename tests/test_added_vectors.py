"""Tests that incremental searches are exact and their cost scales with the number of new vectors."""

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.kernels import grid_index, screening
from evenkeel.kernels.arrays import as_lists
from evenkeel.kernels.grid_index import GridIndex
from evenkeel.kernels.tile import Tile
from evenkeel.kernels.trends import learn_patterns, project
from evenkeel.operators import changes, tiling
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.search import added_triples
from evenkeel.streaming import searches
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import line, table
from tests.test_pruning import SCHEMA, generate_daily_loads, loads_to_rows
from tests.test_smooth_loads import find_matches, generate_smooth_loads
from tests.test_streaming import LandingFolder


def find_matches_with_new_vectors(
    loads: np.ndarray, ids: list[str], is_new: np.ndarray
) -> list[tuple]:
    triples, scores = brute_force.score_all_triples(loads, None)
    mask = (scores <= 410) & is_new[triples].any(axis=1)
    matches = zip(triples[mask].tolist(), scores[mask].tolist())
    rows = [(*sorted({ids[n] for n in triple}), score) for triple, score in matches]
    return [row for row in rows if len(row) == 4]


def make_tile(
    loads: np.ndarray, ids: list[str], is_new: np.ndarray, blocks=(0, 0, 0), count=1
):
    axes = learn_patterns(loads[:250], 410, 4_000)[1]
    block = np.arange(len(loads)) % count
    columns = {
        "id": ids,
        "vec": as_lists(loads),
        "point": as_lists(project(loads, axes)),
        "is_new": is_new,
        "block": block,
        "blocks": [list(blocks)] * len(loads),
    }
    return Tile.of([pa.record_batch(columns).filter(np.isin(block, blocks))])


@pytest.mark.parametrize("few_fresh", [0, 1])
@pytest.mark.parametrize("share", [0, 0.05, 0.5, 1])
def test_both_lookup_strategies_find_each_new_triple_once(
    monkeypatch, share, few_fresh
):
    monkeypatch.setattr(grid_index, "_FEW_FRESH", few_fresh)
    rng = np.random.default_rng(0)
    smooth_loads = generate_smooth_loads(250, 24)
    loads = np.vstack(
        [smooth_loads, rng.integers(0, 9, (15, 24)), smooth_loads[:15] + 5]
    )
    ids = [f"v{n % 270}" for n in range(280)]
    is_new = rng.random(280) < share
    actual = []
    for blocks in [(0, 0, 0), (0, 0, 1), (0, 1, 1), (1, 1, 1)]:
        tile = make_tile(loads, ids, is_new, blocks, count=2)
        for matches in grid_index.indexed_triples(tile, 410, "is_new"):
            actual += zip(*(column.to_pylist() for column in matches.labels().values()))
    assert sorted(actual) == sorted(
        row[:3] for row in find_matches_with_new_vectors(loads, ids, is_new)
    )
    assert actual or not share


def test_index_probes_are_bounded_by_new_times_total_vectors(monkeypatch):
    probe_counts, original_cells = [], GridIndex.cells

    def spy_cells(grid, targets):
        probe_counts.append(len(targets))
        return original_cells(grid, targets)

    count = 8_000
    tile = make_tile(
        generate_smooth_loads(count),
        list(map(str, range(count))),
        np.arange(count) % 400 == 0,
    )
    monkeypatch.setattr(GridIndex, "cells", spy_cells)
    monkeypatch.setattr(
        screening, "screen", lambda *_: pytest.fail("vectors were multiplied")
    )
    assert sum(map(len, grid_index.indexed_triples(tile, 410, "is_new"))) >= 10
    assert sum(probe_counts) <= 20 * count


def test_tile_count_for_one_new_vector_is_linear_in_block_count(spark, monkeypatch):
    monkeypatch.setattr(tiling, "_MAX_BLOCK_ELEMENTS", 100 * (24 + 16))
    vectors_df = table(
        spark, loads_to_rows(generate_smooth_loads(4_000, 24, swing=3_000)), SCHEMA
    )
    flagged_df = vectors_df.withColumn("is_new", vectors_df["line"] == 2)
    _, tiles = Cohorts(flagged_df).split_smooth(410, "is_new")
    assert 0 < tiles.tasks <= 2 * 40


def test_added_triples_handles_smooth_noisy_small_and_unchanged_cohorts(spark):
    pools = [
        generate_smooth_loads(270, 24),
        generate_daily_loads(270),
        generate_smooth_loads(30, 24),
        generate_smooth_loads(20, 24),
    ]
    rows_by_is_new, expected = ([], []), []
    for pool, loads in enumerate(pools):
        rows, is_new = loads_to_rows(loads), (np.arange(len(loads)) % 21 < 2) & (
            pool < 3
        )
        for row, row_is_new in zip(rows, is_new.tolist()):
            rows_by_is_new[row_is_new].append((pool, *row))
        expected += [
            (pool, *m)
            for m in find_matches_with_new_vectors(
                loads, [row[1] for row in rows], is_new
            )
        ]
    rows_by_is_new[1].extend([(0, 900, "null", None), (0, 901, "empty", [])])
    existing_df, added_df = (
        table(spark, rows, f"pool int, {SCHEMA}") for rows in rows_by_is_new
    )
    assert_rows(added_triples(existing_df, added_df, 410, ["pool"]), expected)
    assert {match[0] for match in expected} == {0, 1, 2}
    assert added_triples(existing_df, added_df.limit(0), 410, ["pool"]).count() == 0


def test_changed_matches_never_mixes_old_and_new_versions_in_smooth_pool(spark):
    loads = generate_smooth_loads(270, 24)
    ids = [row[1] for row in loads_to_rows(loads)]
    versions = np.full(270, changes.UNCHANGED)
    versions[[0, 10, 11, 20, 50]], versions[[21, 30, 40, 41, 60]] = (
        changes.BEFORE,
        changes.AFTER,
    )
    expected = []
    for version in (changes.BEFORE, changes.AFTER):
        indices = np.flatnonzero(np.isin(versions, [changes.UNCHANGED, version]))
        matches = find_matches_with_new_vectors(
            loads[indices], [ids[n] for n in indices], versions[indices] == version
        )
        expected += [(1, *match, version) for match in matches]
    rows = list(zip(ids, [1] * 270, loads.tolist(), versions.tolist()))
    store_df = table(
        spark, rows, "vec_id string, pool_id bigint, vec array<int>, edition int"
    )
    assert_rows(changes.changed_matches(store_df, 410), expected)
    assert len({match[-1] for match in expected}) == 2


def test_growing_file_search_stops_storing_pairs_once_cohort_is_smooth(
    spark, tmp_path, journal
):
    source = LandingFolder(spark, tmp_path, "main_lines")
    job = searches.search_growing_file(
        source.stream.withColumnRenamed("line_no", "line")
    )
    rng = np.random.default_rng(0)
    large_cohort, small_cohort = (
        rng.permutation(generate_smooth_loads(*shape))
        for shape in ((320, 24), (40, 48))
    )
    pair_counts, start = [], 0
    for end in (15, 37, 40):
        rows = [
            (n, line(f"v{n}", large_cohort[n].tolist()))
            for n in range(8 * start, 8 * end)
        ]
        source.land(
            rows
            + [
                (900 + n, line(f"v{n}", small_cohort[n].tolist()))
                for n in range(start, end)
            ]
        )
        matches_df = (
            job.run(journal)
            .read(searches.LINE_MATCHES)
            .drop("x_line", "y_line", "z_line")
        )
        ids, start = [f"v{n}" for n in range(320)], end
        expected = find_matches(large_cohort[: 8 * end], ids, 410) + find_matches(
            small_cohort[:end], ids, 410
        )
        assert_rows(matches_df, expected)
        pair_counts.append(
            journal.read(searches.LIGHT_PAIRS).filter("vec_length = 24").count()
        )
    assert 0 < pair_counts[0] == pair_counts[2]
