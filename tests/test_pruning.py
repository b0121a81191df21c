"""Tests that pruning skips most work on periodic or unevenly scaled loads without losing rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from evenkeel.functions.vectors import variance
from evenkeel.kernels.count_min import CountMin
from evenkeel.operators import high_recall, search, sketch_search, sql_search, tiling
from evenkeel.operators.cohorts import Cohorts, SketchCohorts
from evenkeel.operators.stability import resolution_sweep
from evenkeel.operators.tiling import Pruning
from evenkeel.sources.replay import replay_as_stream
from evenkeel.streaming import searches
from evenkeel.thresholds import above, below
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import line, table

SCHEMA = "line bigint, id string, vec array<int>"


def generate_daily_loads(count: int) -> np.ndarray:
    """Generate a week of noisy daily curves with random phases. Every tenth offsets two others."""
    rng = np.random.default_rng(0)
    angles = np.arange(168) * 2 * np.pi / 24 + rng.uniform(0, 2 * np.pi, (count, 1))
    loads = 1000 + 300 * np.sin(angles) + rng.normal(0, 30, angles.shape)
    loads[2::10] = (
        3000 - loads[::10] - loads[1::10] + rng.normal(0, 19, loads[2::10].shape)
    )
    return loads.astype(np.int64)


def loads_to_rows(loads: np.ndarray) -> list[tuple]:
    return [(n, f"v{n:04}", vec) for n, vec in enumerate(loads.tolist())]


@pytest.fixture(scope="module")
def periodic() -> tuple[list[tuple], list[tuple]]:
    """Return rows of periodic loads and their matches, computed by brute force."""
    loads = generate_daily_loads(400)
    scaled_cov = 168 * loads @ loads.T - np.outer(loads.sum(axis=1), loads.sum(axis=1))
    pair_scores = (
        np.add.outer(scaled_cov.diagonal(), scaled_cov.diagonal()) + 2 * scaled_cov
    )
    matches = []
    for x, row in enumerate(scaled_cov):
        variances = (pair_scores + row[x] + 2 * np.add.outer(row, row)) / 168**2
        pairs = [(y, z) for y, z in np.argwhere(variances <= 410) if x < y < z]
        matches += [
            (f"v{x:04}", f"v{y:04}", f"v{z:04}", float(variances[y, z]))
            for y, z in pairs
        ]
    assert len(matches) > 20
    return loads_to_rows(loads), matches


def test_periodic_loads_have_few_light_pairs(spark):
    _, packs = Cohorts(
        table(spark, loads_to_rows(generate_daily_loads(2_000)), SCHEMA)
    ).light_pairs(410)
    assert 100 < packs.agg(F.sum(size("partners"))).first()[0] < 1_000


def test_searches_on_periodic_loads_match_brute_force(spark, periodic):
    rows, matches = periodic
    vectors_df = table(spark, rows, SCHEMA)
    assert Cohorts(vectors_df).patterns(410)
    assert_rows(search.flat_triples(Cohorts(vectors_df), 410), matches)
    vectors_df.createOrReplaceTempView("daily")
    assert_rows(
        sql_search.triple_search_sql(spark, "daily", "flat_daily", 410), matches
    )
    high_recall_df = high_recall.high_recall_flat_triples(Cohorts(vectors_df), 410)
    actual = {row[3:6] for row in high_recall_df.collect()}
    assert actual <= {match[:3] for match in matches} and len(actual) >= 0.95 * len(
        matches
    )


def test_streaming_search_stays_exact_when_patterns_are_learned_midstream(
    spark, periodic, journal
):
    rows, matches = periodic
    df = table(
        spark, [(n, line(*member)) for n, *member in rows], "line long, raw_line string"
    )
    searches.search_growing_file(replay_as_stream(df, "line", 3), block_size=200).run(
        journal
    )
    assert 0 < journal.read(searches.LINES).filter("trend IS NULL").count() < 200
    assert_rows(
        journal.read(searches.LINE_MATCHES).select(*search.TRIPLE_IDS, "var"), matches
    )


def test_tiles_are_pruned_by_variance_bounds(spark):
    rng = np.random.default_rng(1)
    rows = loads_to_rows(
        rng.normal(0, np.geomspace(1, 400, 60)[:, None], (60, 12)).astype(int)
    )
    cohorts = Cohorts(table(spark, rows, SCHEMA), block_size=6)

    def count_tiles(arity: int, predicate=None) -> int:
        pruning = predicate and Pruning(variance(), predicate)
        return cohorts.map_tiles(
            arity, lambda tile: [{"n": 1}], "n int", pruning
        ).count()

    assert (
        count_tiles(3, lambda _, upper_bound: upper_bound > 300_000)
        < count_tiles(3) / 3
    )
    assert (
        count_tiles(3, lambda lower_bound, _: lower_bound <= 50) < count_tiles(3) * 0.7
    )
    scored = sorted(
        brute_force.score_combinations(row[1:] for row in rows),
        key=lambda row: -row[-1],
    )
    volatile = [row for row in scored if row[-1] > 300_000]
    assert volatile
    assert_rows(search.triple_search(cohorts, above(300_000)), volatile)
    assert_rows(search.most_volatile_triples(cohorts, 5).drop("place"), scored[:5])


@pytest.fixture(scope="module")
def uneven() -> list[tuple]:
    """Return 60 loads of widely varying magnitude. Every third offsets the previous two."""
    rng = np.random.default_rng(2)
    loads = rng.normal(0, np.geomspace(3, 4_000, 60)[:, None], (60, 50))
    loads[2::3] = rng.normal(0, 3, (20, 50)) - loads[::3] - loads[1::3]
    return loads_to_rows(loads.astype(int))


@pytest.fixture
def share_formed(monkeypatch):
    """Return a function giving the fraction of the 220 tiles (ten blocks) the last search built."""
    recorded_tiles = []

    def make_spy(build_tiles):
        def spy(*args) -> tiling.Tiles:
            recorded_tiles.append(build_tiles(*args))
            return recorded_tiles[-1]

        return spy

    for name in ("block_tiles", "chosen_tiles"):
        monkeypatch.setattr(tiling, name, make_spy(getattr(tiling, name)))
    return lambda: recorded_tiles[-1].rows.select("tile").distinct().count() / 220


def compute_triple_sums(rows: list[tuple]) -> dict[tuple, list[int]]:
    triples = (tuple(zip(*triple)) for triple in itertools.combinations(rows, 3))
    return {ids: brute_force.summed(*vectors) for _, ids, vectors in triples}


@pytest.mark.parametrize("tau", [0, 410])
def test_resolution_sweep_prunes_tiles(spark, uneven, share_formed, tau):
    sums = np.array(list(compute_triple_sums(uneven).values()))
    expected = []
    for bucket_size in (1, 2, 3):
        parts = np.split(sums, range(bucket_size, sums.shape[1], bucket_size), axis=1)
        means = [
            np.broadcast_to(part.mean(axis=1, keepdims=True), part.shape)
            for part in parts
        ]
        variances = np.hstack(means).var(axis=1)
        expected.append(
            (bucket_size, int((variances <= tau).sum()), pytest.approx(variances.min()))
        )
    cohorts = Cohorts(table(spark, uneven, SCHEMA), block_size=6)
    assert (
        sorted(map(tuple, resolution_sweep(cohorts, tau, (1, 2, 3)).collect()))
        == expected
    )
    assert share_formed() < 0.7


@pytest.mark.parametrize("stored", [False, True])
def test_sketch_searches_prune_tiles_by_estimate_bounds(
    spark, uneven, share_formed, stored
):
    config = CountMin(0.1)
    high = above(25_000_000)
    low = below(400)
    cohorts = Cohorts(table(spark, uneven, SCHEMA), block_size=6)
    if stored:
        sketches = [
            (vec_id, brute_force.sketch(vec, config)) for _, vec_id, vec in uneven
        ]
        dims = {
            "vec_length": lit(50),
            "width": lit(config.width),
            "depth": lit(config.depth),
        }
        sketches_df = table(spark, sketches, "id string, sketch array<array<bigint>>")
        cohorts = SketchCohorts(sketches_df.withColumns(dims), block_size=6)
    estimates = {
        ids: brute_force.estimate(load, config)
        for ids, load in compute_triple_sums(uneven).items()
    }
    volatile = [
        (config.eps, *ids, est) for ids, est in estimates.items() if high.passes(est)
    ]
    flat_count = sum(map(low.passes, estimates.values()))
    assert volatile and flat_count

    assert_rows(sketch_search.approx_search(cohorts, high, [config]), volatile)
    assert share_formed() < 0.5
    grid = [
        sketch_search.SketchSearch([config], [threshold]) for threshold in (high, low)
    ]
    counts_df = sketch_search.approx_search_grid(cohorts, grid).select("mode", "n")
    assert_rows(counts_df, [("above", len(volatile)), ("below", flat_count)])
    assert share_formed() < 0.9
