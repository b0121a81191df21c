"""Test that large searches skip computation that cannot affect their results."""

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.jobs import file_search
from evenkeel.kernels import screening
from evenkeel.kernels.arrays import as_lists
from evenkeel.kernels.count_min import CountMin, Hash
from evenkeel.kernels.measures import pair_variances
from evenkeel.kernels.tile import Tile
from evenkeel.operators import parsing, reports
from evenkeel.operators.sketch_search import SketchSearch
from evenkeel.thresholds import above, below
from tests.compare import assert_rows
from tests.samples import line, table

NUM_PAIRS = 1_100


def collect_candidate_indices(
    firsts: np.ndarray, seconds: np.ndarray, thirds: np.ndarray, tau: float
) -> list:
    """Return the (pair, third vector) indices that pass screening and go on to exact scoring."""
    tile = Tile(
        pa.record_batch({"vec": as_lists(np.vstack([thirds, firsts, seconds]))})
    )
    pairs = NUM_PAIRS + np.arange(NUM_PAIRS), 2 * NUM_PAIRS + np.arange(NUM_PAIRS)
    lifted = screening.lift(thirds)
    chunks = screening.close(
        tile,
        *pairs,
        slice(0, NUM_PAIRS),
        lifted,
        tau,
        lambda candidates, _: [candidates],
    )
    return [(a - NUM_PAIRS, c) for chunk in chunks for a, _, c in zip(*chunk.members)]


def test_screening_skips_most_full_dot_products(monkeypatch):
    product_counts = []
    original_screen = screening.screen

    def spy_screen(probes, lifted, *args):
        product_counts.append(len(probes) * len(lifted))
        return original_screen(probes, lifted, *args)

    monkeypatch.setattr(screening, "screen", spy_screen)
    firsts, seconds, thirds = np.random.default_rng(0).integers(
        0, 400, (3, NUM_PAIRS, 168)
    )
    thirds[::20] = -(firsts + seconds)[::20]
    assert collect_candidate_indices(firsts, seconds, thirds, 410) == [
        (n, n) for n in range(0, NUM_PAIRS, 20)
    ]
    assert sum(product_counts) < NUM_PAIRS**2 / 100


@pytest.mark.parametrize("height", [1, 50, 10_000, 10**6])
@pytest.mark.parametrize("swing", [0, 20])
def test_screening_retains_triples_at_threshold_boundary(height, swing):
    firsts, seconds = np.random.default_rng(1).integers(0, height, (2, NUM_PAIRS, 96))
    thirds = np.resize([swing, -swing], 96) - firsts - seconds
    expected = np.argwhere(
        pair_variances(firsts + seconds, thirds) <= swing**2
    ).tolist()
    candidates = collect_candidate_indices(firsts, seconds, thirds, swing**2)
    assert len(expected) >= NUM_PAIRS and len(set(candidates)) == len(candidates)
    assert set(candidates).issuperset(map(tuple, expected))


def test_position_hashes_are_cached_across_cohorts(monkeypatch):
    hashed_lengths = []
    original_buckets = Hash.buckets

    def spy_buckets(row_hash, length, width):
        hashed_lengths.append(length)
        return original_buckets(row_hash, length, width)

    monkeypatch.setattr(Hash, "buckets", spy_buckets)
    shape = CountMin(0.01)
    for length in (720, 168) * 5:
        shape.estimate(np.ones((3, length), np.int32))
    assert hashed_lengths == [720] * shape.depth + [168] * shape.depth


@pytest.mark.parametrize(
    "bounds", [[above(500), above(2_500)], [below(2_000), below(9_000)]]
)
def test_preview_sorts_only_a_small_fraction_of_matches(
    spark, folder, monkeypatch, bounds
):
    sorted_row_counts = []
    original_preview_matches = reports.preview_matches

    def spy_preview_matches(matches_df, *args):
        sorted_row_counts.append(matches_df.count())
        return original_preview_matches(matches_df, *args)

    monkeypatch.setattr(reports, "preview_matches", spy_preview_matches)
    vectors = np.random.default_rng(2).integers(0, 100, (66, 12)).tolist()
    rows = [
        ("0.csv", line(f"v{min(n, 57)}", vec)) for n, vec in enumerate(vectors[:60])
    ]
    rows += [("1.csv", line(f"v{n}", vec)) for n, vec in enumerate(vectors[60:])]
    lines_df = parsing.parse_lines(
        table(spark, rows, "file_name string, raw_line string")
    )
    files = file_search.ParsedFiles.of(lines_df, ["file_name"])
    matches_df = file_search.sketch_search(
        files, folder, SketchSearch([CountMin(0.01)], bounds)
    )
    exploded_df = reports.explode_thresholds(matches_df, bounds, "est")
    group_keys = ["file_name", "eps", "tau"]
    expected = original_preview_matches(
        exploded_df, group_keys, file_search.PREVIEW_ROWS, "est"
    ).collect()
    assert_rows((folder / "preview").read().drop("text"), expected)
    assert_rows(
        (folder / "counts").read().filter("n > 0"),
        exploded_df.groupBy(group_keys).count().collect(),
    )
    assert sorted_row_counts[0] < exploded_df.count() / 10
