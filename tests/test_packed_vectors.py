"""Tests that vectors stay compact in the high-recall search, which replicates each many times."""

from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from evenkeel.operators import high_recall
from evenkeel.operators.cohorts import Cohorts
from tests import brute_force
from tests.samples import make_offsetting_vectors, table


def test_replicated_vectors_use_under_two_bytes_per_element(spark, monkeypatch):
    original_grid_tiles = high_recall.grid_tiles
    byte_sizes = []

    def grid_tiles_spy(*args, **kwargs):
        tiles = original_grid_tiles(*args, **kwargs)
        byte_sizes.append(tiles.rows.agg(F.max(octet_length("vec"))).first()[0])
        return tiles

    monkeypatch.setattr(high_recall, "grid_tiles", grid_tiles_spy)
    rows = [
        (n, f"v{n}", vec)
        for n, vec in enumerate(make_offsetting_vectors(30, 64, seed=1))
    ]
    vectors_df = table(spark, rows, "line bigint, id string, vec array<int>")
    matches_df = high_recall.high_recall_flat_triples(Cohorts(vectors_df), 410)
    actual = {row[3:6] for row in matches_df.collect()}
    expected = {
        row[:3]
        for row in brute_force.score_combinations([row[1:] for row in rows])
        if row[-1] <= 410
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 0
    assert len(byte_sizes) == 2 and max(byte_sizes) < 2 * 64
