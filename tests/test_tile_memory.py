"""Tests that tasks avoid unnecessary in-memory copies of a tile's vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa

from evenkeel.kernels import screening
from evenkeel.kernels.arrays import as_lists
from evenkeel.kernels.tile import Tile


def test_extending_pairs_to_triples_does_not_copy_tile():
    num_vectors = 5_000
    vectors = np.random.default_rng(0).integers(0, 1_000, (num_vectors, 168), np.int32)
    vectors[-1], vectors[7] = -vectors[-2], 3
    null_padding = [None] * (num_vectors - 2)
    columns = {
        "id": [f"v{n:04}" for n in range(num_vectors)],
        "vec": as_lists(vectors),
        "block": [1] * len(null_padding) + [0, 0],
        "blocks": [[0, 1]] * num_vectors,
        "pack": [*null_padding, "p", "p"],
        "place": [*null_padding, 1, 0],
        "partners": [*null_padding, [], [1]],
    }
    record_batch = pa.record_batch(columns)
    tile = Tile.of([record_batch[:100], record_batch[100:]])
    baseline_bytes = pa.total_allocated_bytes()
    matches = []
    for triples in screening.closed_triples(tile, 410):
        assert pa.total_allocated_bytes() - baseline_bytes < vectors.nbytes / 4
        matches += zip(*(ids.to_pylist() for ids in triples.labels().values()))
    assert matches == [("v0007", "v4998", "v4999")]


def test_lift_peak_memory_stays_close_to_output_size():
    vectors = np.random.default_rng(0).integers(0, 1_000, (20_000, 168), np.int32)
    tracemalloc.start()
    lifted = screening.lift(vectors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * lifted.nbytes
    assert np.allclose(lifted[:, -2], vectors.var(axis=1), rtol=1e-4)
