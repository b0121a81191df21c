"""Test that sketches are built in bounded memory, regardless of a task's input batch size."""

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.functions import sketches as functions
from evenkeel.kernels import bit_packing
from evenkeel.kernels.count_min import STANDARD_SKETCHES, CountMin
from evenkeel.operators.cohorts import SketchCohorts
from evenkeel.operators.sketch_search import SketchSearch, graded_matches
from evenkeel.operators.sketches import sketch_build
from evenkeel.thresholds import above, below
from tests.compare import assert_rows
from tests.samples import make_offsetting_vectors, table


def test_sketch_build_bounds_memory_per_batch(spark, monkeypatch):
    original_per_length = functions.per_length

    def per_length_with_memory_limit(*args) -> pa.Array:
        batch = original_per_length(*args)
        if batch.nbytes > 2 << 20:
            raise MemoryError(f"{batch.nbytes} bytes of sketches at once")
        return batch

    monkeypatch.setattr(functions, "per_length", per_length_with_memory_limit)
    vectors_df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "array_repeat(int(id), 720) AS vec"
    )
    sketches_df = sketch_build(vectors_df, *STANDARD_SKETCHES, trimmed=True)
    complete_df = sketches_df.filter(
        "aggregate(sketch[2], 0L, (s, x) -> s + x) = 720 * id"
    )
    assert sorted(complete_df.select("id", "width").collect()) == [
        (n, shape.width) for n in range(400) for shape in STANDARD_SKETCHES
    ]


@pytest.mark.parametrize("digits", [0, 1, 8, 9, 33, 64])
def test_bit_packing_round_trips_with_minimal_bit_width(digits):
    min_value = -(2**digits // 2)
    matrices = np.random.default_rng(0).integers(
        min_value, min_value + 2**digits, (900, 3, 67)
    )
    matrices[5] = -7
    packed = bit_packing.pack(matrices)
    assert np.array_equal(bit_packing.unpack(packed[3:]), matrices[3:])
    assert [len(packed[n].as_py()) for n in (4, 5)] == [16 + 26 * digits, 16]


def test_packed_sketches_preserve_matches_in_small_and_large_pools(spark, folder):
    rows = [
        (f"v{n}", n // 21, vec)
        for n, vec in enumerate(make_offsetting_vectors(26, 8, seed=1))
    ]
    vectors_df = table(spark, rows, "id string, pool bigint, vec array<int>")
    shapes = [CountMin(0.01)]
    grid = [SketchSearch(shapes, [below(400)]), SketchSearch(shapes, [above(500)])]
    unpacked_cohorts = SketchCohorts(sketch_build(vectors_df, *shapes), ["pool"])
    expected = graded_matches(unpacked_cohorts, grid).collect()
    assert {(row.pool, row.mode) for row in expected} >= {
        (0, "below"),
        (0, "above"),
        (1, "above"),
    }
    packed_df = folder.write(
        sketch_build(vectors_df, *shapes, trimmed=True, packed=True)
    )
    assert_rows(
        graded_matches(SketchCohorts(packed_df, ["pool"], block_size=5), grid), expected
    )
