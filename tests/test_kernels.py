"""Test the executor-side numeric kernels against pure-Python references on generated input."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.kernels import exact, measures, screening
from evenkeel.kernels.arrays import as_lists, per_length
from evenkeel.kernels.count_min import STANDARD_SKETCHES, CountMin
from evenkeel.kernels.tile import CHUNK_SIZE, Tile
from tests import brute_force
from tests.samples import INT_MAX, INT_MIN, TINY_VECTORS

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)

elements = st.sampled_from(
    [st.integers(-3, 3), st.integers(0, 900), st.integers(INT_MIN, INT_MAX)]
)


@st.composite
def matrices(draw) -> list[list[int]]:
    length = draw(st.integers(1, 9))
    row_strategy = elements.flatmap(
        lambda values: st.lists(values, min_size=length, max_size=length)
    )
    return draw(st.lists(row_strategy, min_size=4, max_size=7))


def make_tile(vectors: list[list[int]], arity: int) -> Tile:
    rows = [
        {"id": f"{index:04}", "vec": vec, "block": 0, "blocks": [0] * arity}
        for index, vec in enumerate(vectors)
    ]
    return Tile(pa.RecordBatch.from_pylist(rows))


def collect_sorted_ids(chunks) -> list[tuple]:
    labels = (chunk.labels().values() for chunk in chunks)
    return sorted(
        ids for columns in labels for ids in zip(*(c.to_pylist() for c in columns))
    )


@hypothesis_settings
@given(matrices())
def test_inner_products_are_exact(vectors):
    matrix = np.array(vectors, dtype=np.int32)
    bigint_matrix = np.array(vectors, dtype=object)
    assert (
        exact.inner_products(matrix, matrix[:2]).tolist()
        == (bigint_matrix @ bigint_matrix[:2].T).tolist()
    )


@hypothesis_settings
@given(matrices(), st.integers(2, 4))
def test_scores_are_correctly_rounded_doubles(vectors, arity):
    (combinations,) = make_tile(vectors, arity).combinations()
    expected = [
        float(brute_force.variance(*c)) for c in itertools.combinations(vectors, arity)
    ]
    assert combinations.score().tolist() == expected


@hypothesis_settings
@given(matrices())
def test_triple_estimates_match_summed_vector_estimates(vectors):
    sketch = CountMin(eps=0.6, delta=0.01)
    (triples,) = make_tile(vectors, 3).combinations()
    sums = (
        brute_force.summed(*triple) for triple in itertools.combinations(vectors, 3)
    )
    assert triples.score(sketch.estimate).tolist() == [
        brute_force.estimate(s, sketch) for s in sums
    ]


@hypothesis_settings
@given(matrices())
def test_pair_and_window_variances(vectors):
    matrix = np.array(vectors)
    pair_variances = [
        [float(brute_force.variance(a, b)) for b in vectors[:2]] for a in vectors
    ]
    assert measures.pair_variances(matrix, matrix[:2]).tolist() == pair_variances
    starts = range(0, len(vectors[0]), 4)
    window_variances = [
        [float(brute_force.variance(v[s : s + 4])) for s in starts] for v in vectors
    ]
    assert measures.window_variances(matrix, 4).tolist() == window_variances


@hypothesis_settings
@given(matrices(), st.data())
def test_pair_screening_threshold_is_inclusive(vectors, data):
    pairs = list(
        brute_force.score_combinations(
            ((f"{n:04}", v) for n, v in enumerate(vectors)), 2
        )
    )
    tau = data.draw(st.sampled_from(pairs))[-1]
    matches = screening.flat_pairs(make_tile(vectors, 2), tau)
    assert collect_sorted_ids(matches) == [
        pair[:2] for pair in pairs if pair[-1] <= tau
    ]


@hypothesis_settings
@given(matrices(), st.sampled_from([0, 5, 100_000]))
def test_pruning_finds_each_low_variance_quadruple_once(vectors, tau):
    quadruples = brute_force.score_combinations(
        ((f"{n:04}", v) for n, v in enumerate(vectors)), 4
    )
    matches = screening.flat_quadruples(make_tile(vectors, 4), tau)
    assert collect_sorted_ids(matches) == [
        row[:4] for row in quadruples if row[-1] <= tau
    ]


def test_large_tile_yields_combinations_in_bounded_chunks():
    chunks = list(make_tile([[0]] * 120, 3).combinations())
    triples = np.concatenate([np.column_stack(chunk.members) for chunk in chunks])
    assert max(map(len, chunks)) <= CHUNK_SIZE
    assert triples.tolist() == [
        list(triple) for triple in itertools.combinations(range(120), 3)
    ]


def test_per_length_preserves_row_order():
    vectors = [[1, 2], [3] * 100_000, [4], [5] * 100_000, [6, 7], [8] * 100_000]
    assert per_length(pa.array(vectors), as_lists).to_pylist() == vectors


def test_hashes_wrap_around_from_position_604():
    positions = [0, 1, 603, 604, 719, 9999]
    assert [
        row.buckets(10_000, 272)[positions].tolist() for row in CountMin(0.01).rows
    ] == [
        [190, 120, 140, 242, 132, 33],
        [132, 242, 94, 28, 162, 15],
        [45, 183, 27, 40, 218, 61],
    ]


def test_sketch_counters_match_known_values():
    counters = CountMin(eps=1).counters(
        np.array([TINY_VECTORS["a"], TINY_VECTORS["e"]])
    )
    assert counters[0].tolist() == [[9, 12, 15], [12, 9, 15], [15, 12, 9]]
    assert counters[1].tolist() == [[0, 60, 0], [60, 0, 0], [0, 60, 0]]


def test_standard_sketch_dimensions():
    dimensions = [(sketch.depth, sketch.width) for sketch in STANDARD_SKETCHES]
    assert dimensions == [(3, 272), (3, 1360), (3, 2719), (3, 27183)]


@pytest.mark.parametrize(
    ("eps", "delta"),
    [(0, 0.1), (-1, 0.1), (float("nan"), 0.1), (0.1, 1), (0.1, 0), (0.1, 0.001)],
)
def test_invalid_sketch_parameters_are_rejected(eps, delta):
    with pytest.raises(ValueError):
        CountMin(eps, delta)
