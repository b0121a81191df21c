"""Test sketches and summaries against reference implementations and their error guarantees."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from evenkeel.functions.sketches import estimate
from evenkeel.kernels.count_min import CountMin
from evenkeel.operators import sketch_search, sketches
from evenkeel.operators.cohorts import Cohorts, SketchCohorts, pool_cohorts
from evenkeel.operators.search import TRIPLE_SCHEMA
from evenkeel.operators.sketch_search import SketchSearch
from evenkeel.plans import pools_sql
from evenkeel.plans import sketches as plans
from evenkeel.sources.folders import materialize
from evenkeel.thresholds import CALM_THRESHOLDS
from tests import brute_force
from tests.compare import assert_rows, run_sql
from tests.samples import (
    EDGE_CASE_IDS,
    INT_MAX,
    make_offsetting_vectors,
    read_rows,
    table,
)

# At this width, each of the three sketch rows supplies the minimum for some estimates.
NARROW_SKETCH = CountMin(eps=0.025)

parametrize_data_dirs = pytest.mark.parametrize("fixture", ["data_dir", "awkward_dir"])


def make_sparse_store() -> list[tuple]:
    rng = random.Random(1)
    vectors = [[rng.choice([0] * 9 + [60]) for _ in range(720)] for _ in range(7)]
    return [(f"v{index}", 1, vec) for index, vec in enumerate(vectors)]


def test_search_uses_minimum_row_estimate_after_merging(spark):
    store = make_sparse_store()
    estimates = [
        (
            1,
            NARROW_SKETCH.eps,
            *ids,
            brute_force.estimate(brute_force.summed(*vectors), NARROW_SKETCH),
        )
        for ids, _, vectors in (
            zip(*triple) for triple in itertools.combinations(store, 3)
        )
    ]
    median = int(np.median([row[-1] for row in estimates]))
    cohorts = pool_cohorts(table(spark, store, "pool_vectors"), block_size=3)
    below_df = sketch_search.approx_search_below(cohorts, median, NARROW_SKETCH)
    above_df = sketch_search.approx_search_above(cohorts, median, NARROW_SKETCH)
    assert_rows(below_df, [row for row in estimates if row[-1] < median])
    assert_rows(above_df, [row for row in estimates if row[-1] > median])


def test_pruning_by_sketch_row_preserves_matches_in_large_cohort(spark):
    shape = CountMin(eps=0.25)
    vectors = [
        *make_offsetting_vectors(20, 14, seed=1),
        [0] * 14,
        [0] * 14,
        [INT_MAX] * 14,
    ]
    members = sorted(zip(EDGE_CASE_IDS * 2, vectors))
    members += members[-1:]
    estimates = [
        (shape.eps, *ids, brute_force.estimate(brute_force.summed(*vecs), shape))
        for ids, vecs in (zip(*triple) for triple in itertools.combinations(members, 3))
        if len(set(ids)) == 3
    ]
    rows = [(line_number, *member) for line_number, member in enumerate(members)]
    cohorts = Cohorts(
        table(spark, rows, "line bigint, id string, vec array<int>"), block_size=4
    )
    below_df = sketch_search.approx_search_below(cohorts, 900, shape)
    assert_rows(below_df, [row for row in estimates if row[-1] < 900])


@pytest.mark.parametrize(
    ("trimmed", "block_size"), [(False, 256), (False, 3), (True, 3)]
)
def test_stored_sketches_give_same_results_as_source_vectors(
    spark, trimmed, block_size
):
    shapes = [CountMin(eps=0.25), CountMin(eps=0.1)]
    store = [
        (f"v{n}", n // 14, vec)
        for n, vec in enumerate(make_offsetting_vectors(19, 14, seed=1))
    ]
    vector_cohorts = pool_cohorts(table(spark, store, "pool_vectors"))
    sketches_df = sketches.sketch_build(
        vector_cohorts.vectors, *shapes, NARROW_SKETCH, trimmed=trimmed
    )
    sketch_cohorts = SketchCohorts(materialize(sketches_df), ["pool_id"], block_size)
    assert "vec" not in sketches_df.columns
    for report in (
        lambda cohorts: sketch_search.approx_search_below(cohorts, 900, *shapes),
        lambda cohorts: sketch_search.approx_search_above(cohorts, 6_000, *shapes),
        lambda cohorts: sketch_search.approx_search_grid(
            cohorts, [SketchSearch(shapes, CALM_THRESHOLDS)]
        ),
        lambda cohorts: sketches.sketch_sparsity(cohorts, shapes),
        lambda cohorts: sketches.sketch_variance(cohorts.vectors, shapes),
        lambda cohorts: sketches.sketch_second_moment(cohorts.vectors, shapes[0]),
    ):
        expected = report(vector_cohorts).collect()
        assert expected
        assert_rows(report(sketch_cohorts), expected)


def test_merged_sketches_equal_the_sketch_of_the_sum(spark):
    store = [*make_sparse_store()[:2], ("steady", 2, [INT_MAX] * 720)]
    requests_df = table(
        spark, [(1, "v1", "steady", "v0")], f"request_id bigint, {TRIPLE_SCHEMA}"
    )
    sketches_df = sketches.sketch_build(
        table(spark, store, "pool_vectors"), NARROW_SKETCH
    )
    merged_df = sketches.sketch_merge(requests_df, sketches_df).select(
        "sketch", estimate("sketch")
    )
    load = brute_force.summed(*(vec for _, _, vec in store))
    assert_rows(
        merged_df,
        [
            (
                brute_force.sketch(load, NARROW_SKETCH),
                brute_force.estimate(load, NARROW_SKETCH),
            )
        ],
    )
    assert_rows(
        sketches_df.select("width", "depth", "vec_length").distinct(), [(109, 3, 720)]
    )


def test_squared_counters_do_not_overflow(spark):
    vectors_df = table(
        spark, [("spike", [50_000, 0]), ("idle", [0, 0])], "id string, vec array<int>"
    )
    estimates_df = sketches.sketch_variance(vectors_df, [CountMin(0.01)]).select(
        "id", "est"
    )
    assert_rows(estimates_df, [("spike", 625_000_000.0), ("idle", 0.0)])


@parametrize_data_dirs
def test_guaranteed_search_has_full_recall_and_bounded_error(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    vectors = brute_force.get_valid_vectors(read_rows(data_dir, "pool_vectors"))
    totals = {vec_id: sum(vec) for vec_id, vec in vectors.items() if min(vec) >= 0}
    expected_bounds = {
        tuple(ids): (
            var,
            var + 0.01 * sum(map(totals.get, ids)) ** 2 / len(vectors[ids[0]]),
        )
        for _, *ids, var in run_sql(pools_sql.ORDERED_TRIPLE_SCORES, data_dir)[1]
        if all(vec_id in totals for vec_id in ids)
    }
    matches = {
        row[1:4]: row.est
        for row in plans.guaranteed_sketch_search(spark, data_dir).collect()
    }
    assert matches.keys() >= {
        ids for ids, (var, _) in expected_bounds.items() if var > 200_000
    }
    assert all(
        est > 200_000 and est >= expected_bounds[ids][0] for ids, est in matches.items()
    )
    assert (
        np.mean([est <= expected_bounds[ids][1] for ids, est in matches.items()]) >= 0.9
    )
    assert (
        np.mean(
            [
                ids in matches
                for ids, (_, bound) in expected_bounds.items()
                if bound <= 200_000
            ]
        )
        <= 0.1
    )


@parametrize_data_dirs
def test_summary_estimates_are_within_relative_tolerance(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    vectors = brute_force.get_valid_vectors(read_rows(data_dir, "pool_vectors"))
    valid_requests = {
        request_id: frozenset(ids)
        for request_id, *ids, _, _ in read_rows(data_dir, "triple_requests")
        if len(vectors.keys() & ids) == 3 and len({len(vectors[i]) for i in ids}) == 1
    }
    rows = plans.compact_summary_variance(spark, data_dir).collect()
    assert sorted(row.request_id for row in rows) == sorted(valid_requests)
    expected = [
        float(brute_force.variance(*map(vectors.get, valid_requests[row.request_id])))
        for row in rows
    ]
    assert (
        np.isclose([row.est for row in rows], expected, rtol=0.25, atol=0.001).mean()
        >= 0.97
    )
    assert len({(valid_requests[row.request_id], row.est) for row in rows}) == len(
        set(valid_requests.values())
    )


@parametrize_data_dirs
def test_peak_positions_include_every_true_peak(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    loads, totals = Counter(), Counter()
    for _, vec_id, pos, amount, _, _ in set(read_rows(data_dir, "vector_updates")):
        if None not in (vec_id, pos, amount) and pos >= 0 and amount > 0:
            loads[vec_id, pos] += amount
            totals[vec_id] += amount
    rows = plans.sketch_peak_positions(spark, data_dir).collect()
    peaks = {key for key, load in loads.items() if 20 * load >= totals[key[0]]}
    assert peaks <= {row[:2] for row in rows} <= loads.keys()
    assert all(totals[row.vec_id] == row.total <= 20 * row.est for row in rows)
    normalized_errors = np.array(
        [(row.est - loads[row[:2]]) / row.total for row in rows]
    )
    assert normalized_errors.min() >= 0 and np.mean(normalized_errors <= 0.01) >= 0.9
