"""Test exact searches against brute force, using single-tile and multi-tile cohorts."""

from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest

from evenkeel.operators import high_recall, reports, search, sql_search
from evenkeel.operators.cohorts import Cohorts
from evenkeel.plans import main_file
from evenkeel.thresholds import (
    FLAT_THRESHOLDS,
    Threshold,
    above,
    at_most,
    below,
    get_loosest_threshold,
)
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import (
    EDGE_CASE_IDS,
    INT_MAX,
    TINY_VECTORS,
    make_offsetting_vectors,
    table,
)

# Covers duplicate IDs (with equal and different vectors), mixed lengths and sums that overflow 32 bits.
MEMBERS = [
    *zip(EDGE_CASE_IDS * 2, make_offsetting_vectors(22, 10, seed=1)),
    *zip(EDGE_CASE_IDS, make_offsetting_vectors(8, 5, seed=2, swing=10**9)),
    *[("twin", [INT_MAX] * 10)] * 2,
    *TINY_VECTORS.items(),
    ("alone", [1]),
]

parametrize_block_sizes = pytest.mark.parametrize("block_size", [4, 256])


def make_vector_table(spark, members):
    rows = [(line_number, *member) for line_number, member in enumerate(members)]
    return table(spark, rows, "line bigint, id string, vec array<int>")


def make_cohorts(spark, members, block_size=256):
    return Cohorts(make_vector_table(spark, members), block_size=block_size)


def flat(size, tau):
    return [
        row for row in brute_force.score_combinations(MEMBERS, size) if row[-1] <= tau
    ]


def test_known_variances_and_threshold_boundary(spark):
    scored_df = search.ordered_triples(make_cohorts(spark, TINY_VECTORS.items()))
    variances = [row["var"] for row in scored_df.orderBy(search.TRIPLE_IDS).collect()]
    assert variances == [0, 400, 118.75, 425.25, 109, 329, 385.25, 139, 319, 318.75]
    filters = reports.filter_at_most, reports.filter_below, reports.filter_above
    assert [filter_fn(scored_df, 400).count() for filter_fn in filters] == [9, 8, 1]
    counts_df = reports.match_counts(scored_df, scored_df.select(), FLAT_THRESHOLDS)
    assert_rows(counts_df, [(20, 1), (50, 1), (310, 4), (360, 7), (410, 9)])


@parametrize_block_sizes
def test_every_triple_is_scored_once(spark, block_size):
    triples_df = search.ordered_triples(make_cohorts(spark, MEMBERS, block_size))
    assert_rows(triples_df, brute_force.score_combinations(MEMBERS))


@parametrize_block_sizes
@pytest.mark.parametrize(
    "threshold", [at_most(0), at_most(400), below(400), above(400)], ids=str
)
def test_triple_search(spark, block_size, threshold):
    expected = [
        row
        for row in brute_force.score_combinations(MEMBERS)
        if threshold.passes(row[-1])
    ]
    assert expected
    assert_rows(
        search.triple_search(make_cohorts(spark, MEMBERS, block_size), threshold),
        expected,
    )


@parametrize_block_sizes
def test_threshold_sweep_with_upper_bounds(spark, block_size):
    variances = [row[-1] for row in brute_force.score_combinations(MEMBERS)]
    thresholds = [at_most(20), at_most(400), below(400)]
    expected = [
        (t.mode, t.tau, len(variances), sum(map(t.passes, variances)))
        for t in thresholds
    ]
    assert_rows(
        reports.threshold_sweep(make_cohorts(spark, MEMBERS, block_size), thresholds),
        expected,
    )


@parametrize_block_sizes
def test_sql_search_registers_matches_as_view(spark, block_size):
    make_vector_table(spark, MEMBERS).createOrReplaceTempView("loads")
    sql_search.triple_search_sql(spark, "loads", "flat_loads", 400, block_size)
    assert_rows(spark.sql("SELECT * FROM flat_loads"), flat(3, 400))


@parametrize_block_sizes
def test_pairs_and_quadruples(spark, block_size):
    cohorts = make_cohorts(spark, MEMBERS, 2 * block_size)
    assert_rows(search.flat_pairs(cohorts, 400), flat(2, 400))
    assert_rows(search.flat_quadruples(cohorts, 400), flat(4, 400))


@pytest.mark.parametrize(("block_size", "k"), [(256, 40), (8, 3), (8, 40), (8, 5000)])
def test_flattest_triples(spark, block_size, k):
    members = MEMBERS + [(f"idle{n % 7}", [n] * 10) for n in range(12)]
    ranked = sorted(
        brute_force.score_combinations(members), key=lambda row: (row[-1], row[:3])
    )[:k]
    top_k_df = search.flattest_triples(make_cohorts(spark, members, block_size), k)
    assert_rows(top_k_df, [(rank, *row) for rank, row in enumerate(ranked, start=1)])


def generate_planted_triples(num_triples: int) -> tuple[list, list]:
    """Return random members that only cancel out within planted triples, and those triples scored."""
    rng = np.random.default_rng(0)
    x, y = rng.integers(-200, 200, (2, num_triples, 48))
    y -= x // 2
    vectors = np.stack([x, y, rng.integers(0, 30, x.shape) - x - y], axis=1).tolist()
    triples = [
        [(f"{n:04}{m}", v) for m, v in zip("xyz", vecs)]
        for n, vecs in enumerate(vectors)
    ]
    members = [member for triple in triples for member in triple]
    return members, [
        row for triple in triples for row in brute_force.score_combinations(triple)
    ]


def test_finds_planted_triples_among_billions_of_candidates(spark):
    members, planted = generate_planted_triples(1500)
    assert_rows(search.flat_triples(make_cohorts(spark, members), 410), planted)


def test_high_recall_search_meets_recall_target_without_false_positives(spark):
    members, planted = generate_planted_triples(1500)
    members, expected = members + MEMBERS, Counter(planted + flat(3, 410))
    cohorts = make_cohorts(spark, members)
    rows = high_recall.high_recall_flat_triples(cohorts, 410).collect()
    assert len(set(rows)) == len(rows) >= 0.98 * expected.total()
    assert Counter(row[3:] for row in rows) <= expected
    assert all(tuple(members[line][0] for line in row[:3]) == row[3:6] for row in rows)


@pytest.mark.parametrize("fixture", ["data_dir", "awkward_dir"])
def test_high_recall_plan_meets_recall_target_on_main_file(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    expected = Counter(
        map(tuple, main_file.flat_triple_search(spark, data_dir).collect())
    )
    rows = main_file.high_recall_triple_search(spark, data_dir).collect()
    assert (
        Counter(row[3:] for row in rows) <= expected
        and len(rows) >= int(0.95 * expected.total()) > 0
    )


def test_supports_fractional_thresholds(spark):
    cohorts = make_cohorts(spark, TINY_VECTORS.items())
    sweep_df = reports.threshold_sweep(
        cohorts, [at_most(118.75), below(118.75), above(400)]
    )
    assert_rows(sweep_df.select("tau", "n"), [(118.75, 3), (118.75, 2), (400.0, 1)])
    assert reports.preview_search(cohorts, [118.75]).select("tau", "n").first() == (
        118.75,
        3,
    )


def test_pair_collision_rate_decreases_with_cohort_size():
    """At opposition ``r`` the work per vector grows no faster than ``n ** (1 / (1 + r))``."""

    def collision_rate(num_vectors: int) -> float:
        num_directions, cutoff = high_recall.Directions.cheapest(
            num_vectors, opposition=0.42, miss=0.01
        )
        return 2 * num_directions * NormalDist().cdf(-cutoff) ** 2

    exponent = 1 + np.log10(collision_rate(10**10) / collision_rate(10**6)) / 4
    assert collision_rate(10**6) < 0.5 and exponent <= 1 / 1.42


@pytest.mark.parametrize("count", [0, 2])
def test_too_few_vectors_give_zero_counts(spark, count):
    sweep_df = reports.threshold_sweep(
        make_cohorts(spark, list(TINY_VECTORS.items())[:count]), FLAT_THRESHOLDS
    )
    assert_rows(
        sweep_df, [("at_most", threshold.tau, 0, 0) for threshold in FLAT_THRESHOLDS]
    )


def test_candidate_triples_have_distinct_ids(spark):
    counts_df = reports.triple_count(
        make_cohorts(spark, [(vec_id, [0]) for vec_id in "aabc"])
    )
    assert_rows(counts_df, [(1, 4, 3, 5, 2)])


def test_triples_with_colliding_keys_get_distinct_sequence_numbers(spark):
    rows = [("ab", "c", "d", 1.0), ("a", "bc", "d", 2.0), ("a", "b", "c", 3.0)]
    sorted_df = reports.sorted_matches(
        table(spark, rows, f"{search.TRIPLE_SCHEMA}, var double"), []
    )
    expected = [(1, "abc", 3.0), (2, "abcd", 2.0), (3, "abcd", 1.0)]
    assert_rows(sorted_df.select("seq", "triple_key", "var"), expected)


def test_sum_var_in_sql(spark):
    sql_search.register_sum_var(spark)
    extreme = f"array({INT_MAX}, -{INT_MAX})"
    cases = {
        "sum_var(array(-1, 1), array(-1, 1), array(-1, 1))": 9.0,
        "sum_var(split('-1;1', ';'), array('-1', '+1'), array(-1, 1))": 9.0,
        f"sum_var({extreme}, {extreme}, {extreme})": float((3 * INT_MAX) ** 2),
        "sum_var(array(), array(), array())": 0.0,
        "sum_var(array(1), array(1), array(1, 2))": None,
        "sum_var(array(1), array(NULL), array(1))": None,
        "sum_var(array(1), NULL, array(1))": None,
    }
    assert list(spark.sql(f"SELECT {', '.join(cases)}").first()) == list(cases.values())


def test_cohorts_reject_reserved_column_names(spark):
    with pytest.raises(ValueError, match="block"):
        Cohorts(make_vector_table(spark, MEMBERS).withColumnRenamed("line", "block"))


def test_threshold_validation():
    assert get_loosest_threshold([above(5), above(2)]) == above(2)
    with pytest.raises(ValueError):
        Threshold("near", 1)
    with pytest.raises(ValueError):
        get_loosest_threshold([above(1), below(1)])
