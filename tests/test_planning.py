"""Tests for match history against a change replay, and for delay plans against brute force."""

import itertools
import os
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest

from evenkeel.operators.delays import plan_delays
from evenkeel.operators.history import match_periods, matches_at
from evenkeel.plans import pools
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import (
    INT_MAX,
    make_timestamp,
    make_offsetting_vectors,
    read_rows,
    table,
)


def find_flat_triples(members: list[brute_force.Member]) -> Iterator[tuple]:
    """Yield a pool's matches. Floating point is used only to prefilter; final scores are exact."""
    for length in {len(vec) for _, vec in members}:
        ids, loads = zip(
            *sorted(member for member in members if len(member[1]) == length)
        )
        centered = np.array(loads) - np.mean(loads, axis=1, keepdims=True)
        triples, scores = brute_force.score_all_triples(centered)
        for triple in triples[scores <= 411 + 1e-12 * centered.var(axis=1).max()]:
            if (var := brute_force.variance(*(loads[n] for n in triple))) <= 410:
                yield *(ids[n] for n in triple), float(var)


def compute_expected_periods(store: list[tuple], changes: list[tuple]) -> list[tuple]:
    """Replay changes in timestamp order, recomputing the matches of each affected pool."""
    vectors = {row[0]: row for row in store}
    open_periods = {}
    periods = []

    def update_periods(affected_pools: set[int], timestamp) -> None:
        by_pool = brute_force.group_members_by_pool(
            row for row in vectors.values() if row[1] in affected_pools
        )
        matches = {
            (pool, *ids): var
            for pool, members in by_pool.items()
            for *ids, var in find_flat_triples(members)
        }
        for key in [
            key
            for key in open_periods
            if key[0] in affected_pools and key not in matches
        ]:
            open_periods.pop(key)[2] = timestamp
        for key, var in matches.items():
            if key not in open_periods:
                periods.append(open_periods.setdefault(key, [key, timestamp, None, []]))
            open_periods[key][3].append(var)

    update_periods({row[1] for row in store}, None)
    sorted_changes = sorted(changes, key=lambda change: (change[5], change[0]))
    for timestamp, batch in itertools.groupby(sorted_changes, lambda change: change[5]):
        affected_pools = set()
        for _, vec_id, pool, is_delete, vec, _ in batch:
            affected_pools |= {pool, vectors.pop(vec_id, (vec_id, pool))[1]}
            if not is_delete:
                vectors[vec_id] = vec_id, pool, vec
        update_periods(affected_pools, timestamp)
    period_counts, rows = Counter(), []
    for key, start, end, variances in periods:
        period_counts[key[1:]] += 1
        rows.append(
            (*key, period_counts[key[1:]], start, end, min(variances), max(variances))
        )
    return rows


@pytest.mark.parametrize("generated", [False, True])
def test_history_matches_sequential_replay(spark, awkward_dir, generated):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001" if generated else awkward_dir
    tables = (read_rows(data_dir, name) for name in ("pool_vectors", "vector_changes"))
    assert_rows(pools.match_history(spark, data_dir), compute_expected_periods(*tables))


@pytest.mark.parametrize("block_size", [256, 6])
def test_history_handles_pool_moves_timestamp_ties_and_hot_key(
    spark, folder, block_size
):
    rng = random.Random(0)
    loads = [*make_offsetting_vectors(8, 6, seed=1, swing=25), None, [1, 2]]
    store = [(vec_id, 1, vec) for vec_id, vec in zip("abcde", loads)]
    changes = [
        (
            n,
            vec_id,
            rng.choice([1, 1, 1, 2]),
            n % 9 == 0,
            rng.choice(loads),
            make_timestamp(n * 7 % 150),
        )
        for n, vec_id in enumerate(rng.choices("aaaabcdefg", k=300))
    ]
    expected = compute_expected_periods(store, changes)
    assert max(row[4] for row in expected) > 3 and any(
        row[7] < row[8] for row in expected
    )
    store_df = table(spark, store, "pool_vectors")
    changes_df = table(spark, changes + changes[:20], "vector_changes")
    periods_df = folder.write(match_periods(store_df, changes_df, 410, block_size))
    assert_rows(periods_df, expected)

    for as_of in map(make_timestamp, (-1, 0, 77, 77.5, 999)):
        vectors = {row[0]: row for row in store}
        for _, vec_id, pool, is_delete, vec, timestamp in sorted(
            changes, key=lambda c: (c[5], c[0])
        ):
            if timestamp <= as_of:
                vectors[vec_id] = vec_id, pool, None if is_delete else vec
        matches = [
            row[:4] for row in brute_force.find_pool_matches(vectors.values(), 410)
        ]
        assert_rows(
            matches_at(periods_df, as_of).select(periods_df.columns[:4]), matches
        )


def brute_force_plan(
    loads: list[list[int]], tau: int | None, max_delay: int = 23
) -> tuple:
    """Find the best delays by exhaustive search, using arbitrary-precision Python integers."""
    length = len(loads[0])
    delays = range(max_delay + 1)
    x, y, z = (
        np.array([np.roll(load, d) for d in delays]).astype(object) for load in loads
    )
    products = (x @ y.T)[:, :, None] + (x @ z.T)[:, None] + y @ z.T
    best = min(
        np.ndindex(products.shape), key=lambda plan: (products[plan], sum(plan), plan)
    )
    delayed = [
        [load[(i - d) % length] for i in range(length)] for load, d in zip(loads, best)
    ]
    var_before = brute_force.variance(*loads)
    var_after = brute_force.variance(*delayed)
    tau = 410 if tau is None else tau
    status = (
        "accepted"
        if var_before <= tau
        else "delayed" if var_after <= tau else "refused"
    )
    return *best, float(var_before), float(var_after), status


def test_plan_delays_staggers_three_coinciding_peaks(spark):
    base = ([900] * 8 + [0] * 16) * 2
    loads = {
        "a": base,
        "b": [INT_MAX - 900 + e for e in base],
        "c": [e - 5 for e in base],
    }
    store = table(
        spark, [(vec_id, 1, vec) for vec_id, vec in loads.items()], "pool_vectors"
    )
    requests_df = table(
        spark, [(1, "c", "a", "b", None, make_timestamp(0))], "triple_requests"
    )
    assert plan_delays(requests_df, store).collect() == [
        (1, 0, 8, 16, 1_620_000, 0, "delayed")
    ]
    assert plan_delays(requests_df, store, 0).collect() == [
        (1, 0, 0, 0, 1_620_000, 1_620_000, "refused")
    ]
