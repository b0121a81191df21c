"""Tests for the iterative operators against sequential reference implementations."""

import itertools
import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from evenkeel.operators import assignment
from evenkeel.operators.assignment import assign_triples
from evenkeel.operators.cohorts import pool_cohorts
from evenkeel.operators.components import connected_components
from evenkeel.operators.graphs import disjoint_triples, match_components
from evenkeel.operators.growth import grow_groups
from evenkeel.operators.search import TRIPLE_SCHEMA
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import make_edge_case_store, make_offsetting_vectors, table

MATCH_SCHEMA = f"{TRIPLE_SCHEMA}, var double"


def make_overlapping_matches() -> list[tuple]:
    """Build random matches with ties and duplicates, plus a chain and a star around one id."""
    rng = random.Random(1)
    ids = [f"r{n}" for n in range(60)]
    random_matches = [
        (*sorted(rng.sample(ids, 3)), float(rng.randrange(4))) for _ in range(25)
    ]
    chain = [
        (f"c{n:02}", f"c{n + 1:02}", f"c{n + 2:02}", float(n)) for n in range(0, 12, 2)
    ]
    star = [("hub", f"s{n}", f"t{n}", 1.0) for n in range(10)]
    return random_matches + random_matches[:3] + chain + star


def test_disjoint_triples_match_greedy_selection(spark):
    matches = make_overlapping_matches()
    used_ids = set()
    expected = []
    for match in sorted(matches, key=lambda row: (row[3], row[:3])):
        if used_ids.isdisjoint(match[:3]):
            used_ids.update(match[:3])
            expected.append(match)
    assert_rows(disjoint_triples(table(spark, matches, MATCH_SCHEMA)), expected)


def test_components_include_transitively_connected_ids(spark):
    matches, components = make_overlapping_matches(), []
    for match in matches:
        linked = [
            component for component in components if not component.isdisjoint(match[:3])
        ]
        components = [c for c in components if c not in linked] + [
            set(match[:3]).union(*linked)
        ]
    expected = [
        (
            member,
            min(component),
            len(component),
            sum(match[0] in component for match in matches),
        )
        for component in components
        for member in component
    ]
    assert_rows(match_components(table(spark, matches, MATCH_SCHEMA)), expected)


@pytest.mark.usefixtures("without_coalescing")
def test_long_chain_in_random_order_is_one_component(spark):
    nodes = random.Random(2).sample(range(300), 300)
    edges = table(
        spark, [*zip(nodes, nodes[1:]), (900, 900), (901, 902)], "a int, b int"
    )
    assert_rows(
        connected_components(edges),
        [*((node, 0) for node in range(1, 300)), (902, 901)],
    )


def compute_expected_group_growth(pool: int, members: list, tau: float) -> list[tuple]:
    seeds = [
        (row[3], row[:3])
        for row in brute_force.score_combinations(members)
        if row[3] <= tau
    ]
    if not seeds:
        return []
    vectors, (score, seed) = dict(members), min(seeds)
    load = brute_force.summed(*map(vectors.pop, seed))
    rows = [(pool, vec_id, 0, score) for vec_id in seed]
    for step in itertools.count(1):
        eligible = {
            vec_id: vec for vec_id, vec in vectors.items() if len(vec) == len(load)
        }
        candidates = [
            (brute_force.variance(load, vec), vec_id)
            for vec_id, vec in eligible.items()
        ]
        if not candidates or min(candidates)[0] > tau:
            return rows
        score, vec_id = min(candidates)
        load = brute_force.summed(load, vectors.pop(vec_id))
        rows.append((pool, vec_id, step, float(score)))


@pytest.mark.parametrize(("block_size", "shortlist"), [(256, 512), (6, 5)])
def test_grow_groups_adds_best_vector_at_each_step(spark, block_size, shortlist):
    low_variance = make_offsetting_vectors(10, 6, seed=3, swing=3) + [[4] * 6] * 7
    store = make_edge_case_store() + [
        (f"g{n:02}", 20, vec) for n, vec in enumerate(low_variance)
    ]
    pools = brute_force.group_members_by_pool(store).items()
    expected = [
        row
        for pool, members in pools
        for row in compute_expected_group_growth(pool, members, 410)
    ]
    cohorts = pool_cohorts(table(spark, store, "pool_vectors"), block_size)
    assert_rows(grow_groups(cohorts, 410, shortlist), expected)


@pytest.mark.parametrize("block_size", [256, 3])
def test_no_pairwise_swap_improves_assignment(spark, block_size):
    store = make_edge_case_store()
    vectors = brute_force.get_valid_vectors(store)
    rows = assign_triples(
        pool_cohorts(table(spark, store, "pool_vectors"), block_size)
    ).collect()
    assert sorted(row.id for row in rows) == sorted(vectors)

    def cost(ids: set[str]):
        return brute_force.variance(*map(vectors.get, ids)) if len(ids) == 3 else 0

    cohorts = defaultdict(lambda: defaultdict(set))
    for row in rows:
        cohorts[row.pool_id, len(vectors[row.id])][row.group_id].add(row.id)
    for row in rows:
        group = cohorts[row.pool_id, len(vectors[row.id])][row.group_id]
        if row.group_id is None:
            assert len(group) < 3 and row["var"] is None
        else:
            assert (len(group), row.group_id, row["var"]) == (
                3,
                min(group),
                float(cost(group)),
            )
    for groups in cohorts.values():
        for left, right in itertools.combinations(groups.values(), 2):
            for swap in map(set, itertools.product(left, right)):
                assert cost(left ^ swap) + cost(right ^ swap) >= cost(left) + cost(
                    right
                )


@pytest.mark.parametrize("shapes", [602, 5])
def test_large_pool_assignment_converges_in_under_twenty_rounds(spark, shapes):
    rng = np.random.default_rng(3)
    loads = rng.integers(-99, 99, (shapes, 48))[np.arange(602) % shapes]
    store = table(
        spark,
        [(str(n), 1, vec) for n, vec in enumerate(loads.tolist())],
        "pool_vectors",
    )
    with mock.patch.object(
        assignment, "grid_tiles", wraps=assignment.grid_tiles
    ) as grid_tiles_spy:
        rows = assign_triples(pool_cohorts(store, block_size=15)).collect()
    assert 1 < grid_tiles_spy.call_count < 20

    groups = defaultdict(list)
    for row in rows:
        groups[row.group_id].append(int(row.id))
    unassigned = groups.pop(None)
    triples = np.array(list(groups.values()))
    assert (
        sorted([*unassigned, *triples.ravel()]) == list(range(602))
        and len(unassigned) == 2
    )
    cost_delta = np.zeros((602, 602))
    for triple in triples:
        total = loads[triple].sum(axis=0)
        cost_delta[triple] = (total - loads[triple, None] + loads).var(
            axis=2
        ) - total.var()
        cost_delta[np.ix_(triple, triple)] = 0
    assert (cost_delta + cost_delta.T).min() > -1e-6
