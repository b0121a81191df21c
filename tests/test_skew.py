"""Test joins and rankings on inputs that exceed the size limits of their fast paths."""

import math

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from evenkeel.functions.columns import binomial_coefficient
from evenkeel.operators import joins, tiling
from evenkeel.operators.cohorts import pool_cohorts
from evenkeel.operators.joins import Lookup, salted_join
from evenkeel.operators.ordering import predecessors, running_totals, top_k
from evenkeel.operators.search import flat_triples, ordered_triples
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import make_edge_case_store, make_offsetting_vectors, table


@pytest.fixture
def facts(spark):
    """Return a skewed fact table with about a third of its rows on key 0 and some null keys."""
    return spark.range(0, 900, 1, 3).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 7), 6) AS key"
    )


@pytest.fixture
def labels(spark):
    return spark.range(5).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_and_lookup_joins_match_native_join(facts, labels, how):
    expected = facts.join(labels, "key", how).collect()
    assert_rows(salted_join(facts, labels, ["key"], how, rows_per_salt=100), expected)
    assert_rows(Lookup(labels, ["key"]).join(facts, how), expected)


def test_lookup_is_collected_or_broadcast_only_within_size_limits(spark, facts):
    labels_df = spark.range(1, 2000).selectExpr(
        "id AS key", "repeat('x', 100) AS label"
    )
    lookups = [
        Lookup(labels_df, ["key"], max_bytes) for max_bytes in (300_000, 200_000)
    ]
    assert [(item.rows, item.is_broadcast) for item in lookups] == [
        (None, True),
        (None, False),
    ]
    for lookup in lookups:
        assert_rows(lookup.join(facts), facts.join(labels_df, "key").collect())
    assert len(Lookup(labels_df.filter("key < 6"), ["key"]).rows) == 5
    assert not Lookup(labels_df.filter("key < 0"), ["key"])


def test_search_results_are_unchanged_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HELD_ROWS", 0)
    monkeypatch.setattr(joins, "_size_in_bytes", lambda _: math.inf)
    cohorts = pool_cohorts(
        table(spark, make_edge_case_store(), "pool_vectors"), block_size=6
    )
    assert_rows(
        flat_triples(cohorts, 410),
        brute_force.find_pool_matches(make_edge_case_store(), 410),
    )
    assert_rows(
        ordered_triples(cohorts),
        brute_force.find_pool_matches(make_edge_case_store(), math.inf),
    )
    assert not cohorts.crowded.is_broadcast


def test_search_results_are_unchanged_when_memory_limit_forces_many_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(tiling, "_MAX_BLOCK_ELEMENTS", 40)
    monkeypatch.setattr(tiling, "_MAX_TASKS", 8)
    store = [
        (f"v{n}", 1, vec)
        for n, vec in enumerate(make_offsetting_vectors(40, 8, seed=1))
    ]
    cohorts = pool_cohorts(table(spark, store, "pool_vectors"), block_size=6)
    assert_rows(flat_triples(cohorts, 410), brute_force.find_pool_matches(store, 410))


@pytest.mark.usefixtures("without_coalescing")
@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_spreads_hot_key_across_partitions(facts, labels, hot_key):
    joined_df = salted_join(facts, labels, ["key"], "left", rows_per_salt=20)
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == hot_key})
        > 2
    )


@pytest.mark.parametrize("size", [5, 3_000])
def test_lookup_table_is_computed_once(spark, facts, size):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    keys_df = spark.range(size).toDF("key").mapInArrow(count_rows, "key bigint")
    assert (
        Lookup(keys_df, ["key"]).join(facts).count() > 0 and rows_computed.value == size
    )


@pytest.mark.usefixtures("without_coalescing")
def test_predecessors_cross_range_partition_boundaries(facts):
    assert_rows(predecessors(facts, "id"), zip(range(900), [None, *range(899)]))


@pytest.mark.usefixtures("without_coalescing")
@pytest.mark.parametrize("max_window_rows", [10, 1000])
def test_running_totals(facts, max_window_rows):
    df = facts.dropna()
    totals_df = running_totals(
        df, ["key"], ["id"], {"n": lit(1), "sum": df.id}, max_window_rows
    )
    pairs = df.collect()
    window_ids = {
        (i, key): [j for j, other_key in pairs if other_key == key and j <= i]
        for i, key in pairs
    }
    assert_rows(
        totals_df, [(*row, len(ids), sum(ids)) for row, ids in window_ids.items()]
    )


def test_top_k_is_limited_before_the_shuffle(facts, capsys):
    top_k_df = top_k(facts, ["key"], [desc("id")], 2)
    top_k_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert_rows(top_k_df.filter("key = 0"), [(897, 0, 1), (896, 0, 2)])


def test_binomial_coefficient_is_exact_for_small_and_large_inputs(spark):
    counts = [*range(8), 10**12 + 1]
    counts_df = table(spark, [(count,) for count in counts], "n bigint")
    result_df = counts_df.select(
        "n", binomial_coefficient(counts_df.n, 2), binomial_coefficient(counts_df.n, 3)
    )
    assert_rows(result_df, [(n, math.comb(n, 2), math.comb(n, 3)) for n in counts])
