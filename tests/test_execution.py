"""Tests for search execution: physical plans, task retries and executor dependencies."""

import subprocess
import sys

import pytest
from pyspark import TaskContext, cloudpickle

from evenkeel.kernels import screening
from evenkeel.operators.cohorts import pool_cohorts
from evenkeel.operators.search import make_listing_reducer
from evenkeel.plans import main_file, pools, store
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import make_edge_case_store, table


@pytest.fixture
def explain(spark, awkward_dir, capsys):
    def get_physical_plan(plan) -> str:
        plan(spark, awkward_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("plan", [pools.exact_search_above, pools.quadruple_search])
def test_pool_search_uses_one_shuffle_and_no_join(explain, plan):
    plan_text = explain(plan)
    assert (
        plan_text.count("Exchange") == 1
        and "Join" not in plan_text
        and "Cartesian" not in plan_text
    )
    assert "PushedFilters: [IsNotNull(vec)]" in plan_text


def test_vector_variance_avoids_shuffle_and_prunes_columns(explain):
    plan_text = explain(store.vector_variance)
    assert (
        "Exchange" not in plan_text
        and "ReadSchema: struct<vec_id:string,vec:array<int>>" in plan_text
    )


@pytest.mark.parametrize("plan", [main_file.duplicate_id_report])
def test_parsing_and_scoring_stay_in_the_jvm(explain, plan):
    plan_text = explain(plan)
    assert "Python" not in plan_text and "Arrow" not in plan_text


def test_each_line_is_parsed_once(explain):
    assert explain(main_file.candidate_triple_count).count("as array<int>") == 1


def test_task_retries_do_not_drop_or_duplicate_matches(spark):
    cohorts = pool_cohorts(
        table(spark, make_edge_case_store(), "pool_vectors"), block_size=6
    )
    reducer, schema = make_listing_reducer(cohorts.members, 3)

    def fail_on_first_attempt(matches):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 0
        ):
            raise ConnectionError
        return reducer(matches) | {"attempt": TaskContext.get().attemptNumber()}

    rows = cohorts.scan_flat(410, fail_on_first_attempt, f"{schema}, attempt int").drop(
        "vec_length"
    )
    rows = rows.collect()
    assert any(row.attempt for row in rows)
    assert_rows(
        [row[:-1] for row in rows],
        brute_force.find_pool_matches(make_edge_case_store(), 410),
    )


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['evenkeel'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(screening.closed_triples)
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
