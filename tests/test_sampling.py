"""Tests for sampled match shares and quantiles against exact counts over all triples."""

import math

import numpy as np
import pytest

from evenkeel.operators import reports, sampling
from evenkeel.operators.cohorts import Cohorts
from evenkeel.plans import inputs, main_file, pools
from evenkeel.thresholds import FLAT_THRESHOLDS, VOLATILE_THRESHOLDS, at_most
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import table

SCHEMA = "line bigint, id string, vec array<int>"


def test_quantiles_are_accurate_for_multi_block_cohort(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(0, rng.uniform(100, 900, (700, 1)), (700, 16)).astype(int).tolist()
    )
    rows = [(n, f"v{n}" if n % 3 else "hot", vec) for n, vec in enumerate(vectors)]
    rows += [(700 + n, f"short{n}", vec[:4]) for n, vec in enumerate(vectors[:300])]
    cohorts = Cohorts(table(spark, rows, SCHEMA))
    quantiles = sampling.approx_quantiles(cohorts, (1, 25, 50, 99)).collect()
    percent_by_tau = {int(quantile): percent for percent, quantile in quantiles}
    for row in reports.threshold_sweep(
        cohorts, list(map(at_most, percent_by_tau))
    ).collect():
        assert 100 * row.n / row.candidates == pytest.approx(
            percent_by_tau[row.tau], abs=0.3
        )


def test_sample_size_is_split_across_blocks_of_large_cohort(spark):
    vectors_df = spark.range(50_000).selectExpr(
        "string(id) AS id", "array(int(id), 0) AS vec"
    )
    sample_df = sampling.sample_variances(Cohorts(vectors_df), draws=10_000)
    sample_size, total_weight = sample_df.selectExpr("count(*)", "sum(weight)").first()
    assert (sample_size, total_weight) == pytest.approx(
        (10_000, math.comb(50_000, 3)), rel=0.05
    )


def test_quantiles_are_exact_for_small_file(spark, awkward_dir):
    members = inputs.read_main_vectors(spark, awkward_dir).select("id", "vec").collect()
    variances = np.array([row[-1] for row in brute_force.score_combinations(members)])
    quantiles = main_file.approx_variance_quantiles(spark, awkward_dir).collect()
    assert [row.percent for row in quantiles] == [1, 10, 25, 50, 75, 90, 99]
    for percent, quantile in quantiles:
        assert (
            np.mean(variances < quantile)
            <= percent / 100
            <= np.mean(variances <= quantile)
        )


def test_quantiles_are_null_without_triples(spark):
    cohorts = Cohorts(table(spark, [(n, "same", [n]) for n in range(4)], SCHEMA))
    assert_rows(sampling.approx_quantiles(cohorts, (10, 90)), [(10, None), (90, None)])


@pytest.mark.parametrize("fixture", ["data_dir", "awkward_dir"])
def test_approx_match_shares_are_close_to_exact(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    df = inputs.store(spark, data_dir).selectExpr(
        "vec_id AS id", "size(vec) AS length", "vec"
    )
    bounds = [
        at_most(threshold.tau) for threshold in FLAT_THRESHOLDS + VOLATILE_THRESHOLDS
    ]
    counts_df = reports.threshold_sweep(Cohorts(df, ["length"]), bounds).filter(
        "candidates > 0"
    )
    exact = {
        (row.length, row.tau): row.n / row.candidates for row in counts_df.collect()
    }
    shares = {
        row[:2]: row.share
        for row in pools.approx_match_share(spark, data_dir).collect()
    }
    assert shares == pytest.approx(exact, abs=0.003)
