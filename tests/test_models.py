"""Tests for model fitting and accuracy on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from evenkeel.functions.vectors import is_valid_vector
from evenkeel.kernels.count_min import DEFAULT_SKETCH, CountMin, Hash
from evenkeel.models import forecast, hash_tuning, persistence, shapes, sketch_bias
from evenkeel.operators.cohorts import pool_cohorts
from evenkeel.operators.search import TRIPLE_IDS, flat_triples
from evenkeel.plans import inputs, learning
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import INT_MAX, make_edge_case_store, read_rows, table

parametrize_data_dirs = pytest.mark.parametrize("fixture", ["data_dir", "awkward_dir"])


def compute_expected_shapes(data_dir: str) -> dict[str, np.ndarray]:
    shapes_by_id = {}
    for vec_id, vec in brute_force.get_valid_vectors(
        read_rows(data_dir, "pool_vectors")
    ).items():
        if len(vec) >= 24:
            means = np.array([np.mean(vec[hour::24]) - vec[0] for hour in range(24)])
            if np.ptp(means):
                shapes_by_id[vec_id] = (means - means.mean()) / np.linalg.norm(
                    means - means.mean()
                )
    return shapes_by_id


@parametrize_data_dirs
def test_clustering_converges_with_low_inertia(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    by_id = compute_expected_shapes(data_dir)
    rows = learning.shape_clusters(spark, data_dir).toPandas()
    assert sorted(rows.vec_id) == sorted(by_id) and set(rows.cluster) == set(range(8))
    points = np.array([by_id[vec_id] for vec_id in rows.vec_id])

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    distances = compute_distances(rows.cluster.to_numpy())
    assert rows.distance.to_numpy() == pytest.approx(
        distances[rows.index, rows.cluster], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == rows.cluster) >= 0.95
    for seed in range(10):
        labels = np.random.default_rng(seed).integers(8, size=len(points))
        for _ in range(30):
            labels = compute_distances(labels).argmin(axis=1)
        assert rows.distance.sum() <= 1.1 * compute_distances(labels).min(axis=1).sum()


@parametrize_data_dirs
def test_principal_shapes_are_the_leading_eigenvectors(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    covariance = np.cov(
        list(compute_expected_shapes(data_dir).values()), rowvar=False, bias=True
    )
    rows = (
        learning.principal_shapes(spark, data_dir)
        .orderBy("component", "pos")
        .toPandas()
    )
    loadings = rows.loading.to_numpy().reshape(4, 24)
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1][:4]
    assert rows.explained.to_numpy()[::24] == pytest.approx(
        eigenvalues / covariance.trace()
    )
    assert loadings @ loadings.T == pytest.approx(np.eye(4), abs=1e-9)
    assert loadings @ covariance == pytest.approx(
        eigenvalues[:, None] * loadings, abs=1e-9
    )


def test_scaled_copies_of_one_shape_have_no_principal_components(spark):
    vectors = [
        ([scale * (hour % 5) + 3 for hour in range(24)],) for scale in (1, 3, 7, 11)
    ]
    shapes_df = shapes.daily_shapes(table(spark, vectors, "vec array<int>"))
    assert shapes.principal_shapes(shapes_df, 4).count() == 0
    assigned_df, _ = shapes.cluster_shapes(shapes_df, 8)
    assert [row.distance for row in assigned_df.collect()] == pytest.approx([0] * 4)


def test_multilevel_seed_reduction_preserves_rare_cluster(spark, monkeypatch):
    monkeypatch.setattr(shapes, "_MAX_SEED_POINTS", 300)
    rng = np.random.default_rng(0)
    labels = np.append(rng.integers(7, size=3000), 7)
    vectors = 100_000 * np.eye(24, dtype=int)[labels] + rng.integers(
        9, size=(len(labels), 24)
    )
    df = table(
        spark, list(zip(labels.tolist(), vectors.tolist())), "kind int, vec array<int>"
    )
    assigned_df, centroids_df = shapes.cluster_shapes(
        shapes.daily_shapes(df.repartition(6)), 8
    )
    pairs = assigned_df.select("kind", "cluster").distinct().collect()
    assert (
        len(pairs)
        == len({cluster for _, cluster in pairs})
        == centroids_df.count()
        == 8
    )


def test_bias_model_excludes_held_out_rows_from_training(spark, data_dir):
    loads_df = inputs.store(spark, data_dir).where(is_valid_vector())
    held_out = col("pool_id") % 3 == 0
    full_df, train_only_df = (
        sketch_bias.predict_variances(df, held_out, DEFAULT_SKETCH).where(
            "NOT held_out"
        )
        for df in (loads_df, loads_df.where(~held_out))
    )
    predictions = dict(full_df.select("vec_id", "predicted").collect())
    assert predictions == pytest.approx(
        dict(train_only_df.select("vec_id", "predicted").collect())
    )


def test_persistence_model_has_no_label_leakage_from_held_out_pools(spark, data_dir):
    store = inputs.store(spark, data_dir)
    held_out = col("pool_id") % 3 == 0
    perturbed_vec = expr(
        "transform(vec, (e, i) -> if(i < size(vec) div 2, e, e + i * 9))"
    )
    perturbed_store = store.withColumn(
        "vec", when(held_out, perturbed_vec).otherwise(store.vec)
    )
    rows, perturbed_rows = (
        persistence.predict_persistence(pool_cohorts(df), 410, held_out).collect()
        for df in (store, perturbed_store)
    )
    assert not any(row.holds for row in perturbed_rows if row.held_out)
    expected = {row[:4]: row.probability for row in rows}
    assert {row[:4]: row.probability for row in perturbed_rows} == pytest.approx(
        expected, abs=1e-4
    )


def test_bias_model_outperforms_raw_estimate_on_held_out_requests(spark, data_dir):
    rows = learning.sketch_bias_model(spark, data_dir).where("held_out").toPandas()
    errors = np.log1p(rows[["predicted", "est"]].clip(lower=0)).sub(
        np.log1p(rows["var"]), axis=0
    )
    assert len(rows) > 100 and (rows.request_id % 5 == 0).all()
    assert errors.predicted.abs().mean() < 0.2 * errors.est.abs().mean()


def test_bias_model_handles_extreme_loads(spark, awkward_dir):
    vectors = brute_force.get_valid_vectors(make_edge_case_store())
    ids_by_request = {
        row[0]: row[1:4] for row in read_rows(awkward_dir, "triple_requests")
    }
    rows = learning.sketch_bias_model(spark, awkward_dir).collect()
    assert rows
    for row in rows:
        load = brute_force.summed(*map(vectors.get, ids_by_request[row.request_id]))
        assert row["var"] == pytest.approx(float(brute_force.variance(load)))
        assert row.est == pytest.approx(brute_force.estimate(load, DEFAULT_SKETCH))
        assert 0 <= row.predicted < np.inf


def test_persistence_held_out_auc_is_comparable_to_variance_baseline(spark, data_dir):
    rows = (
        learning.match_persistence_model(spark, data_dir).where("held_out").toPandas()
    )

    def compute_auc(scores) -> float:
        return (scores.rank()[rows.holds].mean() - (rows.holds.sum() + 1) / 2) / (
            ~rows.holds
        ).sum()

    assert rows.probability.between(0, 1).all() and (rows.pool_id % 3 == 0).all()
    assert compute_auc(rows.probability) >= compute_auc(-rows.first_var) - 0.05


def test_persistence_model_labels_first_half_matches(spark, awkward_dir):
    vectors = brute_force.get_valid_vectors(make_edge_case_store())
    expected = []
    for pool, *ids, _ in brute_force.find_pool_matches(make_edge_case_store(), np.inf):
        load = brute_force.summed(*map(vectors.get, ids))
        first = load[: len(load) // 2]
        second = load[len(load) // 2 :]
        if first and brute_force.variance(first) <= 410:
            scores = (
                float(brute_force.variance(first)),
                brute_force.variance(second) <= 410,
            )
            expected.append((pool, *ids, *scores, pool % 3 == 0))
    predictions_df = learning.match_persistence_model(spark, awkward_dir)
    assert_rows(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        expected,
    )


@pytest.mark.parametrize(("fixture", "gain"), [("data_dir", 0.85), ("awkward_dir", 1)])
def test_hash_tuning_errors_match_brute_force(spark, request, fixture, gain):
    data_dir = request.getfixturevalue(fixture)
    vectors = brute_force.get_valid_vectors(
        read_rows(data_dir, "pool_vectors")
    ).values()
    log_variances = np.log1p([float(brute_force.variance(vec)) for vec in vectors])

    def compute_error(sketch_config: CountMin) -> float:
        estimates = [
            max(brute_force.estimate(vec, sketch_config), 0) for vec in vectors
        ]
        return np.abs(np.log1p(estimates) - log_variances).mean()

    rows = learning.tuned_sketch_hashes(spark, data_dir).collect()
    tuned = CountMin(0.01, hashes=tuple(Hash(row.a, row.b, row.p) for row in rows))
    assert rows[0][-2:] == pytest.approx(
        (compute_error(DEFAULT_SKETCH), compute_error(tuned))
    )
    assert rows[0].error <= gain * rows[0].default_error


def test_bias_and_persistence_models_fit_on_twenty_rows(spark):
    rng = np.random.default_rng(0)
    loads_df = table(
        spark, list(zip(rng.integers(99, size=(20, 720)).tolist())), "vec array<int>"
    )
    fitted_error, unfitted_error = (
        sketch_bias.predict_variances(loads_df, lit(held_out), DEFAULT_SKETCH)
        .selectExpr("sum(pow(ln(predicted / var), 2))")
        .first()[0]
        for held_out in (False, True)
    )
    assert fitted_error < unfitted_error
    store = [(f"v{n}", 1, [0, n * n // 3, 0, 99 * (n == 5)]) for n in range(6)]
    cohorts = pool_cohorts(table(spark, store, "pool_vectors"))
    rows = persistence.predict_persistence(cohorts, 410, lit(False)).collect()
    assert len(rows) == 20 and all((row.probability > 0.5) == row.holds for row in rows)


def test_hash_tuning_searches_beyond_fixed_candidates(spark):
    loads = np.zeros((30, 2_000), int)
    loads[:, np.random.default_rng(0).choice(2_000, 60, replace=False)] = 500
    vectors_df = table(spark, list(zip(loads.tolist())), "vec array<int>")
    tuned = hash_tuning.tune_hashes(vectors_df, DEFAULT_SKETCH).collect()
    assert {Hash(*row[1:4]) for row in tuned} - set(
        hash_tuning.candidate_hashes(DEFAULT_SKETCH)
    )


def test_forecast_preserves_phase_of_periodic_series(spark):
    def make_series(period: int, start: int, stop: int) -> list[int]:
        return [(hour % period) ** 2 for hour in range(start, stop)]

    rows = [
        ("daily", make_series(24, 0, 101)),
        ("weekly", make_series(168, 0, 720)),
        ("one", [INT_MAX]),
    ]
    df = table(spark, [*rows, ("broken", [None])], "id string, vec array<int>")
    expected = {
        "daily": make_series(24, 101, 269),
        "weekly": make_series(168, 720, 888),
        "one": [INT_MAX] * 168,
    }
    assert_rows(
        forecast.forecast_next_week(df), [(*item, 0.0) for item in expected.items()]
    )


def test_forecast_match_precision_and_recall_on_held_out_week(spark, data_dir):
    store = inputs.store(spark, data_dir).where("size(vec) >= 720")
    train_df = store.withColumn("vec", expr("slice(vec, 1, 552)"))
    held_out_df = store.withColumn("vec", expr("slice(vec, 553, 168)"))
    predicted = forecast.search_forecasts(
        pool_cohorts(forecast.forecast_next_week(train_df)), 410
    )
    predicted = set(predicted.select(TRIPLE_IDS).collect())
    actual = set(
        flat_triples(pool_cohorts(held_out_df), 410).select(TRIPLE_IDS).collect()
    )
    assert len(predicted & actual) >= 0.75 * max(len(predicted), len(actual)) > 0
