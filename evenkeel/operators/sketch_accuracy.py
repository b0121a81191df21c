"""Evaluate the sketch estimates of all triples against their exact variances."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from evenkeel.kernels import exact
from evenkeel.kernels.count_min import CountMin
from evenkeel.kernels.tile import Combinations, Rows
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.ordering import top_k
from evenkeel.operators.reports import sum_partial_counts
from evenkeel.thresholds import Threshold, tau_field_ddl


def precision_recall(
    cohorts: Cohorts, shapes: Sequence[CountMin], thresholds: Sequence[Threshold]
) -> DataFrame:
    """Compute TP, FP, FN, precision and recall per shape and threshold, across all groups."""

    def cell_labels(shape: CountMin, threshold: Threshold) -> dict:
        return {"eps": shape.eps, "mode": threshold.mode, "tau": threshold.tau}

    def count_outcomes(triples: Combinations) -> Rows:
        variances, rows = triples.score(), []
        for shape in shapes:
            estimates = triples.score(shape.estimate)
            for threshold in thresholds:
                predicted = threshold.passes(estimates)
                actual = threshold.passes(variances)
                outcomes = {
                    "tp": predicted & actual,
                    "fp": predicted & ~actual,
                    "fn": actual & ~predicted,
                }
                counts = {
                    name: np.count_nonzero(mask) for name, mask in outcomes.items()
                }
                rows.append(cell_labels(shape, threshold) | counts)
        return rows

    tau_field = tau_field_ddl(threshold.tau for threshold in thresholds)
    schema = f"eps double, mode string, {tau_field}, tp bigint, fp bigint, fn bigint"
    partial_counts = cohorts.scan(count_outcomes, schema)
    cells = [
        cell_labels(shape, threshold) for shape in shapes for threshold in thresholds
    ]
    rates = {
        "precision": expr("try_divide(tp, tp + fp)"),
        "recall": expr("try_divide(tp, tp + fn)"),
    }
    return sum_partial_counts(
        partial_counts, partial_counts.select(), cells, ["tp", "fp", "fn"]
    ).withColumns(rates)


def error_profile(cohorts: Cohorts, shapes: Sequence[CountMin]) -> DataFrame:
    """Summarize absolute estimation error and bound violations per vector length and shape.

    ``n_under`` counts underestimates. ``n_over`` counts overestimates by more than ``eps *
    total**2 / length``, which pairwise independent hashes allow with probability ``delta``.
    """

    def compute_error_stats(triples: Combinations) -> Rows:
        variances, denominator = triples.fractions()
        totals = sum(triples.each(triples.tile.derive(exact.totals)))
        scale = denominator // triples.tile.shared("vec_length")
        bound_factor = exact.multiply_exact(exact.multiply_exact(totals, totals), scale)
        rows = []
        for shape in shapes:
            excess = triples.fractions(shape.estimate)[0] - variances
            abs_errors = np.abs(exact.divide(excess, denominator))
            eps = Fraction(str(shape.eps))
            exceeds_bound = exact.multiply_exact(
                excess, eps.denominator
            ) > exact.multiply_exact(bound_factor, eps.numerator)
            rows.append(
                {
                    "eps": shape.eps,
                    "triples": len(triples),
                    "error_sum": abs_errors.sum(),
                    "max_error": abs_errors.max(),
                    "n_under": np.count_nonzero(excess < 0),
                    "n_over": np.count_nonzero(exceeds_bound),
                }
            )
        return rows

    schema = (
        "eps double, triples bigint, error_sum double, max_error double, n_under bigint, "
        "n_over bigint"
    )
    return (
        cohorts.scan(compute_error_stats, schema)
        .groupBy("vec_length", "eps")
        .agg(
            F.sum("triples").alias("triples"),
            (F.sum("error_sum") / F.sum("triples")).alias("mean_error"),
            F.max("max_error").alias("max_error"),
            F.sum("n_under").alias("n_under"),
            F.sum("n_over").alias("n_over"),
        )
    )


def choose_sketch_size(
    cohorts: Cohorts, shapes: Sequence[CountMin], thresholds: Sequence[Threshold]
) -> DataFrame:
    """Select each group's narrowest shape among those with the fewest misclassified triples."""

    def count_misclassified(triples: Combinations) -> Rows:
        variances, rows = triples.score(), []
        for shape in shapes:
            estimates = triples.score(shape.estimate)
            mismatches = [
                t.passes(estimates) != t.passes(variances) for t in thresholds
            ]
            num_misclassified = np.count_nonzero(np.logical_or.reduce(mismatches))
            rows.append(
                {"eps": shape.eps, "w": shape.width, "misjudged": num_misclassified}
            )
        return rows

    totals = (
        cohorts.scan(count_misclassified, "eps double, w int, misjudged bigint")
        .groupBy(*cohorts.keys, "eps", "w")
        .agg(F.sum("misjudged").alias("misjudged"))
    )
    return top_k(totals, cohorts.keys, ["misjudged", desc("eps")], 1).drop("place")
