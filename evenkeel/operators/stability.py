"""Stability of matches across time windows and at lower resolutions."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, greatest, lit, zeroifnull

from evenkeel.functions.vectors import coarse_variance, variance
from evenkeel.kernels import measures
from evenkeel.kernels.arrays import ELEMENTS_PER_CHUNK
from evenkeel.kernels.tile import Combinations, Rows
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup
from evenkeel.operators.reports import triple_count
from evenkeel.operators.search import leading_block, make_listing_reducer
from evenkeel.operators.tiling import Pruning
from evenkeel.thresholds import tau_field_ddl

_COUNTS_SCHEMA = "early bigint, late bigint, held bigint"


def window_stability(cohorts: Cohorts, tau: float, window: int) -> DataFrame:
    """Return the matches with variance statistics over tumbling windows of ``window`` positions.

    Variances are computed on each match's summed vector. ``windows`` is the number of windows,
    ``windows_over`` counts those above ``tau``, and ``worst_window`` is the index of the window
    with the highest variance, ``worst_var``.
    """
    list_matches, schema = make_listing_reducer(cohorts.members, 3)

    def compute_window_stats(matches: Combinations) -> Rows:
        vectors = matches.tile.vectors.astype(np.int64)
        chunk_size = max(ELEMENTS_PER_CHUNK // vectors.shape[1], 1)
        chunk_stats = []
        for start in range(0, len(matches), chunk_size):
            x, y, z = matches[start : start + chunk_size].each(vectors)
            variances = measures.window_variances(x + y + z, window)
            chunk_stats.append(
                ((variances > tau).sum(1), variances.argmax(1), variances.max(1))
            )
        columns = map(np.concatenate, zip(*chunk_stats))
        stats = dict(zip(("windows_over", "worst_window", "worst_var"), columns))
        return list_matches(matches) | stats | {"windows": variances.shape[1]}

    schema += ", windows int, windows_over int, worst_window int, worst_var double"
    return cohorts.scan_flat(tau, compute_window_stats, schema).drop("vec_length")


def build_half_cohorts(
    members: DataFrame, template: Cohorts, second: bool = False
) -> Cohorts:
    """Build cohorts from each vector's first or ``second`` half, keeping the rest in ``other``.

    Single-element vectors cannot be split and are excluded.
    """
    slices = [
        "slice(vec, 1, vec_length div 2)",
        "slice(vec, vec_length div 2 + 1, vec_length)",
    ]
    half, other = reversed(slices) if second else slices
    vectors = members.filter("vec_length >= 2").selectExpr(
        *members.drop("vec", "vec_length").columns,
        "vec_length AS full_length",
        f"{half} AS vec",
        f"{other} AS other",
    )
    return Cohorts(vectors, [*template.keys, "full_length"], template.block_size)


def backtest(cohorts: Cohorts, taus: Sequence[float]) -> DataFrame:
    """Count the triples that match each ``tau`` in both halves of the series or in only one.

    ``held`` counts matches in both halves, ``lost`` only in the first and ``gained`` only in the
    second. Very large cohorts avoid a full scan by searching each half separately.
    """

    def count_matches(triples: Combinations) -> Rows:
        if triples.tile.shared("vec_length") < 2:
            return []
        early = triples.score(measures.first_half_variance)
        return _count_half_matches(
            taus, early, triples.score(measures.second_half_variance)
        )

    small_cohorts, large_members = cohorts.split()
    partial_counts = small_cohorts.scan(
        count_matches, f"{tau_field_ddl(taus)}, {_COUNTS_SCHEMA}"
    )
    if large_members is not None:
        large_counts = _search_halves(large_members, cohorts, taus)
        partial_counts = partial_counts.unionByName(
            large_counts, allowMissingColumns=True
        )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("early", "late", "held")]
    totals = partial_counts.groupBy(*cohorts.keys, "tau").agg(*sums)
    outcomes = ["held", "early - held AS lost", "late - held AS gained"]
    return totals.selectExpr(*cohorts.keys, "tau", *outcomes)


def _count_half_matches(
    taus: Sequence[float], early: np.ndarray, late: np.ndarray
) -> Rows:
    """Count the triples that match each tau in the first half, the second half, and both."""
    thresholds = np.array(taus)[:, None]
    scores = {"early": early, "late": late, "held": np.maximum(early, late)}
    counts = {
        name: np.count_nonzero(score <= thresholds, axis=1)
        for name, score in scores.items()
    }
    return counts | {"tau": list(taus)}


def _search_halves(
    members: DataFrame, template: Cohorts, taus: Sequence[float]
) -> DataFrame:
    """Return partial match counts per half, plus placeholder rows for every group with triples."""

    def count_first_half(matches: Combinations) -> Rows:
        return _count_half_matches(taus, matches.score(), matches.on("other").score())

    def count_second_half(matches: Combinations) -> Rows:
        return _count_half_matches(taus, matches.on("other").score(), matches.score())

    first_half = build_half_cohorts(members, template)
    second_half = build_half_cohorts(members, template, second=True)
    schema = f"{tau_field_ddl(taus)}, {_COUNTS_SCHEMA}"
    early = first_half.scan_flat(max(taus), count_first_half, schema).drop("late")
    late = second_half.scan_flat(max(taus), count_second_half, schema).drop(
        "early", "held"
    )
    with_triples = triple_count(first_half).filter("triples > 0")
    placeholders = with_triples.select(
        *template.keys, explode(lit(list(taus))).alias("tau")
    )
    counts = early.unionByName(late, allowMissingColumns=True)
    return counts.unionByName(placeholders, allowMissingColumns=True)


def resolution_sweep(cohorts: Cohorts, tau: float, runs: Sequence[int]) -> DataFrame:
    """Return the match count ``n`` and ``min_var`` for each downsampling factor ``run``.

    Downsampling averages each run of consecutive positions. Averaging whole runs together never
    increases variance, so one coarse norm is a lower bound for all factors. Large cohorts prune
    tiles that can neither match nor improve on the result from their lowest-variance vectors.
    """
    if not cohorts.crowded:
        return _sweep(cohorts, tau, runs)
    baseline = _sweep(
        leading_block(cohorts, cohorts.crowded_members(), variance()), tau, runs
    )
    upper_bounds = baseline.groupBy(cohorts.keys).agg(
        F.max("min_var").alias("_ceiling")
    )
    members = Lookup(upper_bounds, cohorts.keys).join(cohorts.members, "left")
    limit = greatest(coalesce("_ceiling", lit(math.inf)), lit(tau))
    pruning = Pruning(
        coarse_variance(math.lcm(*runs)), lambda lower_bound, _: lower_bound <= limit
    )
    return _sweep(
        Cohorts(members, cohorts.keys, cohorts.block_size), tau, runs, pruning
    )


def _sweep(
    cohorts: Cohorts, tau: float, runs: Sequence[int], pruning: Pruning | None = None
) -> DataFrame:
    measures_by_run = {run: measures.coarse_variance(run) for run in runs}

    def count_matches(triples: Combinations) -> Rows:
        scores = {
            run: triples.score(measure) for run, measure in measures_by_run.items()
        }
        return [
            {
                "run": run,
                "n": np.count_nonzero(variances <= tau),
                "min_var": variances.min(),
            }
            for run, variances in scores.items()
        ]

    return (
        cohorts.scan(
            count_matches, "run int, n bigint, min_var double", pruning=pruning
        )
        .groupBy(*cohorts.keys, "run")
        .agg(F.sum("n").alias("n"), F.min("min_var").alias("min_var"))
    )
