"""Exact searches for pairs, triples and quadruples by the variance of their sum."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    expr,
    lit,
    size,
    try_divide,
    zeroifnull,
)

from evenkeel.functions.vectors import fingerprint, variance
from evenkeel.kernels import exact, measures, screening
from evenkeel.kernels.tile import MEMBER_NAMES, Combinations, Reducer, Rows, Tile
from evenkeel.operators.cohorts import Cohorts, Tau
from evenkeel.operators.joins import Lookup, row_hash
from evenkeel.operators.ordering import top_k
from evenkeel.operators.tiling import BLOCK_SIZE, Pruning, map_all
from evenkeel.sources.folders import materialize
from evenkeel.thresholds import Threshold

TRIPLE_IDS = ["x_id", "y_id", "z_id"]
TRIPLE_SCHEMA = "x_id string, y_id string, z_id string"


def make_listing_reducer(
    members: DataFrame, arity: int, labels: Sequence[str] = ("id",)
) -> tuple[Reducer, str]:
    """Return a reducer emitting each combination's member ``labels`` and ``var``, and its schema."""
    types = dict(members.dtypes)
    fields = [
        f"{name}_{label} {types[label]}"
        for label in labels
        for name in MEMBER_NAMES[arity]
    ]
    return lambda combinations: _to_scored_rows(combinations, labels), ", ".join(
        [*fields, "var double"]
    )


def _to_scored_rows(
    combinations: Combinations, labels: Sequence[str] = ("id",)
) -> Rows:
    return combinations.labels(labels) | {"var": combinations.score()}


def ordered_pairs(cohorts: Cohorts) -> DataFrame:
    """Return each pair once, with its ``cov``, its ``correlation`` and the ``var`` of its sum."""

    def compute_pair_stats(pairs: Combinations) -> Rows:
        (matrix,), denominator = pairs.tile.derive(measures.variance)
        variances = pairs.each(exact.divide(matrix.diagonal(), denominator))
        covariances = exact.divide(pairs.over_pairs(matrix), denominator)
        return _to_scored_rows(pairs) | {
            "cov": covariances,
            "scale": np.sqrt(math.prod(variances)),
        }

    schema = "x_id string, y_id string, cov double, scale double, var double"
    correlation = try_divide("cov", "scale").alias("correlation")
    pairs = cohorts.scan(compute_pair_stats, schema, arity=2)
    return pairs.select(*cohorts.keys, "x_id", "y_id", "cov", correlation, "var")


def ordered_triples(cohorts: Cohorts) -> DataFrame:
    """Return each triple once, with the ``var`` of its sum."""
    return cohorts.scan(*make_listing_reducer(cohorts.members, 3)).drop("vec_length")


def flat_triples(
    cohorts: Cohorts, tau: Tau, labels: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the triples whose ``var`` is at most ``tau``."""
    return cohorts.scan_flat(
        tau, *make_listing_reducer(cohorts.members, 3, labels)
    ).drop("vec_length")


def added_triples(
    existing: DataFrame,
    added: DataFrame,
    tau: Tau,
    keys: Sequence[str] = (),
    labels: Sequence[str] = ("id",),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Incrementally compute the new `flat_triples` from appending ``added`` to ``existing``.

    Both tables must have the same columns, as described in `Cohorts`. Cohorts with no new vectors
    are skipped. In a large, smooth cohort, the cost scales with added vectors times total vectors.
    """
    cohort_keys = [*keys, "vec_length"]
    new, old = (
        df.withColumns({"_added": lit(is_added), "vec_length": size("vec")})
        for df, is_added in ((added, True), (existing, False))
    )
    changed_cohorts = Lookup(new.select(cohort_keys).distinct(), cohort_keys)
    cohorts = Cohorts(
        new.unionByName(changed_cohorts.join(old, "semi")), keys, block_size
    )
    matches = cohorts.scan_flat(
        tau, *make_listing_reducer(cohorts.members, 3, labels), fresh="_added"
    )
    return matches.drop("vec_length")


def triple_search(cohorts: Cohorts, threshold: Threshold) -> DataFrame:
    """Return the triples whose ``var`` passes a threshold of any mode."""
    if threshold.mode != "above":
        return flat_triples(cohorts, threshold.tau).filter(threshold.passes(col("var")))
    return extreme_triples(cohorts, -math.inf, threshold.tau)


def extreme_triples(cohorts: Cohorts, low_tau: float, high_tau: float) -> DataFrame:
    """Return the triples whose ``var`` is at most ``low_tau`` or above ``high_tau``, in one scan."""
    to_rows, schema = make_listing_reducer(cohorts.members, 3)

    def filter_extremes(triples: Combinations) -> Rows:
        variances = triples.score()
        return to_rows(triples[(variances <= low_tau) | (variances > high_tau)])

    pruning = Pruning(
        variance(), lambda lower, upper: (lower <= low_tau) | (upper > high_tau)
    )
    return cohorts.scan(filter_extremes, schema, pruning=pruning).drop("vec_length")


def flat_pairs(
    cohorts: Cohorts, tau: float, labels: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the pairs whose ``var`` is at most ``tau``."""
    to_rows, schema = make_listing_reducer(cohorts.members, 2, labels)

    def kernel(tile: Tile) -> Iterator[Rows]:
        return map(to_rows, screening.flat_pairs(tile, tau))

    return map_all(cohorts.screening_tiles(), kernel, schema).drop("vec_length")


def flat_quadruples(cohorts: Cohorts, tau: float) -> DataFrame:
    """Return the quadruples whose ``var`` is at most ``tau``."""
    to_rows, schema = make_listing_reducer(cohorts.members, 4)

    def kernel(tile: Tile) -> Iterator[Rows]:
        return map(to_rows, screening.flat_quadruples(tile, tau))

    pruning = Pruning(variance(), lambda lower, _: lower <= tau)
    return cohorts.map_tiles(4, kernel, schema, pruning).drop("vec_length")


def cross_pool_triples(
    store: DataFrame, pools: DataFrame, tau: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each site's flat triples that span multiple pools, with their ``pool_count``."""
    sites = Lookup(pools.select("pool_id", "site").dropna(), ["pool_id"])
    cohorts = Cohorts(
        sites.join(store).withColumnRenamed("vec_id", "id"), ["site"], block_size
    )

    def filter_cross_pool(matches: Combinations) -> Rows:
        x, y, z = matches.each(matches.tile.column("pool_id"))
        pool_count = 1 + (y != x) + ((z != x) & (z != y))
        return _to_scored_rows(matches[pool_count > 1]) | {
            "pool_count": pool_count[pool_count > 1]
        }

    schema = f"{TRIPLE_SCHEMA}, pool_count int, var double"
    return cohorts.scan_flat(tau, filter_cross_pool, schema).drop("vec_length")


def most_volatile_triples(cohorts: Cohorts, k: int) -> DataFrame:
    """Return each group's ``k`` triples with the highest ``var``, ranked in ``place``.

    In a large cohort, the highest-variance vectors provide a lower bound that prunes most tiles.
    """
    if not cohorts.crowded:
        return _most_volatile(cohorts, k)
    high_variance_block = leading_block(cohorts, cohorts.crowded_members(), -variance())
    bounds = _most_volatile(high_variance_block, k).filter(col("place") == k)
    bounds = Lookup(
        bounds.select(*cohorts.keys, col("var").alias("floor")), cohorts.keys
    )
    with_bounds = Cohorts(
        bounds.join(cohorts.members, "left"), cohorts.keys, cohorts.block_size
    )
    pruning = Pruning(variance(), lambda _, upper: upper >= zeroifnull("floor"))
    return _most_volatile(with_bounds, k, pruning)


def _most_volatile(
    cohorts: Cohorts, k: int, pruning: Pruning | None = None
) -> DataFrame:
    to_rows, schema = make_listing_reducer(cohorts.members, 3)
    candidates = cohorts.scan(
        lambda triples: to_rows(triples.first(k, -triples.score())), schema, 3, pruning
    )
    ranked = top_k(candidates, cohorts.keys, [desc("var"), *TRIPLE_IDS], k)
    return ranked.select(*cohorts.keys, "place", *TRIPLE_IDS, "var")


def flattest_under(
    cohorts: Cohorts, tau: float, k: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``k`` lowest-variance triples with ``var <= tau`` per ``group_by`` group."""
    to_rows, schema = make_listing_reducer(cohorts.members, 3)
    candidates = cohorts.scan_flat(
        tau, lambda triples: to_rows(triples.first(k, triples.score())), schema
    )
    ranked = top_k(candidates, group_by, ["var", *TRIPLE_IDS], k)
    return ranked.select(
        *dict.fromkeys([*cohorts.keys, *group_by]), "place", *TRIPLE_IDS, "var"
    )


def flattest_triples(cohorts: Cohorts, k: int) -> DataFrame:
    """Return the ``k`` triples with the lowest ``var`` overall, ranked in ``place``.

    Pruning large cohorts requires a threshold. The lowest-variance vectors provide an upper bound
    that ``k`` triples are guaranteed to meet, and two tighter, cheaper thresholds are tried first.
    """
    if not cohorts.crowded:
        return flattest_under(cohorts, math.inf, k)
    members = materialize(_drop_excess_duplicates(cohorts, k))
    cohorts = Cohorts(members, cohorts.keys, cohorts.block_size)
    low_variance_block = leading_block(cohorts, cohorts.members, variance())
    kth_row = (
        flattest_under(low_variance_block, math.inf, k)
        .filter(col("place") == k)
        .first()
    )
    upper_bound = kth_row["var"] if kth_row else math.inf
    for tau in sorted({upper_bound / 16, upper_bound / 4} - {upper_bound}):
        top_triples = materialize(flattest_under(cohorts, tau, k))
        if top_triples.count() == k:
            return top_triples
    return flattest_under(cohorts, upper_bound, k)


def _drop_excess_duplicates(cohorts: Cohorts, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in the top ``k`` triples.

    Vectors that are equal up to a constant offset have the same score, and ties go to the smaller
    id. A duplicate ranked after ``k + 2`` other ids, or after ``k`` rows with its own id, is
    therefore outranked by at least ``k`` triples.
    """
    dedup_keys = [*cohorts.cohort_keys, "shape"]
    fingerprinted = cohorts.members.withColumn(
        "shape", expr("transform(vec, x -> bigint(x) - vec[0])")
    ).withColumn("shape", fingerprint("shape"))
    id_rank = dense_rank().over(Window.partitionBy(dedup_keys).orderBy("id"))
    return (
        top_k(fingerprinted, [*dedup_keys, "id"], [row_hash(cohorts.members)], k)
        .withColumn("place", id_rank)
        .filter(col("place") <= k + 2)
        .select(cohorts.members.columns)
    )


def leading_block(cohorts: Cohorts, members: DataFrame, order: Column) -> Cohorts:
    """Deduplicate ``members`` by id and keep each cohort's first block of rows by ``order``."""
    scored = members.withColumn("own_score", order)
    deduplicated = top_k(scored, [*cohorts.cohort_keys, "id"], ["own_score"], 1)
    top_rows = top_k(
        deduplicated, cohorts.cohort_keys, ["own_score", "id"], cohorts.block_size
    )
    return Cohorts(
        materialize(top_rows.select(members.columns)), cohorts.keys, cohorts.block_size
    )
