"""Filtering, counting, ordering and previewing scored triples."""

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    when,
    zeroifnull,
)

from evenkeel.functions.columns import WIDE_INT_TYPE, binomial_coefficient, records
from evenkeel.kernels.tile import Combinations, Rows
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.ordering import running_totals, top_k
from evenkeel.operators.search import TRIPLE_IDS, make_listing_reducer
from evenkeel.sources.folders import materialize
from evenkeel.thresholds import (
    Threshold,
    above,
    at_most,
    below,
    tau_field_ddl,
    sort_tightest_first,
)

# Broadcast the preview cutoff id only for the groups where it prunes the most rows before sorting.
_MIN_PRUNED_ROWS = 100
_MAX_PRUNED_GROUPS = 200_000


def filter_at_most(scored: DataFrame, tau: float, score: str = "var") -> DataFrame:
    """Return the rows whose score is at most ``tau``."""
    return scored.filter(at_most(tau).passes(col(score)))


def filter_below(scored: DataFrame, tau: float, score: str = "var") -> DataFrame:
    """Return the rows whose score is strictly less than ``tau``."""
    return scored.filter(below(tau).passes(col(score)))


def filter_above(scored: DataFrame, tau: float, score: str = "var") -> DataFrame:
    """Return the rows whose score is strictly greater than ``tau``."""
    return scored.filter(above(tau).passes(col(score)))


def passed_taus(thresholds: Sequence[Threshold], score: str = "var") -> Column:
    """Return an array of the taus whose thresholds the score passes, tightest first."""
    ordered = sort_tightest_first(thresholds)
    # Filtering an array would disable whole-stage code generation.
    taus = [lit(threshold.tau) for threshold in ordered]
    suffixes = (
        when(t.passes(col(score)), array(*taus[i:])) for i, t in enumerate(ordered)
    )
    return coalesce(*suffixes, array())


def tightest_tau(thresholds: Sequence[Threshold], score: str = "var") -> Column:
    """Return the tau of the tightest threshold that the score passes."""
    return coalesce(
        *(when(t.passes(col(score)), t.tau) for t in sort_tightest_first(thresholds))
    )


def explode_thresholds(
    scored: DataFrame, thresholds: Sequence[Threshold], score: str = "var"
) -> DataFrame:
    """Explode each row into one row per threshold it passes, identified by ``tau``."""
    return scored.withColumn("tau", explode(passed_taus(thresholds, score)))


def sum_partial_counts(
    partials: DataFrame,
    groups: DataFrame,
    buckets: Sequence[dict[str, Any]],
    count_cols: Sequence[str],
) -> DataFrame:
    """Sum the partial ``count_cols`` per group and bucket, filling missing combinations with 0.

    ``groups`` contains only key columns and may have duplicates. Each bucket maps additional
    grouping columns to their values.
    """
    keys = [*groups.columns, *buckets[0]]
    all_groups = (
        groups.distinct() if groups.columns else groups.sparkSession.range(0, 1, 1, 1)
    )
    all_keys = all_groups.select(*groups.columns, inline(records(buckets)))
    return (
        partials.select(*keys, *count_cols)
        .unionByName(all_keys, allowMissingColumns=True)
        .groupBy(keys)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )


def match_counts(
    scored: DataFrame,
    groups: DataFrame,
    thresholds: Sequence[Threshold],
    score: str = "var",
) -> DataFrame:
    """Count the passing rows per group and ``tau`` as ``n``, including zero counts."""
    matches = explode_thresholds(scored, thresholds, score).withColumn("n", lit(1))
    return sum_partial_counts(
        matches, groups, [{"tau": threshold.tau} for threshold in thresholds], ["n"]
    )


def threshold_sweep(
    cohorts: Cohorts, thresholds: Sequence[Threshold], groups: DataFrame | None = None
) -> DataFrame:
    """Count each group's triples (``candidates``) and those that pass each threshold (``n``).

    Triples are scored once and counted within their tile. If all thresholds are upper bounds,
    large cohorts are pruned. ``groups`` lists the groups to report on and defaults to every group
    in the vector table.
    """
    buckets = [
        {"mode": threshold.mode, "tau": threshold.tau} for threshold in thresholds
    ]

    def count_matches(triples: Combinations) -> Rows:
        variances = triples.score()
        return [
            bucket
            | {
                "candidates": len(triples),
                "n": np.count_nonzero(threshold.passes(variances)),
            }
            for bucket, threshold in zip(buckets, thresholds)
        ]

    schema = f"mode string, {tau_field_ddl(t.tau for t in thresholds)}, candidates bigint, n bigint"
    if cohorts.crowded and all(threshold.mode != "above" for threshold in thresholds):
        pass_counts = cohorts.scan_flat(
            max(threshold.tau for threshold in thresholds), count_matches, schema
        )
        candidates = col("triples").cast("bigint").alias("candidates")
        totals = triple_count(cohorts).select(
            *cohorts.keys, candidates, inline(records(buckets))
        )
        partials = pass_counts.drop("candidates").unionByName(
            totals, allowMissingColumns=True
        )
    else:
        partials = cohorts.scan(count_matches, schema)
    groups = cohorts.vectors.select(cohorts.keys) if groups is None else groups
    return sum_partial_counts(partials, groups, buckets, ["candidates", "n"])


def triple_count(cohorts: Cohorts) -> DataFrame:
    """Count each cohort's ``vectors``, ``ids``, ``pairs`` and ``triples`` without enumerating them.

    Combinations with a duplicate id are subtracted using the inclusion-exclusion principle.
    """
    rows_per_id = col("count")
    num_vectors = col("vectors")
    cohort_stats = (
        cohorts.members.groupBy(*cohorts.cohort_keys, "id")
        .count()
        .groupBy(cohorts.cohort_keys)
        .agg(
            F.sum(rows_per_id).alias("vectors"),
            count("*").alias("ids"),
            F.sum(binomial_coefficient(rows_per_id, 2)).alias("twins"),
            F.sum(binomial_coefficient(rows_per_id, 3)).alias("triplets"),
        )
    )
    num_pairs = binomial_coefficient(num_vectors, 2) - col("twins")
    num_triples = (
        binomial_coefficient(num_vectors, 3)
        - col("twins") * (num_vectors - 2)
        + 2 * col("triplets")
    )
    counts = {
        "pairs": num_pairs.cast("bigint"),
        "triples": num_triples.cast(WIDE_INT_TYPE),
    }
    return cohort_stats.withColumns(counts).drop("twins", "triplets")


def sorted_matches(
    matches: DataFrame, keys: Sequence[str], separator: str = ""
) -> DataFrame:
    """Add ``triple_key`` (the concatenated ids) and ``seq`` (per-group row number by that key)."""
    keyed = matches.withColumn("triple_key", concat_ws(separator, *TRIPLE_IDS))
    return running_totals(
        keyed, keys, ["triple_key", "x_id", "y_id", "var"], {"seq": lit(1)}
    )


def preview_matches(
    matches: DataFrame, keys: Sequence[str], k: int = 10, score: str = "var"
) -> DataFrame:
    """Return each group's first ``k`` matches in deterministic id order, numbered by ``slot``."""
    return top_k(matches, keys, [*TRIPLE_IDS, score], k, rank="slot")


def prune_preview_candidates(
    matches: DataFrame, counts: DataFrame, keys: Sequence[str], k: int = 10
) -> DataFrame:
    """Drop matches that cannot be in their group's first ``k``, so the preview sorts fewer rows.

    ``counts`` holds the match count ``n`` per group and ``x_id``. Small groups are not pruned.
    """
    running_count = F.sum("n").over(Window.partitionBy(*keys).orderBy("x_id"))
    cutoffs = (
        counts.withColumn("shown", running_count - col("n") < k)
        .groupBy(*keys)
        .agg(
            expr("max(if(shown, x_id, NULL)) _last"),
            expr("sum(if(shown, 0, n)) spared"),
        )
        .filter(col("spared") >= _MIN_PRUNED_ROWS)
        .orderBy(desc("spared"), *keys)
        .limit(_MAX_PRUNED_GROUPS)
        .drop("spared")
    )
    with_cutoffs = matches.join(broadcast(cutoffs), list(keys), "left")
    return with_cutoffs.filter("(x_id > _last) IS NOT TRUE").select(matches.columns)


def preview_search(cohorts: Cohorts, taus: Sequence[float], k: int = 10) -> DataFrame:
    """Return `preview_matches` per group and inclusive ``tau``, with the total match count ``n``.

    Matches are counted and limited to ``k`` within each tile, so the full set is never emitted.
    """
    to_rows, schema = make_listing_reducer(cohorts.members, 3)

    def take_first_matches(matches: Combinations) -> Rows:
        matches = matches.sorted_by(np.zeros(len(matches)))
        variances = matches.score()
        indices_per_tau = [np.flatnonzero(variances <= tau) for tau in taus]
        preview_sizes = [min(len(idx), k) for idx in indices_per_tau]
        # Set the count only on the first row of each tau to avoid double counting in the sum.
        counts = [
            len(idx) * (i == 0) for idx in indices_per_tau for i in range(len(idx[:k]))
        ]
        first_matches = matches[np.concatenate([idx[:k] for idx in indices_per_tau])]
        return to_rows(first_matches) | {
            "tau": np.repeat(taus, preview_sizes),
            "n": counts,
        }

    keys = [*cohorts.keys, "tau"]
    schema = f"{schema}, {tau_field_ddl(taus)}, n bigint"
    partials = materialize(cohorts.scan_flat(max(taus), take_first_matches, schema))
    totals = partials.groupBy(keys).agg(F.sum("n").alias("n"))
    preview = preview_matches(partials.drop("n"), keys, k).join(
        totals.hint("merge"), keys
    )
    return preview.select(*keys, "slot", "n", *TRIPLE_IDS, "var")
