"""Compute the periods in which each triple matched, from a store snapshot and its change feed."""

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    when,
)

from evenkeel.functions.vectors import is_valid_vector
from evenkeel.kernels.tile import Combinations, Rows
from evenkeel.operators.changes import as_changes
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup
from evenkeel.operators.ordering import running_totals, top_k
from evenkeel.operators.search import TRIPLE_IDS, make_listing_reducer
from evenkeel.operators.tiling import BLOCK_SIZE
from evenkeel.sources.folders import materialize

# Epoch size, in new versions per distinct id in the pool's history.
_VERSIONS_PER_ID = 2


def vector_versions(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each valid ``version`` of each vector with its ``[valid_from, valid_to)`` interval.

    A null ``valid_from`` denotes the store snapshot, which predates all changes; a null
    ``valid_to`` is open-ended. If a vector has several changes with the same timestamp, the one
    with the highest ``change_id`` is used.
    """
    events = as_changes(store).unionByName(changes)
    deduplicated = materialize(
        top_k(events, ["vec_id", "changed_at"], [desc("change_id")], 1)
    )
    starts = deduplicated.select("vec_id", col("changed_at").alias("valid_from"))
    starts = materialize(
        running_totals(starts, ["vec_id"], ["valid_from"], {"version": lit(1)})
    )
    ends = starts.selectExpr(
        "vec_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    intervals = starts.join(ends.hint("merge"), ["vec_id", "version"], "left").alias(
        "span"
    )
    valid_events = deduplicated.filter(~col("is_delete") & is_valid_vector()).alias(
        "event"
    )
    join_cond = expr("event.vec_id = span.vec_id AND changed_at <=> valid_from")
    return valid_events.join(intervals.hint("merge"), join_cond).select(
        "span.*", "pool_id", "vec"
    )


def match_periods(
    store: DataFrame, changes: DataFrame, tau: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each maximal contiguous period in which three ids matched within one pool.

    ``period`` numbers a triple's periods chronologically, and ``min_var`` and ``max_var`` aggregate
    over all vector versions in the period. Timestamps follow `vector_versions`. To avoid rerunning
    the search for every change, a pool's history is partitioned into epochs, and all versions valid
    at any point in an epoch are searched together.
    """
    versions = _explode_epochs(materialize(vector_versions(store, changes)))
    cohorts = Cohorts(materialize(versions), ["pool_id", "epoch"], block_size)
    listing_reducer, schema = make_listing_reducer(cohorts.members, 3)

    def intersect_intervals(matches: Combinations) -> Rows:
        tile = matches.tile
        members = np.stack(matches.members)
        starts = tile.column("opens")
        ends = tile.column("closes")
        max_start_idx = np.take_along_axis(
            members, starts[members].argmax(axis=0)[None], 0
        )[0]
        min_end_idx = np.take_along_axis(
            members, ends[members].argmin(axis=0)[None], 0
        )[0]
        mask = (starts[max_start_idx] < ends[min_end_idx]) & tile.column("is_new")[
            max_start_idx
        ]
        return listing_reducer(matches[mask]) | {
            "valid_from": tile.rows["valid_from"].take(max_start_idx[mask]),
            "valid_to": tile.rows["valid_to"].take(min_end_idx[mask]),
        }

    schema = f"{schema}, valid_from timestamp_ntz, valid_to timestamp_ntz"
    return _merge_adjacent_intervals(
        materialize(cohorts.scan_flat(tau, intersect_intervals, schema))
    )


def matches_at(periods: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return the rows of `match_periods` that are valid at ``as_of``, a timezone-naive datetime."""
    timestamp = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    return periods.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > timestamp))
    )


def _explode_epochs(versions: DataFrame) -> DataFrame:
    """Explode each version into one row per pool ``epoch`` it overlaps; ``is_new`` flags the first.

    ``opens`` and ``closes`` are the chronological ranks of its start and end among all interval
    endpoints in the pool.
    """
    endpoints_sql = """inline(array(
        struct(false AS is_never, valid_from AS time, 1 AS is_start),
        struct(valid_to IS NULL AS is_never, valid_to AS time, 0 AS is_start)))"""
    events = versions.selectExpr("pool_id", "vec_id", "version", endpoints_sql)
    order = ["is_never", "time", "is_start", "vec_id"]
    events = running_totals(
        events, ["pool_id"], order, {"at": lit(1), "begun": col("is_start")}
    )
    intervals = events.groupBy("vec_id", "version").agg(
        F.min("at").alias("opens"),
        F.max("at").alias("closes"),
        expr("min(begun) - 1 AS first"),
        expr("max(begun) - 1 AS last"),
    )
    epoch_size = (count_distinct("vec_id") * _VERSIONS_PER_ID).alias("span")
    epoch_sizes = Lookup(versions.groupBy("pool_id").agg(epoch_size), ["pool_id"])
    return (
        epoch_sizes.join(versions)
        .join(intervals.hint("merge"), ["vec_id", "version"])
        .withColumn("epoch", expr("explode(sequence(first div span, last div span))"))
        .withColumn("is_new", expr("epoch = first div span"))
        .withColumnRenamed("vec_id", "id")
        .drop("first", "last", "span")
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each triple's adjacent validity intervals into contiguous periods."""

    def null_if_unbounded(bound: Column, time_col: str) -> Column:
        return when(count(time_col) == count("*"), bound).alias(time_col)

    triple_keys = ["pool_id", *TRIPLE_IDS]
    ends = intervals.selectExpr(
        *triple_keys, "valid_to AS valid_from", "0 AS is_first"
    ).hint("merge")
    flagged = intervals.join(ends, [*triple_keys, "valid_from"], "left").fillna(
        1, ["is_first"]
    )
    increments = {"period": col("is_first")}
    numbered = running_totals(
        materialize(flagged), TRIPLE_IDS, ["valid_from"], increments
    )
    return numbered.groupBy(
        *triple_keys, col("period").cast("int").alias("period")
    ).agg(
        null_if_unbounded(F.min("valid_from"), "valid_from"),
        null_if_unbounded(F.max("valid_to"), "valid_to"),
        F.min("var").alias("min_var"),
        F.max("var").alias("max_var"),
    )
