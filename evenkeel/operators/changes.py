"""Change data capture (CDC) for whole vectors: inserts, updates, pool moves and deletes."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, desc, explode, lit, when

from evenkeel.kernels.tile import Combinations, Rows
from evenkeel.operators.cohorts import pool_cohorts
from evenkeel.operators.joins import Lookup
from evenkeel.operators.ordering import top_k
from evenkeel.operators.search import TRIPLE_IDS, make_listing_reducer
from evenkeel.operators.tiling import BLOCK_SIZE
from evenkeel.sources.folders import materialize

# Bit flags for `edition`: whether a vector version exists only before or only after the changes.
UNCHANGED, BEFORE, AFTER = 0, 1, 2


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per vector by ``changed_at``, breaking ties by highest ``change_id``.

    Deletes are kept as tombstones so that an older, late-arriving change cannot undo them.
    """
    newest_first = [desc("changed_at"), desc("change_id")]
    return top_k(changes, ["vec_id"], newest_first, 1).drop("place")


def as_changes(store: DataFrame) -> DataFrame:
    """Convert a store's rows to inserts that are ordered before every other change."""
    cdc_columns = {
        "change_id": lit(None).cast("bigint"),
        "changed_at": lit(None).cast("timestamp_ntz"),
        "is_delete": lit(False),
    }
    return store.withColumns(cdc_columns)


def matches_containing(
    matches: DataFrame, vector_ids: Lookup, pool_index: DataFrame
) -> DataFrame:
    """Return the matches containing any of ``vector_ids``, one row per matching member ``vec_id``.

    ``pool_index`` maps each ``vec_id`` to every ``pool_id`` it may belong to. A match never spans
    pools, so only the matches in those pools are read and exploded.
    """
    pools = (
        vector_ids.join(pool_index.select("vec_id", "pool_id"), "semi")
        .select("pool_id")
        .distinct()
    )
    candidates = Lookup(pools, ["pool_id"]).join(matches, "semi")
    return vector_ids.join(
        candidates.withColumn("vec_id", explode(array(*TRIPLE_IDS))), "semi"
    )


def changed_matches(
    versions: DataFrame, tau: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the matches that contain a changed vector, tagged with their version in ``edition``.

    ``versions`` is a store with an added ``edition`` column. Triples that mix before and after
    versions are excluded because their members never coexisted.
    """
    flagged = versions.withColumn("_changed", col("edition") != UNCHANGED)
    cohorts = pool_cohorts(flagged, block_size)
    list_matches, schema = make_listing_reducer(cohorts.members, 3)

    def list_single_version_matches(matches: Combinations) -> Rows:
        version_flags = reduce(
            np.bitwise_or, matches.each(matches.tile.column("edition"))
        )
        is_single_version = (version_flags == BEFORE) | (version_flags == AFTER)
        return list_matches(matches[is_single_version]) | {
            "edition": version_flags[is_single_version]
        }

    matches = cohorts.scan_flat(
        tau, list_single_version_matches, f"{schema}, edition int", fresh="_changed"
    )
    return matches.drop("vec_length")


def match_changes(
    store: DataFrame, changes: DataFrame, tau: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the matches added or removed by the changes, labelled in ``outcome``.

    Only affected pools are searched, in a single pass over both old and new vector versions.
    """
    latest = materialize(latest_changes(changes))
    superseded = Lookup(
        latest.select("vec_id", lit(BEFORE).alias("edition")), ["vec_id"]
    )
    upserts = latest.filter(~col("is_delete")).withColumn("edition", lit(AFTER))
    versions = superseded.join(store, "left").fillna(UNCHANGED, ["edition"])
    versions = versions.unionByName(upserts.select(versions.columns))
    affected_pools = (
        versions.filter(col("edition") != UNCHANGED).select("pool_id").distinct()
    )
    matches = changed_matches(
        Lookup(affected_pools, ["pool_id"]).join(versions, "semi"), tau, block_size
    )
    outcome = (
        when(col("edition") == AFTER, "added").otherwise("removed").alias("outcome")
    )
    return (
        matches.groupBy("pool_id", *TRIPLE_IDS)
        .agg(bit_or("edition").alias("edition"), F.min("var").alias("var"))
        .filter(col("edition").isin(BEFORE, AFTER))
        .select("pool_id", *TRIPLE_IDS, outcome, "var")
    )
