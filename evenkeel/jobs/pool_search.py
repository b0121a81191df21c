"""A resumable job that searches each pool using its own threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    percentile_approx,
    size,
    when,
)

from evenkeel.functions.vectors import is_valid_vector
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup
from evenkeel.operators.search import TRIPLE_SCHEMA, flat_triples
from evenkeel.session import run_concurrently
from evenkeel.sources.folders import materialize
from evenkeel.sources.journal import Journal, Table
from evenkeel.thresholds import FLAT_TAU

MATCHES = Table("matches", f"pool_id bigint, {TRIPLE_SCHEMA}, tau int, var double")
COMPLETED_POOLS = Table("finished_pools", "pool_id bigint, tau int")
INVALID_VECTORS = Table(
    "unusable_vectors", "pool_id bigint, vec_id string, reason string"
)


def search_pools(
    store: DataFrame,
    pools: DataFrame,
    journal: Journal,
    slices: int = 16,
    stop_after: int | None = None,
    default_tau: int = FLAT_TAU,
) -> DataFrame:
    """Search the pools not yet marked complete in the journal and return all committed matches.

    The work is split into ``slices`` ranges of pool ids, which allows Parquet pruning. Each commits
    its matches, pools and invalid vectors atomically, so an interruption loses at most one slice.
    ``stop_after`` ends the run after that many slices, to fit it into a time window.
    """
    pending_pools = materialize(
        store.select("pool_id")
        .distinct()
        .join(journal.read(COMPLETED_POOLS), "pool_id", "anti")
        .join(pools, "pool_id", "left")
        .select("pool_id", coalesce("tau", lit(default_tau)).alias("tau"))
    )
    quantiles = [(index + 1) / slices for index in range(slices)]
    upper_bounds, start_id, max_id = pending_pools.agg(
        percentile_approx("pool_id", quantiles), F.min("pool_id"), F.max("pool_id")
    ).first()
    for end_id in sorted({*upper_bounds[:-1], max_id} if upper_bounds else ())[
        :stop_after
    ]:
        in_slice = col("pool_id").between(start_id, end_id)
        _search_slice(store.filter(in_slice), pending_pools.filter(in_slice), journal)
        start_id = end_id + 1
    return journal.read(MATCHES)


def _search_slice(store: DataFrame, pools: DataFrame, journal: Journal) -> None:
    vectors = Lookup(pools, ["pool_id"]).join(store)
    cohorts = Cohorts(vectors.withColumnRenamed("vec_id", "id"), ["pool_id", "tau"])
    reason = when(isnull("vec"), "null").when(size("vec") == 0, "empty")
    invalid_vectors = vectors.filter(~is_valid_vector()).withColumn(
        "reason", reason.otherwise("null_element")
    )
    with journal.batch() as batch:
        run_concurrently(
            store.sparkSession,
            lambda: batch.append(MATCHES, flat_triples(cohorts, "tau")),
            lambda: batch.append(COMPLETED_POOLS, pools),
            lambda: batch.append(INVALID_VECTORS, invalid_vectors),
        )
