"""Greedily grow a flat triple into a larger group, one vector at a time."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    sort_array,
)

from evenkeel.functions.vectors import variance, vector_sum
from evenkeel.kernels import exact, measures
from evenkeel.kernels.tile import Rows, Tile
from evenkeel.operators import tiling
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup, salted_join
from evenkeel.operators.ordering import top_k
from evenkeel.operators.search import TRIPLE_IDS, flattest_under
from evenkeel.sources.folders import materialize

_GROWTH_SCHEMA = "id string, step int, var double"


def grow_groups(cohorts: Cohorts, tau: float, shortlist: int = 512) -> DataFrame:
    """Extend each group's lowest-variance triple, always adding the vector that minimizes variance.

    Returns each member's unique ``id``, its ``step`` (0 for the seed triple) and the ``var`` after
    that step, which never exceeds ``tau``. Ties are broken by the smallest ids.
    """
    groups = cohorts.small_tiles(3).map(
        lambda tile: _grow_single_tile(tile, tau), _GROWTH_SCHEMA
    )
    if cohorts.crowded:
        groups = groups.unionByName(_grow_large_cohorts(cohorts, tau, shortlist))
    groups = materialize(groups)
    seeds = (
        groups.filter("step = 0")
        .groupBy(*cohorts.cohort_keys, "var")
        .agg(sort_array(collect_list("id")).alias("ids"))
    )
    best_cohorts = top_k(seeds, cohorts.keys, ["var", "ids"], 1).select(
        cohorts.cohort_keys
    )
    return (
        Lookup(best_cohorts, cohorts.cohort_keys)
        .join(groups, "semi")
        .drop("vec_length")
    )


def _greedy_additions(
    load: np.ndarray, vectors: np.ndarray, tau: float, cutoff_score: float = math.inf
) -> Iterator[tuple[int, float]]:
    """Greedily add id-sorted ``vectors`` to ``load``, yielding each row index and new variance.

    ``cutoff_score`` is a lower bound on the variance from adding any vector outside ``vectors`` to
    the initial load. Expressed as a standard deviation, the bound drops by at most the standard
    deviation of the summed additions. Iteration stops once an excluded vector could be the best.
    """
    # All variances and covariances below are numerators over ``denominator``.
    (covariances,), denominator = measures.variance(np.vstack([vectors, load]))
    vector_vars = covariances.diagonal()[:-1]
    load_cov = covariances[-1, :-1]
    group_var = covariances[-1, -1]
    added_var = 0
    added_cov = np.zeros_like(load_cov)
    unused = np.arange(len(vectors))
    while len(unused):
        numerators = (
            group_var + vector_vars[unused] + 2 * (load_cov[unused] + added_cov[unused])
        )
        best_idx = np.argmin(numerators)
        row = unused[best_idx]
        score = exact.divide(numerators[[best_idx]], denominator)[0]
        required_cutoff = (math.sqrt(score) + math.sqrt(added_var / denominator)) ** 2
        if score > tau or (added_var and required_cutoff * (1 + 1e-9) >= cutoff_score):
            return
        yield row, score
        group_var = numerators[best_idx]
        added_var += vector_vars[row] + 2 * added_cov[row]
        added_cov = added_cov + covariances[row, :-1]
        unused = np.delete(unused, best_idx)


def _grow_single_tile(tile: Tile, tau: float) -> Iterator[Rows]:
    tile = Tile(tile.rows.sort_by("id"))
    best_per_chunk = (
        triples.first(1, triples.score()) for triples in tile.combinations()
    )
    seeds = [
        (best.score()[0], [rows[0] for rows in best.members]) for best in best_per_chunk
    ]
    score, seed = min(seeds, default=(math.inf, []))
    if score > tau:
        return
    remaining = np.delete(np.arange(len(tile)), seed)
    added = list(
        _greedy_additions(tile.vectors[seed].sum(axis=0), tile.vectors[remaining], tau)
    )
    yield {
        "id": tile.rows["id"].take(seed + [remaining[row] for row, _ in added]),
        "step": [0, 0, *range(len(added) + 1)],
        "var": [score] * 3 + [var_after for _, var_after in added],
    }


def _grow_large_cohorts(cohorts: Cohorts, tau: float, shortlist: int) -> DataFrame:
    """Grow in passes: Spark selects top-k candidates, then a task adds each provably best one."""
    keys = cohorts.cohort_keys
    num_tasks = cohorts.spark.sparkContext.defaultParallelism
    members = materialize(cohorts.crowded_members().select(*keys, "id", "vec"))
    seeds = flattest_under(
        Cohorts(members, cohorts.keys, cohorts.block_size), tau, 1, keys
    )
    seed_id = explode(array(*TRIPLE_IDS)).alias("id")
    groups = materialize(seeds.select(*keys, seed_id, lit(0).alias("step"), "var"))
    seed_vectors = collect_list("vec")
    loads = materialize(
        members.join(groups.hint("merge"), [*keys, "id"])
        .groupBy(*keys, "step")
        .agg(
            vector_sum(seed_vectors[0], seed_vectors[1], seed_vectors[2]).alias("load")
        )
    )
    while not loads.isEmpty():
        remaining = members.join(groups.hint("merge"), [*keys, "id"], "anti")
        scored = (
            salted_join(remaining, loads, keys)
            .withColumn("summed", vector_sum(col("load"), col("vec")))
            .withColumn("score", variance("summed"))
            .drop("summed")
        )
        tiles = tiling.single_tile_per_group(
            top_k(scored, keys, ["score", "id"], shortlist), keys, 1, num_tasks
        )
        schema = f"{_GROWTH_SCHEMA}, load array<bigint>"
        added = materialize(
            tiles.map(lambda tile: _grow_shortlist(tile, tau, shortlist), schema)
        )
        groups = materialize(groups.unionByName(added.drop("load")))
        loads = added.filter(isnotnull("load")).select(*keys, "step", "load")
    return groups


def _grow_shortlist(tile: Tile, tau: float, shortlist: int) -> Iterator[Rows]:
    """Yield the members added in one pass. Only the last row holds the updated ``load``."""
    tile = Tile(tile.rows.sort_by("id"))
    cutoff_score = tile.column("score").max() if len(tile) == shortlist else math.inf
    load = np.array(tile.shared("load"))
    if added := dict(_greedy_additions(load, tile.vectors, tau, cutoff_score)):
        rows = list(added)
        yield {
            "id": tile.rows["id"].take(rows),
            "step": tile.shared("step") + 1 + np.arange(len(rows)),
            "var": list(added.values()),
            "load": [None] * (len(rows) - 1) + [load + tile.vectors[rows].sum(axis=0)],
        }
