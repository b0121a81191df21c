"""Estimate the distribution of variance from a random sample of all triples.

Shuffling three vectors for every sampled triple would cost more than the input itself. Instead,
each cohort is randomly partitioned into blocks and triples are sampled within each block. A block
is a uniform sample of its cohort, so its triples are uniform too. The draws are split across all
blocks, and the standard error of any proportion stays near 0.001 regardless of cohort size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from evenkeel.functions.columns import records
from evenkeel.kernels.tile import Combinations, Rows, Tile
from evenkeel.operators import tiling
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup, row_hash
from evenkeel.operators.ordering import running_totals
from evenkeel.sources.folders import materialize

# Keeps every proportion within _ERROR with probability 1 - _RISK (Dvoretzky et al., 1956).
_ERROR, _RISK = 0.003, 0.001
SAMPLE_DRAWS = math.ceil(math.log(2 / _RISK) / (2 * _ERROR**2))
_BLOCK_SIZE = 512
# Partition a cohort repeatedly until it yields this many blocks, to cover enough distinct pairs.
_MIN_BLOCKS = 16


def sample_variances(
    cohorts: Cohorts, draws: int = SAMPLE_DRAWS, seed: int = 0
) -> DataFrame:
    """Sample about ``draws`` triples per cohort, aggregated into rows of ``var`` and ``weight``.

    ``weight`` is the number of triples the row represents, and ``size`` is the cohort size.
    """
    block_count = ceil(col("size") / _BLOCK_SIZE)
    layout = cohorts.sizes().filter("size >= 3").withColumn("block_count", block_count)
    num_rounds = expr(f"if(block_count = 1, 1, ceil({_MIN_BLOCKS} / block_count))")
    block_id = pmod(
        xxhash64(row_hash(cohorts.members), "deal", lit(seed)), "block_count"
    )
    block_members = (
        Lookup(layout, cohorts.cohort_keys)
        .join(cohorts.members)
        .withColumn("deal", explode(sequence(lit(0), num_rounds - 1)))
        .withColumn("sample", col("deal") * col("block_count") + block_id)
        .withColumn("dealt", col("size") * num_rounds)
    )

    def sample_tile(tile: Tile) -> Iterator[Rows]:
        fraction = len(tile) / tile.shared("dealt")
        rng = np.random.default_rng([seed, tile.shared("sample")])
        variances, num_drawn = _block_variances(tile, math.ceil(draws * fraction), rng)
        if num_drawn:
            variances, counts = np.unique(variances, return_counts=True)
            tile_weight = math.comb(tile.shared("size"), 3) * fraction
            yield {"var": variances, "weight": counts * (tile_weight / num_drawn)}

    num_tasks = tiling.shuffle_partitions(cohorts.spark)
    tiles = tiling.single_tile_per_group(
        block_members, [*cohorts.cohort_keys, "sample"], 3, num_tasks
    )
    return tiles.map(sample_tile, "size bigint, var double, weight double").drop(
        "sample"
    )


def _block_variances(
    tile: Tile, draws: int, rng: np.random.Generator
) -> tuple[np.ndarray, int]:
    """Return the variances of randomly sampled triples and the number of draws made.

    Sampling is stratified: the block's triples are indexed, and one is drawn from each of up to
    ``draws`` equal ranges. Triples with a duplicate id count as draws but are not scored.
    """
    num_triples = math.comb(len(tile), 3)
    draws = min(draws, num_triples)
    triple_indices = (
        np.arange(draws) * num_triples + rng.integers(num_triples, size=draws)
    ) // max(draws, 1)
    # Input row order is nondeterministic, so sample in id order to keep reruns reproducible.
    id_order = np.lexsort([tile.vectors.sum(axis=1), tile.ranks])
    members = []
    for size in (3, 2, 1):
        offsets = np.array([math.comb(row, size) for row in range(len(tile))])
        row_indices = np.searchsorted(offsets, triple_indices, side="right") - 1
        triple_indices = triple_indices - offsets[row_indices]
        members.append(id_order[row_indices])
    return Combinations(tile, members).with_different_ids().score(), draws


def approx_match_shares(
    cohorts: Cohorts, taus: Sequence[float], draws: int = SAMPLE_DRAWS
) -> DataFrame:
    """Estimate, per cohort and ``tau``, the ``share`` of triples with variance at most ``tau``."""
    sample = sample_variances(cohorts, draws)
    # Integer weights make the sums order-independent, so the share is monotonic in tau.
    weight = ceil(col("weight") / F.pow("size", 3) * 2**52)
    shares = records(
        {
            "tau": tau,
            "share": F.sum(weight * (col("var") <= tau).cast("int")) / F.sum(weight),
        }
        for tau in taus
    )
    return (
        sample.groupBy(*cohorts.cohort_keys, col("size").alias("vectors"))
        .agg(shares.alias("shares"))
        .select("*", inline("shares"))
        .select(*cohorts.cohort_keys, "tau", "vectors", "share")
    )


def approx_quantiles(
    cohorts: Cohorts, percents: Sequence[int], draws: int = SAMPLE_DRAWS
) -> DataFrame:
    """Estimate the variance ``quantile`` for each ``percent`` across all cohorts combined."""
    sample = materialize(sample_variances(cohorts, draws).select("var", "weight"))
    total = sample.agg(zeroifnull(F.sum("weight"))).first()[0]
    ranked = running_totals(sample, [], ["var"], {"covered": col("weight")})
    quantiles = records(
        {
            "percent": p,
            "quantile": F.min(when(ranked.covered >= total * p / 100, ranked["var"])),
        }
        for p in percents
    )
    return ranked.agg(quantiles.alias("quantiles")).select(inline("quantiles"))
