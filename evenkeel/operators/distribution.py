"""Exact histograms and percentiles of variance over all triples."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from evenkeel.kernels.tile import Combinations, Rows, Tile
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.joins import Lookup
from evenkeel.sources.folders import materialize

_BINS = 4096
_CHUNKS_PER_BATCH = 128


def variance_histogram(cohorts: Cohorts) -> DataFrame:
    """Count triples by length and ``bucket``, the smallest ``k >= 0`` with ``var <= 2**k``."""

    def count_by_bucket(triples: Combinations) -> Rows:
        mantissas, exponents = np.frexp(np.maximum(triples.score(), 1))
        counts = np.bincount(exponents - (mantissas == 0.5))
        return {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = cohorts.scan(count_by_bucket, "bucket int, n bigint")
    buckets = partial_counts.groupBy("vec_length", "bucket").agg(F.sum("n").alias("n"))
    cumulative_window = Window.partitionBy("vec_length").orderBy("bucket")
    return buckets.withColumn("cumulative", F.sum("n").over(cumulative_window))


def variance_percentiles(cohorts: Cohorts, percents: Sequence[int]) -> DataFrame:
    """Return each group's smallest threshold ``tau`` that at least ``percent`` of triples meet.

    ``n`` of the group's ``candidates`` have variance at most ``tau``. Individual scores are never
    shuffled: a group's percentile lies between the minimum and maximum of its per-tile percentiles,
    which resolves single-tile groups immediately. For the others, each additional scan narrows that
    range to one histogram bin.
    """
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must be from 1 to 100, not {percents}")
    ranges = materialize(_initial_ranges(cohorts, percents))
    while open_ranges := _open_ranges(ranges, cohorts.keys):
        narrowed = _narrow_ranges(cohorts, open_ranges)
        ranges = materialize(ranges.filter("low = high").unionByName(narrowed))
    return ranges.select(
        *cohorts.keys, "percent", "candidates", col("low").alias("tau"), "n"
    )


def _sorted_variance_batches(tile: Tile) -> Iterator[np.ndarray]:
    """Yield a tile's variances in sorted batches. A single-block tile fits in one batch."""
    scores = (triples.score() for triples in tile.combinations())
    return (
        np.sort(np.concatenate(part))
        for part in itertools.batched(scores, _CHUNKS_PER_BATCH)
    )


def _initial_ranges(cohorts: Cohorts, percents: Sequence[int]) -> DataFrame:
    def select_taus(tile: Tile) -> Iterator[Rows]:
        for variances in _sorted_variance_batches(tile):
            count = len(variances)
            taus = variances[[(count * percent - 1) // 100 for percent in percents]]
            match_counts = np.searchsorted(variances, taus, side="right")
            yield {
                "percent": list(percents),
                "candidates": count,
                "tau": taus,
                "n": match_counts,
            }

    return (
        cohorts.map_tiles(
            3, select_taus, "percent int, candidates bigint, tau double, n bigint"
        )
        .groupBy(*cohorts.keys, "percent")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("tau").alias("low"),
            F.max("tau").alias("high"),
            F.sum("n").alias("n"),
        )
    )


def _open_ranges(ranges: DataFrame, keys: list[str]) -> Lookup:
    range_list = collect_list(struct("percent", "low", "high")).alias("ranges")
    per_group = ranges.filter("low < high").groupBy(keys).agg(range_list)
    return Lookup(per_group.filter("size(ranges) > 0"), keys)


def _bin_counts(tile: Tile) -> Iterator[Rows]:
    """Yield partial histograms for each unresolved range, with underflow and overflow bins."""
    for variances in _sorted_variance_batches(tile):
        for bounds in tile.shared("ranges"):
            low, high = bounds["low"], bounds["high"]
            inner_edges = np.minimum(np.linspace(low, high, _BINS), high)
            edges = np.concatenate(
                [[-np.inf], inner_edges, [np.nextafter(high, np.inf), np.inf]]
            )
            offsets = np.searchsorted(variances, edges)
            nonempty_bins = np.flatnonzero(np.diff(offsets))
            start = offsets[nonempty_bins]
            end = offsets[nonempty_bins + 1]
            bin_stats = {
                "low": variances[start],
                "high": variances[end - 1],
                "size": end - start,
            }
            yield {"percent": bounds["percent"], "bin": nonempty_bins} | bin_stats


def _narrow_ranges(cohorts: Cohorts, open_ranges: Lookup) -> DataFrame:
    """Narrow each unresolved range to the min and max of the bin containing its percentile."""
    unresolved = Cohorts(
        open_ranges.join(cohorts.vectors), cohorts.keys, cohorts.block_size
    )
    histogram_window = Window.partitionBy(*cohorts.keys, "percent")
    target_rank = expr("(candidates * percent + 99) div 100")
    schema = "percent int, bin int, low double, high double, size bigint"
    return (
        unresolved.map_tiles(3, _bin_counts, schema)
        .groupBy(*cohorts.keys, "percent", "bin")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("size").alias("size"),
        )
        .withColumn("n", F.sum("size").over(histogram_window.orderBy("bin")))
        .withColumn("candidates", F.sum("size").over(histogram_window))
        .filter((col("n") >= target_rank) & (col("n") - col("size") < target_rank))
        .drop("bin", "size")
    )
