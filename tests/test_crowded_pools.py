"""Tests that partitioning pools into many tiles does not change the results."""

import pytest

from evenkeel.kernels.count_min import STANDARD_SKETCHES
from evenkeel.operators import (
    changes,
    search,
    sketch_search,
    stability,
)
from evenkeel.operators.cohorts import pool_cohorts
from evenkeel.plans import pools_sql
from evenkeel.sources.tables import read_table
from evenkeel.thresholds import CALM_THRESHOLDS, FLAT_THRESHOLDS, VOLATILE_THRESHOLDS
from tests.compare import assert_rows, run_sql
from tests.samples import make_offsetting_vectors, table

BLOCK_SIZE = 5
SKETCHES_AND_THRESHOLDS = [STANDARD_SKETCHES, CALM_THRESHOLDS + VOLATILE_THRESHOLDS]


def test_backtest_on_tiled_pools_matches_reference_sql(spark, awkward_dir):
    cohorts = pool_cohorts(read_table(spark, awkward_dir, "pool_vectors"), block_size=2)
    assert cohorts.split()[1] is not None
    counts_df = stability.backtest(
        cohorts, [threshold.tau for threshold in FLAT_THRESHOLDS]
    )
    assert_rows(counts_df, run_sql(pools_sql.MATCH_BACKTEST, awkward_dir)[1])


def test_tile_size_is_bounded_for_skewed_pool(spark):
    vectors = make_offsetting_vectors(600, 4, seed=1)
    rows = [(f"v{n}", n // 30 if n % 3 else -1, vec) for n, vec in enumerate(vectors)]
    cohorts = pool_cohorts(table(spark, rows, "pool_vectors"), block_size=25)
    sizes_df = cohorts.map_tiles(3, lambda tile: [{"size": len(tile)}], "size int")
    skewed_tile_sizes = [row["size"] for row in sizes_df.collect() if row.pool_id == -1]
    assert len(skewed_tile_sizes) == 120 and max(skewed_tile_sizes) < 4 * 25
