"""Plans for exact searches and analyses within the vector store's pools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.jobs.pool_search import search_pools
from evenkeel.jobs.score_store import ScoreStore
from evenkeel.operators import (
    distribution,
    partners,
    reports,
    sampling,
    search,
    stability,
)
from evenkeel.operators.assignment import assign_triples
from evenkeel.operators.changes import match_changes
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.growth import grow_groups
from evenkeel.operators.history import match_periods
from evenkeel.plans import inputs
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.tables import read_table
from evenkeel.thresholds import (
    CALM_THRESHOLDS,
    FLAT_THRESHOLDS,
    FLAT_TAU,
    VOLATILE_THRESHOLDS,
    get_loosest_threshold,
)

# Larger groups and cross-pool searches have far more combinations, so use a stricter threshold.
_TIGHT_TAU = 50


def ordered_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance, correlation and combined variance of every pair in each pool."""
    return search.ordered_pairs(inputs.pools(spark, data_dir))


def ordered_triple_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each pool's triple scores so new thresholds can be applied without another search."""
    scores_df = search.ordered_triples(inputs.pools(spark, data_dir))
    return resolve_output_folder(spark, output).write(scores_df)


def stored_score_refilter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the flat and volatile triples once, then filter them by each threshold."""
    folder = resolve_output_folder(spark, output)
    volatile_tau = get_loosest_threshold(VOLATILE_THRESHOLDS).tau
    score_store = ScoreStore.build(
        inputs.pools(spark, data_dir), folder, "store", FLAT_TAU, volatile_tau
    )
    return score_store.answer(
        FLAT_THRESHOLDS + CALM_THRESHOLDS + VOLATILE_THRESHOLDS, folder / "counts"
    )


def resumable_pool_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search each pool at its own threshold, stopping halfway and resuming from the journal."""
    vectors_df = inputs.store(spark, data_dir)
    pools_df = read_table(spark, data_dir, "pools")
    journal = inputs.journal(spark, output)
    search_pools(vectors_df, pools_df, journal, slices=2, stop_after=1)
    return search_pools(vectors_df, pools_df, journal, slices=1)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching triples per pool and standard threshold."""
    return reports.threshold_sweep(
        inputs.pools(spark, data_dir),
        FLAT_THRESHOLDS + CALM_THRESHOLDS + VOLATILE_THRESHOLDS,
    )


def exact_search_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triples strictly below the calm threshold, as ground truth for the sketch search."""
    return search.triple_search(
        inputs.pools(spark, data_dir), get_loosest_threshold(CALM_THRESHOLDS)
    )


def exact_search_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-variance triples and the highest threshold each one exceeds."""
    matches_df = search.triple_search(
        inputs.pools(spark, data_dir), get_loosest_threshold(VOLATILE_THRESHOLDS)
    )
    return matches_df.withColumn("tau", reports.tightest_tau(VOLATILE_THRESHOLDS))


def preview_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten matches by ID and the total match count per pool and threshold."""
    return reports.preview_search(
        inputs.pools(spark, data_dir), [threshold.tau for threshold in FLAT_THRESHOLDS]
    )


def most_volatile_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten triples with the highest variance in each pool."""
    return search.most_volatile_triples(inputs.pools(spark, data_dir), 10)


def quadruple_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of four vectors whose sum has a variance of at most ``_TIGHT_TAU``."""
    return search.flat_quadruples(inputs.pools(spark, data_dir), _TIGHT_TAU)


def cross_pool_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triples that span multiple pools in a site, with variance at most ``_TIGHT_TAU``."""
    vectors_df = inputs.store(spark, data_dir)
    pools_df = read_table(spark, data_dir, "pools")
    return search.cross_pool_triples(vectors_df, pools_df, _TIGHT_TAU)


def match_changes_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches added or removed by merging the change feed."""
    changes_df = read_table(spark, data_dir, "vector_changes")
    return match_changes(inputs.store(spark, data_dir), changes_df, FLAT_TAU)


def match_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each match's validity periods for point-in-time queries with `matches_at`."""
    changes_df = read_table(spark, data_dir, "vector_changes")
    periods_df = match_periods(inputs.store(spark, data_dir), changes_df, FLAT_TAU)
    sorted_df = periods_df.sortWithinPartitions("valid_from")
    return (resolve_output_folder(spark, output) / "periods").write(sorted_df)


def best_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two partners that form the lowest-variance triple with each vector."""
    return _rename_id_to_vec_id(partners.best_partners(inputs.pools(spark, data_dir)))


def match_counts_per_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate triples, matches and distinct partners for each vector."""
    return _rename_id_to_vec_id(
        partners.match_counts_per_vector(inputs.pools(spark, data_dir), FLAT_TAU)
    )


def greedy_group_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily add vectors to each pool's lowest-variance triple while the group stays flat."""
    return _rename_id_to_vec_id(grow_groups(inputs.pools(spark, data_dir), FLAT_TAU))


def balanced_triple_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pool's vectors to triples so that no swap improves the assignment."""
    return _rename_id_to_vec_id(assign_triples(inputs.pools(spark, data_dir)))


def triple_variance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of triple variances across all pools, using power-of-two buckets."""
    return distribution.variance_histogram(inputs.pools(spark, data_dir))


def threshold_for_match_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest thresholds at which 1%, 10% and 50% of each pool's triples match."""
    return distribution.variance_percentiles(inputs.pools(spark, data_dir), (1, 10, 50))


def approx_match_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of triples under each threshold, ignoring pool boundaries."""
    global_cohorts = Cohorts(
        inputs.store(spark, data_dir).selectExpr("vec_id AS id", "vec")
    )
    return sampling.approx_match_shares(
        global_cohorts,
        [threshold.tau for threshold in FLAT_THRESHOLDS + VOLATILE_THRESHOLDS],
    )


def match_window_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each match is flat in every daily window and report its highest-variance day."""
    return stability.window_stability(
        inputs.pools(spark, data_dir), FLAT_TAU, window=24
    )


def match_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triples that match in both halves of the series and those that match in only one."""
    return stability.backtest(
        inputs.pools(spark, data_dir), [threshold.tau for threshold in FLAT_THRESHOLDS]
    )


def resolution_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search on hourly, four-hourly and daily means."""
    sweep_df = stability.resolution_sweep(
        inputs.pools(spark, data_dir), FLAT_TAU, (1, 4, 24)
    )
    return sweep_df.withColumnRenamed("run", "block")


def _rename_id_to_vec_id(df: DataFrame) -> DataFrame:
    return df.select(col("id").alias("vec_id"), *df.drop("id").columns)
