"""Plans that analyze the main file, where any vectors of equal length can be combined."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import (
    graphs,
    high_recall,
    reports,
    sampling,
    search,
    validation,
)
from evenkeel.operators.cohorts import Cohorts
from evenkeel.plans import inputs
from evenkeel.thresholds import FLAT_TAU


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs and whether their vectors differ."""
    return validation.duplicate_ids(inputs.read_main_vectors(spark, data_dir))


def candidate_triple_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs and triples per vector length."""
    return reports.triple_count(Cohorts(inputs.read_main_vectors(spark, data_dir)))


def flat_triple_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all flat (low-variance) triples using exact search."""
    return search.flat_triples(inputs.load_main_cohorts(spark, data_dir), FLAT_TAU)


def high_recall_triple_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all flat triples, with their line numbers. Scales to millions of lines."""
    return high_recall.high_recall_flat_triples(
        inputs.load_main_cohorts(spark, data_dir), FLAT_TAU
    )


def flattest_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 triples with the lowest variance."""
    return search.flattest_triples(inputs.load_main_cohorts(spark, data_dir), 100)


def offsetting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vector pairs whose sum has a variance of at most ``FLAT_TAU``."""
    return search.flat_pairs(
        inputs.load_main_cohorts(spark, data_dir), FLAT_TAU, ("line", "id")
    )


def approx_variance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate variance percentiles across all triples to guide threshold selection."""
    percentiles = (1, 10, 25, 50, 75, 90, 99)
    return sampling.approx_quantiles(
        inputs.load_main_cohorts(spark, data_dir), percentiles
    )


def greedy_disjoint_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select flat triples with disjoint IDs for placement, lowest variance first."""
    return graphs.disjoint_triples(flat_triple_search(spark, data_dir))


def match_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of IDs linked by flat triples. Each can be planned independently."""
    return graphs.match_components(flat_triple_search(spark, data_dir))
