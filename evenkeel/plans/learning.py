"""Plans that fit models to the stored vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.kernels.count_min import DEFAULT_SKETCH
from evenkeel.models import forecast, hash_tuning, persistence, shapes, sketch_bias
from evenkeel.operators.cohorts import pool_cohorts
from evenkeel.operators.requests import triple_vector_sum
from evenkeel.plans import inputs
from evenkeel.sources.folders import materialize, resolve_output_folder
from evenkeel.sources.tables import repartition_small_scan
from evenkeel.thresholds import FLAT_TAU


def shape_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group daily shapes into eight clusters, write the centroids and return the assignments."""
    shapes_df = shapes.daily_shapes(inputs.store(spark, data_dir).drop("pool_id"))
    assignments_df, centroids_df = shapes.cluster_shapes(shapes_df, 8)
    resolve_output_folder(spark, output).write(centroids_df)
    return assignments_df


def principal_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four principal components of the vectors' daily shapes."""
    shapes_df = shapes.daily_shapes(inputs.store(spark, data_dir).select("vec"))
    return shapes.principal_shapes(shapes_df, 4)


def sketch_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid request's variance from its sketch, holding out every fifth request."""
    loads_df = triple_vector_sum(
        inputs.requests(spark, data_dir), inputs.store(spark, data_dir)
    )
    return sketch_bias.predict_variances(
        loads_df, col("request_id") % 5 == 0, DEFAULT_SKETCH
    )


def match_persistence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each first-half match persists, holding out every third pool."""
    is_holdout = col("pool_id") % 3 == 0
    return persistence.predict_persistence(
        inputs.pools(spark, data_dir), FLAT_TAU, is_holdout
    )


def tuned_sketch_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hash coefficients to estimate stored vector variances better than the standard hashes."""
    vectors_df = repartition_small_scan(inputs.store(spark, data_dir), "pool_id")
    return hash_tuning.tune_hashes(vectors_df, DEFAULT_SKETCH)


def forecast_triple_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the triples in each pool that are forecast to be flat next week."""
    forecasts_df = materialize(
        forecast.forecast_next_week(inputs.store(spark, data_dir))
    )
    return forecast.search_forecasts(pool_cohorts(forecasts_df), FLAT_TAU)
