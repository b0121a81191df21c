"""Plans that build, query and evaluate sketches of the stored vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min

from evenkeel.jobs.sketch_store import search_sketches
from evenkeel.kernels.count_min import (
    DEFAULT_SKETCH,
    STANDARD_SKETCHES,
    CountMin,
    independent_hashes,
)
from evenkeel.operators import (
    sketch_accuracy,
    sketch_search,
    sketches,
    summaries,
    updates,
)
from evenkeel.operators.cohorts import SketchCohorts, pool_cohorts
from evenkeel.operators.search import TRIPLE_IDS
from evenkeel.plans import inputs
from evenkeel.sources.folders import materialize, resolve_output_folder
from evenkeel.sources.tables import repartition_small_scan, read_table
from evenkeel.thresholds import CALM_THRESHOLDS, VOLATILE_THRESHOLDS

_DEPTH_SIX_SKETCH = CountMin(eps=0.01, delta=0.005)
_ERROR_BOUNDED_SKETCH = CountMin(eps=0.01, delta=0.1, hashes=independent_hashes(3))
_VOLATILE_TAU, _VERY_VOLATILE_TAU = (threshold.tau for threshold in VOLATILE_THRESHOLDS)


def sketch_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch of every valid vector and return the sketch rows as text."""
    stored_df = resolve_output_folder(spark, output).write(
        _build_store_sketches(spark, data_dir)
    )
    return sketches.sketch_rows_as_text(stored_df.select("vec_id", "sketch"))


def sketch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sketches of the three vectors in each valid request."""
    sketches_df = materialize(_build_store_sketches(spark, data_dir, packed=True))
    merged_df = sketches.sketch_merge(
        _read_request_triples(spark, data_dir), sketches_df
    )
    return sketches.sketch_rows_as_text(merged_df.select("request_id", "sketch"))


def sketch_second_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vector's sum of squares at sketch depths 1 to 6."""
    return sketches.sketch_second_moment(
        _vectors(spark, data_dir).drop("pool_id"), _DEPTH_SIX_SKETCH
    )


def sketch_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vector's variance at the standard sketch sizes."""
    return sketches.sketch_variance(
        _vectors(spark, data_dir).drop("pool_id"), STANDARD_SKETCHES
    )


def sketch_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sketch sparsity per pool at the standard sketch sizes."""
    cohorts = pool_cohorts(_vectors(spark, data_dir))
    return sketches.sketch_sparsity(cohorts, STANDARD_SKETCHES).drop("candidates")


def sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the variance of the combined load per pool, per site and overall."""
    sketches_df = _build_store_sketches(spark, data_dir, packed=True)
    return sketches.sketch_rollup(sketches_df, read_table(spark, data_dir, "pools"))


def sketch_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each standard hash's uniformity and how often it yields the minimum estimate."""
    return sketches.hash_audit(_vectors(spark, data_dir), STANDARD_SKETCHES)


def sketch_pair_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the inner product and covariance of every pair in each pool."""
    return sketch_search.sketch_pair_covariances(
        inputs.pools(spark, data_dir), DEFAULT_SKETCH
    )


def sketch_filter_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefilter very volatile triples by sketch estimate, then verify each candidate exactly."""
    cohorts = inputs.pools(spark, data_dir)
    return sketch_search.filter_and_verify(cohorts, _VERY_VOLATILE_TAU, DEFAULT_SKETCH)


def adaptive_sketch_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how progressively wider sketches prune each pool's volatile candidates."""
    cohorts = inputs.pools(spark, data_dir)
    return sketch_search.refine_adaptively(cohorts, _VOLATILE_TAU, STANDARD_SKETCHES)


def guaranteed_sketch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volatile triples of non-negative vectors using error-bounded sketches."""
    vectors_df = _rename_vec_id_to_id(_vectors(spark, data_dir)).filter(
        array_min("vec") >= 0
    )
    sketches_df = materialize(
        sketches.sketch_build(vectors_df, _ERROR_BOUNDED_SKETCH, trimmed=True)
    )
    cohorts = SketchCohorts(sketches_df, ["pool_id"])
    return sketch_search.approx_search_above(
        cohorts, _VOLATILE_TAU, _ERROR_BOUNDED_SKETCH
    ).drop("eps")


def stored_sketch_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build sketches once, then run all approximate searches using only the stored sketches."""
    folder = resolve_output_folder(spark, output)
    vectors_df = _vectors(spark, data_dir)
    sketches_df = sketches.sketch_build(
        _rename_vec_id_to_id(vectors_df), *STANDARD_SKETCHES, trimmed=True, packed=True
    )
    search_grid = [sketch_search.SEARCH_BELOW, sketch_search.SEARCH_ABOVE]
    stored_df = (folder / "sketches").write(sketches_df)
    return search_sketches(stored_df, ["pool_id"], search_grid, folder).drop("delta")


def sketch_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sketch search's precision and recall per sketch size and threshold."""
    cohorts = inputs.pools(spark, data_dir)
    return sketch_accuracy.precision_recall(
        cohorts, STANDARD_SKETCHES, CALM_THRESHOLDS + VOLATILE_THRESHOLDS
    )


def sketch_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the estimation error across all triples per vector length and sketch size."""
    return sketch_accuracy.error_profile(
        inputs.pools(spark, data_dir), STANDARD_SKETCHES
    )


def sketch_size_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the smallest sketch that misclassifies the fewest triples in each pool."""
    cohorts = inputs.pools(spark, data_dir)
    return sketch_accuracy.choose_sketch_size(
        cohorts, STANDARD_SKETCHES, CALM_THRESHOLDS + VOLATILE_THRESHOLDS
    )


def compact_summary_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valid request's variance from compact summaries, with bounded relative error."""
    summaries_df = summaries.summarize(inputs.store(spark, data_dir))
    return summaries.estimate_from_summaries(
        _read_request_triples(spark, data_dir), summaries_df
    )


def sketch_peak_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: positions that receive at least 5% of a vector's incoming load."""
    return updates.peak_positions(
        read_table(spark, data_dir, "vector_updates"), 5, _ERROR_BOUNDED_SKETCH
    )


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(inputs.store(spark, data_dir), "pool_id")


def _rename_vec_id_to_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("vec_id", "id")


def _build_store_sketches(
    spark: SparkSession, data_dir: str, packed: bool = False
) -> DataFrame:
    return sketches.sketch_build(
        _vectors(spark, data_dir), DEFAULT_SKETCH, packed=packed
    )


def _read_request_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.requests(spark, data_dir).select("request_id", *TRIPLE_IDS)
