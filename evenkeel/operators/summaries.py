"""Count Sketch summaries that estimate variance within a relative error.

Count-Min's error grows with the square of the load, so it dominates the variance of a high, steady
load. Here each position is added to one counter with a random sign, and the mean's contribution is
subtracted before squaring, so the error is relative to the variance itself. See Charikar, Chen and
Farach-Colton, "Finding Frequent Items in Data Streams", ICALP 2002.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, sort_array, zip_with

from evenkeel.kernels import exact
from evenkeel.kernels.arrays import as_lists, per_length
from evenkeel.kernels.count_min import sum_into_buckets
from evenkeel.operators.requests import member_fields, usable_vectors, valid_requests

SUMMARY_SIZE = 256


def summarize(vectors: DataFrame, size: int = SUMMARY_SIZE, seed: int = 0) -> DataFrame:
    """Replace each usable ``vec`` with its ``vec_length`` and a ``summary`` of ``size`` counters.

    The estimates' relative standard error is at most ``sqrt(2 / size)``. Positions within each
    chunk of ``size`` map to distinct buckets, so estimates for shorter vectors are exact.
    """

    def compute_signed_counters(matrix: np.ndarray) -> pa.Array:
        length = matrix.shape[1]
        rng = np.random.default_rng([seed, length])
        permutations = [rng.permutation(size) for _ in range(0, length, size)]
        buckets = np.concatenate(permutations)[:length]
        signs = rng.choice([-1, 1], (1, length))
        centred = exact.centre(matrix)
        means = centred.mean(axis=1, keepdims=True)
        return as_lists(
            sum_into_buckets(centred * signs, buckets, size)
            - means * sum_into_buckets(signs, buckets, size)
        )

    @arrow_udf("array<double>")
    def summarize_udf(column: pa.Array) -> pa.Array:
        return per_length(column, compute_signed_counters)

    return (
        usable_vectors(vectors).withColumn("summary", summarize_udf("vec")).drop("vec")
    )


def estimate_from_summaries(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Replace each valid request's three ids with ``vec_length`` and estimated variance ``est``."""
    members = summaries.select(
        "vec_id", col("vec_id").alias("id"), "vec_length", "summary"
    )
    x, y, z = member_fields("summary")
    summed = zip_with(zip_with(x, y, lambda a, b: a + b), z, lambda a, b: a + b)
    sum_of_squares = aggregate(
        summed, lit(0.0), lambda acc, counter: acc + counter * counter
    )
    # Sum in id order so floating-point rounding does not depend on the order of a request's ids.
    ordered = valid_requests(requests, members).withColumn(
        "members", sort_array("members")
    )
    return ordered.withColumn("est", sum_of_squares / col("vec_length")).drop("members")
