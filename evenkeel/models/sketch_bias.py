"""A regression that corrects the upward bias of Count-Min variance estimates.

Most of the bias comes from the mean load of colliding positions, and the hashes determine how many
positions map to each counter. Subtracting that contribution gives one nearly unbiased estimate per
row. The model learns how to weight those estimates, which depends on the seasonality of the loads.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, log1p

from evenkeel.functions.vectors import variance
from evenkeel.kernels.arrays import as_lists, per_length
from evenkeel.kernels.count_min import CountMin
from evenkeel.kernels.measures import row_variances
from evenkeel.sources.folders import materialize


def predict_variances(
    vectors: DataFrame, held_out: Column, sketch: CountMin
) -> DataFrame:
    """Replace each valid ``vec`` with ``held_out``, ``var``, ``est`` and ``predicted``.

    The model is trained on the rows that are not held out, using only sketches and vector lengths.
    If no training row has a collision, there is no bias to learn and the baseline estimate is used.
    """
    other_columns = vectors.drop("vec").columns
    derived_columns = {
        "held_out": held_out,
        "var": variance(),
        "readings": _sketch_features("vec", sketch),
    }
    examples = vectors.withColumns(derived_columns).select(
        *other_columns, "held_out", "var", "readings.*"
    )
    model_columns = {
        "features": array_to_vector("gaps"),
        "label": log1p("var") - col("baseline"),
    }
    examples = materialize(examples).withColumns(model_columns)

    train_df = examples.filter("NOT held_out AND NOT lossless")
    if not train_df.isEmpty():
        model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        scored = model.transform(examples)
    else:
        scored = examples.withColumn("prediction", lit(0.0))
    predicted = expr(
        "expm1(greatest(baseline + if(lossless, 0, prediction), 0)) AS predicted"
    )
    return scored.select(*other_columns, "held_out", "var", "est", predicted)


def _sketch_features(vector_col: str, sketch: CountMin) -> Column:
    """Sketch each vector and compute its features with `_extract_sketch_features`."""

    @arrow_udf(
        "struct<est: double, lossless: boolean, baseline: double, gaps: array<double>>"
    )
    def sketch_features_udf(vectors: pa.Array) -> pa.Array:
        return per_length(
            vectors,
            lambda m: _extract_sketch_features(sketch.counters(m), m.shape[1], sketch),
        )

    return sketch_features_udf(vector_col)


def _extract_sketch_features(
    counters: np.ndarray, length: int, sketch: CountMin
) -> pa.Array:
    """Return the raw ``est``, a ``baseline`` for ``ln(1 + var)`` and deviations from it as ``gaps``.

    The baseline is the median of the per-row estimates. If a row has no collisions, the sketch is
    ``lossless`` and that row's estimate is used directly.
    """
    (bucket_sizes,) = sketch.counters(np.ones((1, length), dtype=np.int64))
    squares = (
        counters - bucket_sizes * counters.sum(axis=2, keepdims=True) / length
    ) ** 2
    estimates = np.log1p(squares.sum(axis=2) / length)
    normalized = np.log1p(
        (squares / np.maximum(bucket_sizes, 1)).sum(axis=2)
        / (bucket_sizes > 0).sum(axis=1)
    )
    max_bucket_sizes = bucket_sizes.max(axis=1)
    lossless = max_bucket_sizes.min() == 1
    baseline = (
        estimates[:, max_bucket_sizes.argmin()]
        if lossless
        else np.median(estimates, axis=1)
    )
    columns = {
        "est": np.min(
            [row_variances(row, length) for row in counters.swapaxes(0, 1)], axis=0
        ),
        "lossless": np.full(len(counters), lossless),
        "baseline": baseline,
        "gaps": as_lists(np.hstack([estimates, normalized]) - baseline[:, None]),
    }
    return pa.record_batch(columns).to_struct_array()
