"""Predict whether matches found in the first half of the series persist in the second half."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, log1p

from evenkeel.kernels import exact, measures
from evenkeel.kernels.tile import Combinations, Rows
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.search import TRIPLE_IDS, TRIPLE_SCHEMA
from evenkeel.operators.stability import build_half_cohorts
from evenkeel.sources.folders import materialize

# Variance of the first half, variance of its most recent part, and the sum of member variances.
_FEATURE_COLUMNS = ("first_var", "recent_var", "own_var")


def predict_persistence(cohorts: Cohorts, tau: float, held_out: Column) -> DataFrame:
    """Score triples with ``first_var <= tau``, labelled by whether the match ``holds`` afterwards.

    ``probability`` comes from a logistic regression on first-half features only, trained on the
    rows that are not ``held_out``. If the training set is missing either class, no model is fitted
    and every triple gets the Laplace-smoothed positive rate.
    """
    examples = materialize(
        _first_half_matches(cohorts, tau).withColumn("held_out", held_out)
    )
    log_first, log_recent, log_own = (
        log1p(name) - np.log1p(tau) for name in _FEATURE_COLUMNS
    )
    features = array_to_vector(array(log_first, log_recent, log_own))
    examples = examples.withColumns(
        {"features": features, "label": col("holds").cast("double")}
    )

    train_df = examples.filter(~col("held_out"))
    positives, negatives = train_df.agg(
        count_if("holds"), count_if(~col("holds"))
    ).first()
    if positives and negatives:
        model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(train_df)
        positive_probability = vector_to_array("probability")[1]
        scored = model.transform(examples).withColumn(
            "probability", positive_probability
        )
    else:
        scored = examples.withColumn(
            "probability", lit((positives + 1) / (positives + negatives + 2))
        )
    columns = [
        *cohorts.keys,
        *TRIPLE_IDS,
        "first_var",
        "holds",
        "held_out",
        "probability",
    ]
    return scored.select(columns)


def _first_half_matches(cohorts: Cohorts, tau: float) -> DataFrame:
    """Find matches in the first half of each series. The second half is used only for the label."""

    def build_examples(matches: Combinations) -> Rows:
        return matches.labels() | {
            "first_var": matches.score(),
            "recent_var": matches.score(measures.second_half_variance),
            "own_var": sum(matches.each(matches.tile.derive(_own_variances))),
            "holds": matches.on("other").score() <= tau,
        }

    schema = ", ".join(
        [
            TRIPLE_SCHEMA,
            *(f"{name} double" for name in _FEATURE_COLUMNS),
            "holds boolean",
        ]
    )
    return build_half_cohorts(cohorts.members, cohorts).scan_flat(
        tau, build_examples, schema
    )


def _own_variances(vectors: np.ndarray) -> np.ndarray:
    return measures.row_variances(exact.centre(vectors))
