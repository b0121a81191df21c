"""Find the delays that minimize the variance of each requested triple's combined load."""

import itertools

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    when,
)

from evenkeel.kernels import exact
from evenkeel.kernels.arrays import per_length
from evenkeel.operators.requests import usable_vectors, valid_requests
from evenkeel.operators.search import TRIPLE_IDS
from evenkeel.thresholds import FLAT_TAU

MAX_DELAY = 23

_PLAN_SCHEMA = (
    "struct<x_delay: int, y_delay: int, z_delay: int, var_before: double, var: double>"
)
_REQUEST_BATCH_SIZE = 64


def plan_delays(
    requests: DataFrame,
    store: DataFrame,
    max_delay: int = MAX_DELAY,
    default_tau: int = FLAT_TAU,
) -> DataFrame:
    """For each valid request, find the member delays that minimize the ``var`` of their sum.

    A delay is a circular right shift of a vector. Ties are broken by the smallest total delay, then
    by the smallest x and y delays. ``status`` is "accepted" if the undelayed variance
    ``var_before`` is within the request's threshold, "delayed" if only ``var`` is, and "refused"
    otherwise.
    """
    # Only relative delays matter, so the optimal plan always has a member with zero delay.
    delay_pairs = itertools.product(range(max_delay + 1), repeat=2)
    plans = {(*pair[:i], 0, *pair[i:]) for pair in delay_pairs for i in range(3)}
    plans = np.array(sorted(plans, key=lambda plan: (sum(plan), plan)), np.int32)

    def compute_best_plans(matrix: np.ndarray) -> pa.Array:
        batches = np.split(
            matrix, range(_REQUEST_BATCH_SIZE, len(matrix), _REQUEST_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [_select_best_plans(plans, np.hsplit(b, 3)) for b in batches]
        )

    @arrow_udf(_PLAN_SCHEMA)
    def best_plan_udf(concatenated: pa.Array) -> pa.Array:
        return per_length(concatenated, compute_best_plans)

    tau = coalesce("tau", lit(default_tau)).alias("tau")
    requested = requests.select(
        "request_id", tau, array(*TRIPLE_IDS).alias("ids"), *TRIPLE_IDS
    )
    vectors = usable_vectors(store).selectExpr(
        "vec_id", "vec_id AS id", "vec_length", "vec"
    )
    vec_exprs = (
        f"members[int(array_position(members.id, ids[{n}])) - 1].vec" for n in range(3)
    )
    plan = best_plan_udf(concat(*map(expr, vec_exprs)))
    planned = valid_requests(requested, vectors).withColumn("plan", plan)
    status = (
        when(col("plan.var_before") <= col("tau"), "accepted")
        .when(col("plan.var") <= col("tau"), "delayed")
        .otherwise("refused")
    )
    return planned.select("request_id", "plan.*", status.alias("status"))


def _select_best_plans(plans: np.ndarray, members: list[np.ndarray]) -> pa.Array:
    """Return the first minimum-variance plan for each row of the three member matrices.

    Delays only affect the inner products between members, so those are computed once per lag.
    """
    members = np.stack([exact.centre(vectors) for vectors in members])
    length = members.shape[2]
    max_lag = int(plans.max())
    if 9 * length * int(np.abs(members).max()) ** 2 >= 2**63:
        members = members.astype(object)
    sum_squares = (members**2).sum(axis=(0, 2))[:, None]
    padded = members[:, :, np.arange(-max_lag, length + max_lag) % length]
    for a, b in itertools.combinations(range(3), 2):
        cross_corr = np.einsum(
            "nl,nkl->nk", members[a], sliding_window_view(padded[b], length, 1)
        )
        sum_squares = (
            sum_squares + 2 * cross_corr[:, max_lag + plans[:, a] - plans[:, b]]
        )
    best_idx = sum_squares.argmin(axis=1)
    totals = members.sum(axis=(0, 2))
    var_before, var_after = (
        exact.divide(
            exact.multiply_exact(plan_sum_squares, length) - totals**2, length**2
        )
        for plan_sum_squares in (sum_squares[:, 0], sum_squares.min(axis=1))
    )
    field_names = "x_delay", "y_delay", "z_delay", "var_before", "var"
    return pa.StructArray.from_arrays(
        [*plans[best_idx].T, var_before, var_after], field_names
    )
