"""Forecast each vector's next week and search the forecasts for low-variance triples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from evenkeel.functions.vectors import is_valid_vector
from evenkeel.kernels.arrays import as_lists, per_length
from evenkeel.kernels.tile import Combinations, Rows
from evenkeel.operators.cohorts import Cohorts
from evenkeel.operators.search import TRIPLE_SCHEMA

DAY, WEEK = 24, 168


def forecast_next_week(vectors: DataFrame, half_life: float = 4 * WEEK) -> DataFrame:
    """Replace each valid ``vec`` with its 168-hour forecast and add the error variance as ``noise``.

    The forecast repeats a mean profile in which an hour's weight halves every ``half_life`` hours.
    The seasonal period is a week, a day or one hour, whichever performs best in a backtest on the
    end of the series. ``noise`` is the error variance from that backtest.
    """

    def forecast_batch(matrix: np.ndarray) -> pa.Array:
        length = matrix.shape[1]
        rows = np.arange(len(matrix))
        cutoff = length - min(WEEK, length // 4)
        periods = [period for period in (1, DAY, WEEK) if period <= cutoff]
        backtests = [
            _repeat_profile(matrix[:, :cutoff], p, half_life, length - cutoff)
            for p in periods
        ]
        error_variances = np.array(
            [_error_variance(pred, matrix[:, cutoff:], matrix) for pred in backtests]
        )
        candidates = np.array(
            [_repeat_profile(matrix, period, half_life, WEEK) for period in periods]
        )
        best_forecast = np.rint(
            candidates[error_variances.argmin(axis=0), rows]
        ).astype(np.int32)
        columns = {"vec": as_lists(best_forecast), "noise": error_variances.min(axis=0)}
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf("struct<vec: array<int>, noise: double>")
    def forecast_udf(column: pa.Array) -> pa.Array:
        return per_length(column, forecast_batch)

    forecasts = vectors.filter(is_valid_vector()).withColumn(
        "forecast", forecast_udf("vec")
    )
    return forecasts.select(*vectors.drop("vec").columns, "forecast.*")


def _repeat_profile(
    history: np.ndarray, period: int, half_life: float, horizon: int
) -> np.ndarray:
    """Forecast ``horizon`` values by repeating the weighted mean of the latest complete periods."""
    num_cycles = history.shape[1] // period
    cycles = history[:, -num_cycles * period :].reshape(
        len(history), num_cycles, period
    )
    weights = 0.5 ** (np.arange(num_cycles)[::-1] * period / half_life)
    return (weights / weights.sum() @ cycles)[:, np.arange(horizon) % period]


def _error_variance(
    predicted: np.ndarray, actual: np.ndarray, series: np.ndarray
) -> np.ndarray:
    """Return the forecast error variance, or the series variance if it is too short to backtest."""
    return (actual - predicted if actual.size else series).var(axis=1)


def search_forecasts(forecasts: Cohorts, tau: float) -> DataFrame:
    """Find the triples whose ``expected_var`` for next week is at most ``tau``.

    ``expected_var`` is ``forecast_var``, the variance of the summed forecasts, plus the members'
    ``noise``. Without the noise term, erratic vectors would appear to have the lowest variance.
    """

    def filter_by_expected_variance(matches: Combinations) -> Rows:
        variances = matches.score()
        expected = variances + sum(
            matches.in_id_order().each(matches.tile.column("noise"))
        )
        is_match = expected <= tau
        scores = {
            "forecast_var": variances[is_match],
            "expected_var": expected[is_match],
        }
        return matches[is_match].labels() | scores

    schema = f"{TRIPLE_SCHEMA}, forecast_var double, expected_var double"
    return forecasts.scan_flat(tau, filter_by_expected_variance, schema).drop(
        "vec_length"
    )
