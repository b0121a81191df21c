"""Tune the Count-Min sketch's hash coefficients on the stored vectors."""

import itertools
import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.vectors import is_valid_vector
from evenkeel.kernels import exact, measures
from evenkeel.kernels.arrays import as_lists, as_matrix, per_length
from evenkeel.kernels.count_min import CountMin, Hash, sum_into_buckets
from evenkeel.sources.tables import create_local_table

_STRIDES = 10
_VECTOR_BATCH_SIZE = 128
# Stop early after _PATIENCE consecutive rounds with a relative improvement below _LEAST_GAIN.
_PATIENCE, _LEAST_GAIN = 3, 0.01
_VECTORS_AT_ONCE = 64


def candidate_hashes(sketch: CountMin, seed: int = 0) -> list[Hash]:
    """Return the sketch's current hashes, followed by candidates with near-uniform bucket loads.

    Uniform loads minimize the overestimate. The candidates differ in which positions collide: a
    period of an odd number of half days pairs daytime with nighttime hours, while mirrored and
    strided hashes mix positions regardless of the time of day.
    """
    width = sketch.width
    randrange = random.Random(seed).randrange
    periods = [
        period for period in (width, width - (width - 12) % 24, width - 1) if period > 0
    ]
    mirrored_hashes = [Hash(1, -pivot, width) for pivot in (width // 2, width)]
    strided_hashes = []
    while len(strided_hashes) < _STRIDES:
        modulus = width * randrange(2, 12) + randrange(1, 3)
        if math.gcd(step := randrange(1, modulus), modulus) == 1:
            strided_hashes.append(Hash(step, 0, modulus))
    return [
        *sketch.rows,
        *(Hash(1, 0, period) for period in periods),
        *mirrored_hashes,
        *strided_hashes,
    ]


def tune_hashes(vectors: DataFrame, sketch: CountMin, seed: int = 0) -> DataFrame:
    """Return the hash rows ``(r, a, b, p)`` with the lowest ``error``, and the ``default_error``.

    The error is the mean of ``|ln(1 + est) - ln(1 + var)|`` over all valid vectors, and
    ``default_error`` is its value for the sketch's current hashes. The first scan evaluates every
    combination of `candidate_hashes`. Each later scan tries new coefficients in place of each
    selected row, until the error stops improving.
    """
    valid_df = vectors.filter(is_valid_vector()).select("vec")
    rng = random.Random(seed)
    configs = itertools.combinations_with_replacement(
        candidate_hashes(sketch, seed), sketch.depth
    )
    errors = _mean_errors(valid_df, list(configs), sketch)
    best, stalled_rounds = min(errors, key=errors.get, default=()), 0
    while best and errors[best] > 0 and stalled_rounds < _PATIENCE:
        previous_error = errors[best]
        proposals = [
            _propose_hash(rng.choice(best), sketch, rng)
            for _ in range(_VECTOR_BATCH_SIZE)
        ]
        neighbours = [
            (*best[:r], new, *best[r + 1 :])
            for r in range(len(best))
            for new in proposals
        ]
        errors = _mean_errors(valid_df, neighbours, sketch) | errors
        best = min([best, *errors], key=errors.get)
        stalled_rounds = (
            0
            if errors[best] < (1 - _LEAST_GAIN) * previous_error
            else stalled_rounds + 1
        )
    rows = [
        (r, h.a, h.b, h.p, errors[sketch.rows], errors[best])
        for r, h in enumerate(best)
    ]
    schema = "r int, a int, b int, p int, default_error double, error double"
    return create_local_table(vectors.sparkSession, rows, schema)


def _propose_hash(base_hash: Hash, sketch: CountMin, rng: random.Random) -> Hash:
    """Perturb one coefficient of ``base_hash``, or occasionally sample a new hash to explore."""
    if rng.random() < 0.25:
        modulus = rng.choice([sketch.width, rng.randrange(sketch.width, 2**31)])
        return Hash(rng.randrange(2**31), 0, modulus)
    field = rng.choice("abp")
    step = rng.choice([-1, 1]) * round(sketch.width ** rng.random())
    lower_bound = 1 if field == "p" else -(2**31)
    return base_hash._replace(
        **{field: min(max(getattr(base_hash, field) + step, lower_bound), 2**31 - 1)}
    )


def _mean_errors(
    valid_df: DataFrame, configs: list[tuple[Hash, ...]], sketch: CountMin
) -> dict[tuple[Hash, ...], float]:
    """Compute each hash configuration's mean error in one scan. Empty input gives an empty dict."""
    candidates = list(dict.fromkeys(itertools.chain(*configs)))
    hash_indices = np.array(
        [list(map(candidates.index, config)) for config in configs]
    ).T

    def compute_log_errors(matrix: np.ndarray) -> pa.Array:
        length = matrix.shape[1]
        matrix = matrix.astype(np.int64)
        rows = (
            sum_into_buckets(matrix, h.buckets(length, sketch.width), sketch.width)
            for h in candidates
        )
        estimates = np.column_stack(
            [measures.row_variances(row, length) for row in rows]
        )
        exact_variances = measures.row_variances(exact.centre(matrix))
        return as_lists(
            np.log1p(np.maximum(estimates, 0)) - np.log1p(exact_variances)[:, None]
        )

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros(len(configs)), 0
        for batch in batches:
            errors = as_matrix(per_length(batch["vec"], compute_log_errors))
            count += len(errors)
            for start in range(0, len(errors), _VECTORS_AT_ONCE):
                by_candidate = np.ascontiguousarray(
                    errors[start : start + _VECTORS_AT_ONCE].T
                )
                sums += np.abs(by_candidate[hash_indices].min(axis=0)).sum(axis=1)
        if count:
            config_ids = np.arange(len(sums))
            counts = np.full(len(sums), count)
            yield pa.record_batch({"choice": config_ids, "sum": sums, "count": counts})

    partial_sums = valid_df.mapInArrow(
        sum_partition_errors, "choice bigint, sum double, count bigint"
    )
    means = partial_sums.groupBy("choice").agg(F.sum("sum") / F.sum("count")).collect()
    return {configs[config_id]: mean for config_id, mean in sorted(means)}
