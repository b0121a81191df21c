"""Expressions that build, merge and query Count-Min sketches.

A sketch column is an ``array<array<bigint>>`` with one inner array per row. A *trimmed* sketch
omits counters that no position hashes to, so its width never exceeds the vector length. A *packed*
sketch encodes the same counters as one compact binary value; see `evenkeel.kernels.bit_packing`.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, shiftleft, shiftright

from evenkeel.functions.columns import WIDE_INT_TYPE, records
from evenkeel.functions.vectors import max_abs_sql, sum_of_squares_sql, vector_total
from evenkeel.kernels import bit_packing, exact
from evenkeel.kernels.arrays import (
    as_decimals,
    as_lists,
    as_matrix,
    split_into_lists,
    per_length,
    chunk_slices,
    group_row_indices,
)
from evenkeel.kernels.count_min import CountMin, Hash, StoredEstimate
from evenkeel.kernels.measures import row_variances

_SKETCH_STATS_SCHEMA = (
    f"struct<moments: array<{WIDE_INT_TYPE}>, total: bigint, filled: bigint>"
)


def bucket(position: Column, row_hash: Hash, width: int) -> Column:
    """Return the bucket index that a position hashes to in one sketch row."""
    hashed = position.cast("bigint") * row_hash.a + row_hash.b
    if row_hash.wraps:
        hashed = shiftright(shiftleft(hashed, 32), 32)
    return (F.abs(hashed) % row_hash.p % width).cast("int")


def build_sketch_array(
    vectors: pa.Array, shape: CountMin, trimmed: bool = False, packed: bool = False
) -> pa.Array:
    """Build an Arrow array of sketches from valid vectors."""
    compute_counters = shape.trimmed_counters if trimmed else shape.counters
    encode = bit_packing.pack if packed else as_lists
    return per_length(vectors, lambda matrix: encode(compute_counters(matrix)))


def rows_as_vectors(vec: Column | str, shape: CountMin) -> Column:
    """Return the used counters of each distinct sketch row of a valid vector, zero-padded.

    Each row is padded to the vector length, so its population variance is the row's estimate.
    """

    def build_padded_rows(matrix: np.ndarray) -> pa.Array:
        return _zero_pad_rows(shape.distinct_counters(matrix), matrix.shape[1])

    @arrow_udf("array<array<bigint>>")
    def count_min_rows(vectors: pa.Array) -> pa.Array:
        return per_length(vectors, build_padded_rows)

    return count_min_rows(vec)


def stored_rows_as_vectors(counters: str, length: str, shape: CountMin) -> Column:
    """Like `rows_as_vectors`, but read from a flattened sketch of the given shape."""

    @arrow_udf("array<array<bigint>>")
    def stored_rows(flat_counters: pa.Array, sizes: pa.Array) -> pa.Array:
        unique_sizes, group_ids = np.unique(sizes, return_inverse=True)
        results = []
        for group_id, size in enumerate(unique_sizes.tolist()):
            matrix = as_matrix(flat_counters.filter(group_ids == group_id))
            results.append(
                _zero_pad_rows(
                    StoredEstimate(size, shape).distinct_counters(matrix), size
                )
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(group_ids, kind="stable"))
        )

    return stored_rows(counters, length)


def _zero_pad_rows(rows: Sequence[np.ndarray], length: int) -> pa.Array:
    padded = [np.pad(row, [(0, 0), (0, length - row.shape[1])]) for row in rows]
    return as_lists(np.stack(padded, axis=1))


def row_estimates(vec: Column | str, shapes: Sequence[CountMin]) -> Column:
    """Return a valid vector's variance estimate for each row of each sketch shape."""

    def estimate_rows(matrix: np.ndarray) -> pa.Array:
        rows = (row for shape in shapes for row in shape.used_counters(matrix))
        return as_lists(
            np.column_stack([row_variances(row, matrix.shape[1]) for row in rows])
        )

    @arrow_udf("array<double>")
    def count_min_estimates(vectors: pa.Array) -> pa.Array:
        return per_length(vectors, estimate_rows)

    return count_min_estimates(vec)


def _compute_row_stats(rows: Sequence[np.ndarray]) -> pa.Array:
    moments = np.stack([exact.row_sums_of_squares(row) for row in rows], axis=1)
    columns = {
        "moments": split_into_lists(as_decimals(moments.ravel()), len(rows)),
        "total": exact.totals(rows[0]),
        "filled": sum(np.count_nonzero(row, axis=1) for row in rows),
    }
    return pa.record_batch(columns).to_struct_array()


def _apply_per_shape(
    sketches: pa.Array, func: Callable[[np.ndarray], pa.Array]
) -> pa.Array:
    """Apply ``func`` to small batches of same-shape sketches, preserving row order."""
    if is_packed := bit_packing.is_packed(sketches):
        depths, widths = bit_packing.get_packed_shapes(sketches).T
    else:
        depths = sketches.value_lengths().to_numpy().astype(np.int64)
        widths = sketches.flatten().value_lengths().to_numpy()[np.cumsum(depths) - 1]
    groups = group_row_indices(depths << 32 | widths)
    results = []
    for indices in groups:
        for chunk in chunk_slices(depths[indices] * widths[indices]):
            batch = sketches.take(indices[chunk])
            counters = (
                bit_packing.unpack(batch) if is_packed else as_matrix(batch.flatten())
            )
            results.append(
                func(counters.reshape(-1, depths[indices[0]], widths[indices[0]]))
            )
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(groups)))


def stored_sketch_stats(sketch: Column | str) -> Column:
    """Compute the ``figures`` struct of `compute_sketch_stats` from an existing sketch."""

    @arrow_udf(_SKETCH_STATS_SCHEMA)
    def count_min_stats(sketches: pa.Array) -> pa.Array:
        return _apply_per_shape(
            sketches, lambda counters: _compute_row_stats(counters.swapaxes(0, 1))
        )

    return count_min_stats(sketch)


def has_packed_sketches(df: DataFrame) -> bool:
    """Return whether the DataFrame has a packed ``sketch`` column."""
    return ("sketch", "binary") in df.dtypes


def flatten_packed_sketch(sketch: Column | str) -> Column:
    """Unpack a sketch and flatten its rows into one array."""

    @arrow_udf("array<bigint>")
    def unpack_sketches(sketches: pa.Array) -> pa.Array:
        return _apply_per_shape(
            sketches, lambda counters: as_lists(counters.reshape(len(counters), -1))
        )

    return unpack_sketches(sketch)


def packed(sketch: Column | str) -> Column:
    """Bit-pack a sketch into a binary value."""

    @arrow_udf("binary")
    def pack_sketches(sketches: pa.Array) -> pa.Array:
        return _apply_per_shape(sketches, bit_packing.pack)

    return pack_sketches(sketch)


def packed_estimate(sketch: str, length: str = "vec_length") -> Column:
    """Like `estimate`, but for a packed sketch. Supports totals that exceed 64 bits."""

    def compute_moments(counters: np.ndarray) -> pa.Array:
        squares = exact.row_sums_of_squares(counters.reshape(-1, counters.shape[2]))
        min_squares = squares.reshape(len(counters), -1).min(axis=1)
        totals = counters[:, 0].sum(axis=1, dtype=object)
        columns = {"squares": as_decimals(min_squares), "total": as_decimals(totals)}
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(f"struct<squares: {WIDE_INT_TYPE}, total: {WIDE_INT_TYPE}>")
    def packed_moments(sketches: pa.Array) -> pa.Array:
        return _apply_per_shape(sketches, compute_moments)

    moments = packed_moments(sketch)
    return variance_from_moments(moments["squares"], moments["total"], col(length))


def increment_sketch(sketch: str, increments: str, shape: CountMin) -> Column:
    """Apply an array of ``(pos, amount)`` vector increments to a packed, untrimmed sketch."""

    def increment_chunk(sketches: pa.Array, deltas: pa.Array) -> pa.Array:
        counters = bit_packing.unpack(sketches)
        positions, amounts = (
            column.to_numpy() for column in deltas.flatten().flatten()
        )
        sketch_indices = np.repeat(
            np.arange(len(deltas)), deltas.value_lengths().fill_null(0)
        )
        for row_index, row_hash in enumerate(shape.rows):
            buckets = row_hash.buckets(positions.max(initial=0) + 1, shape.width)
            np.add.at(
                counters, (sketch_indices, row_index, buckets[positions]), amounts
            )
        return bit_packing.pack(counters)

    @arrow_udf("binary")
    def add_increments(sketches: pa.Array, deltas: pa.Array) -> pa.Array:
        chunks = bit_packing.packed_chunk_slices(sketches)
        return pa.concat_arrays(
            [increment_chunk(sketches[chunk], deltas[chunk]) for chunk in chunks]
        )

    return add_increments(sketch, increments)


def compute_sketch_stats(vec: Column | str, shapes: Sequence[CountMin]) -> Column:
    """Compute sketch statistics for a valid vector without materializing the sparse sketch rows.

    Returns one struct per shape with its ``eps``, width ``w`` and ``figures``: each row's sum of
    squared counters (``moments``), the ``total`` and the number of nonzero counters (``filled``).
    """

    def compute_shape_stats(shape: CountMin) -> Column:
        @arrow_udf(_SKETCH_STATS_SCHEMA)
        def count_min_stats(vectors: pa.Array) -> pa.Array:
            return per_length(
                vectors, lambda matrix: _compute_row_stats(shape.used_counters(matrix))
            )

        return count_min_stats(vec)

    return records(
        {"eps": s.eps, "w": s.width, "figures": compute_shape_stats(s)} for s in shapes
    )


def second_moment(sketch: str) -> Column:
    """Return the minimum sum of squared counters across each sketch's rows in the named column."""

    def row_moment_sql(int_type: str) -> str:
        return f"CAST({sum_of_squares_sql('row', int_type)} AS {WIDE_INT_TYPE})"

    fits_bigint = f"pow({max_abs_sql('row')}, 2) * size(row) < pow(2, 62)"
    row_moment = f"if({fits_bigint}, {row_moment_sql('bigint')}, {row_moment_sql(WIDE_INT_TYPE)})"
    return expr(f"array_min(transform({sketch}, row -> {row_moment}))")


def variance_from_moments(squares: Column, total: Column, length: Column) -> Column:
    """Compute ``squares / length - (total / length)**2`` with an exact numerator."""
    numerator = squares.cast(WIDE_INT_TYPE) * length - total.cast(WIDE_INT_TYPE) * total
    return numerator.cast("double") / F.pow(length, 2)


def estimate(sketch: str, length: str = "vec_length") -> Column:
    """Estimate a vector's variance from the named sketch and length columns."""
    total = vector_total(f"{sketch}[0]")
    return variance_from_moments(second_moment(sketch), total, col(length))
