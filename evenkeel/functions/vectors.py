"""Expressions over integer arrays."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from evenkeel.functions.columns import WIDE_INT_TYPE

# If length * |element| is below this bound, its square fits in 64 bits.
_BIGINT_SAFE_BOUND = 3e9
_NULL_CHECK_SENTINEL = -2_147_483_647


def has_null_sql(vec: str) -> str:
    """Return SQL that checks whether a non-empty array contains a null.

    A lambda would disable whole-stage code generation. If the sentinel is absent, searching for it
    returns null exactly when an element is null. If it is present, sorting puts any null first.
    """
    return f"(array_contains({vec}, {_NULL_CHECK_SENTINEL}) IS NOT FALSE AND sort_array({vec})[0] IS NULL)"


def is_valid_vector(vec: str = "vec") -> Column:
    """Check that a vector is non-null, non-empty and has no null elements."""
    return expr(f"{vec} IS NOT NULL AND size({vec}) > 0 AND NOT {has_null_sql(vec)}")


def vector_total(vec: str = "vec") -> Column:
    """Return the sum of the elements."""
    return expr(f"aggregate({vec}, 0L, (s, x) -> s + x)")


def vector_sum(first: Column, *others: Column) -> Column:
    """Return the element-wise sum of equal-length vectors as 64-bit integers."""
    return reduce(
        lambda acc, vec: zip_with(acc, vec, lambda a, b: a + b),
        others,
        first.cast("array<bigint>"),
    )


def max_abs_sql(vec: str) -> str:
    """Return SQL for the maximum absolute value of the elements, as a double."""
    return f"greatest(double(array_max({vec})), -double(array_min({vec})))"


def sum_of_squares_sql(vec: str, int_type: str) -> str:
    """Return SQL for the sum of the squared elements, in the given integer type."""
    return f"aggregate({vec}, CAST(0 AS {int_type}), (q, x) -> q + CAST(x AS {int_type}) * x)"


def variance_sql(vec: str) -> str:
    """Return SQL for the population variance of the array named ``vec``.

    The numerator is an exact integer, so a large constant offset causes no precision loss. The
    variance is 0 for an empty vector, and null if the vector is null or contains a null.
    """

    def numerator_sql(int_type: str) -> str:
        squared_total = (
            f"aggregate({vec}, CAST(0 AS {int_type}), (s, x) -> s + x, s -> s * s)"
        )
        return f"double(size({vec}) * {sum_of_squares_sql(vec, int_type)} - {squared_total})"

    fits_bigint = f"{max_abs_sql(vec)} * size({vec}) < {_BIGINT_SAFE_BOUND}"
    denominator = f"pow(greatest(size({vec}), 1), 2)"
    return f"if({fits_bigint}, {numerator_sql('bigint')}, {numerator_sql(WIDE_INT_TYPE)}) / {denominator}"


def variance(vec: str = "vec") -> Column:
    """Return the population variance of the array column named ``vec``; see `variance_sql`."""
    return expr(variance_sql(vec))


def coarse_variance(block_size: int, vec: str = "vec") -> Column:
    """Return a valid vector's variance after replacing each block of elements with its mean."""
    length = size(vec)
    step = least(lit(block_size), length).cast("int")
    blocks = transform(
        sequence(lit(1), length, step), lambda start: F.slice(vec, start, step)
    )

    def exact_sum(elements: Column | str) -> Column:
        return aggregate(elements, lit(0).cast("bigint"), lambda acc, x: acc + x).cast(
            WIDE_INT_TYPE
        )

    def sum_squared_deviations(total: Column) -> Column:
        def add_block(acc: Column, block: Column) -> Column:
            deviation = exact_sum(block) * length - total * size(block)
            return acc + deviation.cast("double") ** 2 / size(block)

        return aggregate(blocks, lit(0.0), add_block)

    # Bind the total to a lambda variable so that it is computed once rather than per block.
    return transform(array(exact_sum(vec)), sum_squared_deviations)[0] / length**3


def format_vector(vec: str = "vec") -> Column:
    """Format a vector as a semicolon-separated string of integers."""
    return array_join(col(vec).cast("array<string>"), ";", "null")


def format_vector_line(vector_id: Column, vec: str = "vec") -> Column:
    """Format an id and its vector as one line of a vector file."""
    return concat(vector_id, lit(","), format_vector(vec))


def fingerprint(vec: str = "vec") -> Column:
    """Return a vector's SHA-256 hash, for use as a grouping key instead of the full array."""
    return sha2(format_vector(vec), 256)


def add_at(vec: Column | str, increments: Column | str) -> Column:
    """Add an array of ``(pos, amount)`` structs to a 64-bit vector. Positions must be in bounds.

    The increments are sorted and expanded into a dense, zero-filled array. This avoids a lookup
    per element and keeps the computation in the JVM.
    """
    zero = lit(0).cast("bigint")

    def to_dense(deltas: Column) -> Column:
        def build_segment(delta: Column, index: Column) -> Column:
            prev_pos, next_pos = (get(deltas, index + offset).pos for offset in (-1, 1))
            padding = array_repeat(zero, delta.pos - coalesce(prev_pos + 1, lit(0)))
            same_pos_deltas = F.filter(deltas, lambda x: x.pos == delta.pos)
            total_amount = aggregate(
                same_pos_deltas, zero, lambda acc, x: acc + x.amount
            )
            amount = when(prev_pos == delta.pos, total_amount).otherwise(delta.amount)
            return when(next_pos == delta.pos, padding).otherwise(
                concat(padding, array(amount))
            )

        return flatten(transform(deltas, build_segment))

    sorted_increments = sort_array(increments).cast(
        "array<struct<pos: int, amount: bigint>>"
    )
    # Bind the array to a lambda variable so that it is sorted once rather than per increment.
    amounts = coalesce(transform(array(sorted_increments), to_dense)[0], array())
    return zip_with(
        vec, amounts, lambda element, amount: element + coalesce(amount, zero)
    )
