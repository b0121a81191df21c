"""General column helpers."""

import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, explode, lit, struct, when

# Integer type for counts and squares that may overflow 64 bits.
WIDE_INT_TYPE = "decimal(38,0)"


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once by preventing predicate pushdown from duplicating it."""
    return explode(array(expression))


def records(rows: Iterable[dict[str, Any]]) -> Column:
    """Build an array with one struct per dictionary of columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in r.items())) for r in rows
    ]
    return array(*structs)


def binomial_coefficient(count: Column, size: int) -> Column:
    """Return the number of pairs or triples among ``count`` items, as a wide integer.

    Factors are divided before they are multiplied, so no intermediate product exceeds the result.
    """
    if size not in (2, 3):
        raise ValueError(f"size must be 2 or 3, not {size}")

    def divide_if_divisible(factor: Column, divisor: int) -> Column:
        quotient = call_function("div", factor, lit(divisor))
        return when(factor % divisor == 0, quotient).otherwise(factor)

    factors = [divide_if_divisible(count, 2), divide_if_divisible(count - 1, 2)]
    if size == 3:
        factors = [divide_if_divisible(factor, 3) for factor in (*factors, count - 2)]
    return math.prod(factor.cast(WIDE_INT_TYPE) for factor in factors)
