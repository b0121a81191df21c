"""Brute-force reference implementations in plain Python, using exact fractions."""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np

from evenkeel.kernels.count_min import CountMin

Member = tuple[str, list[int]]


def summed(*vectors: list[int]) -> list[int]:
    return [sum(column) for column in zip(*vectors, strict=True)]


def variance(*vectors: list[int]) -> Fraction:
    """Return the population variance of the element-wise sum."""
    load = summed(*vectors)
    return (
        Fraction(sum(e * e for e in load), len(load))
        - Fraction(sum(load), len(load)) ** 2
    )


def score_combinations(members: Iterable[Member], size: int = 3) -> Iterator[tuple]:
    """Yield the sorted ids and variance of each combination with distinct ids and equal lengths."""
    for combination in itertools.combinations(sorted(members), size):
        ids, vectors = zip(*combination)
        if len(set(ids)) == size and len(set(map(len, vectors))) == 1:
            yield *ids, float(variance(*vectors))


def group_members_by_pool(store: Iterable[tuple]) -> dict[int, list[Member]]:
    """Group members by pool, skipping vectors that are null, empty or contain nulls."""
    pools = defaultdict(list)
    for vec_id, pool, vec in store:
        if vec and None not in vec:
            pools[pool].append((vec_id, vec))
    return pools


def get_valid_vectors(store: Iterable[tuple]) -> dict[str, list[int]]:
    """Return the valid vectors keyed by id."""
    return dict(itertools.chain(*group_members_by_pool(store).values()))


def find_pool_matches(store: Iterable[tuple], tau: float) -> list[tuple]:
    pools = group_members_by_pool(store).items()
    return [
        (pool, *row)
        for pool, members in pools
        for row in score_combinations(members)
        if row[-1] <= tau
    ]


def sketch(vector: list[int], sketch_config: CountMin) -> list[list[int]]:
    rows = [[0] * sketch_config.width for _ in sketch_config.rows]
    for row, (a, b, p, wrap_int32) in zip(rows, sketch_config.rows):
        for position, element in enumerate(vector):
            hash_value = a * position + b
            if wrap_int32:
                hash_value = (hash_value + 2**31) % 2**32 - 2**31
            row[abs(hash_value) % p % sketch_config.width] += element
    return rows


def estimate(vector: list[int], sketch_config: CountMin) -> float:
    sum_squares = min(
        sum(counter * counter for counter in row)
        for row in sketch(vector, sketch_config)
    )
    return float(
        Fraction(sum_squares, len(vector)) - Fraction(sum(vector), len(vector)) ** 2
    )


def score_all_triples(
    loads: np.ndarray, sketch_config: CountMin | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each triple's row indices and variance or estimate. Assumes moderately sized loads."""
    count, length = loads.shape
    sketches = [
        sketch(load, sketch_config) if sketch_config else [load]
        for load in loads.tolist()
    ]
    x, y, z = np.ogrid[:count, :count, :count]
    x, y, z = np.nonzero((x < y) & (y < z))
    gram_matrices = [rows @ rows.T for rows in np.array(sketches).swapaxes(0, 1)]
    sum_squares = [
        g[x, x] + g[y, y] + g[z, z] + 2 * (g[x, y] + g[x, z] + g[y, z])
        for g in gram_matrices
    ]
    totals = sum(loads.sum(axis=1)[member] for member in (x, y, z))
    return (
        np.column_stack([x, y, z]),
        (length * np.min(sum_squares, axis=0) - totals**2) / length**2,
    )
