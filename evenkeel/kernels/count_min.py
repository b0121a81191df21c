"""Count-Min sketches of vectors: the position is the key and the element is the weight.

See Cormode and Muthukrishnan, "An Improved Data Stream Summary: The Count-Min Sketch and its
Applications", Journal of Algorithms 55(1), 2005.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np

from evenkeel.kernels import exact
from evenkeel.kernels.measures import Covariances, scaled_covariances

_MAX_CACHED_POSITIONS = 1 << 16


class Hash(NamedTuple):
    """A hash function that maps position ``i`` to bucket ``|a * i + b| mod p mod width``.

    With ``wraps``, ``a * i + b`` is first wrapped to a signed 32-bit integer.
    """

    a: int
    b: int
    p: int
    wraps: bool = True

    def buckets(self, length: int, width: int) -> np.ndarray:
        """Return the bucket index for each position of a vector."""
        hashed = self.a * np.arange(length) + self.b
        if self.wraps:
            hashed = hashed.astype(np.int32).astype(np.int64)
        return np.abs(hashed) % self.p % width


# The coefficients (a, b, p) of the standard sketch rows. They determine which positions collide,
# so sketches can only be compared and merged as long as these remain unchanged.
STANDARD_HASHES = (
    Hash(3553061, 3553049, 3552859),
    Hash(3553117, 3553139, 3553007),
    Hash(3554527, 3553453, 3555749),
    Hash(6790009, 2389213, 4390889),
    Hash(7888817, 8989837, 6791677),
    Hash(1889621, 2990017, 8989837),
)


def independent_hashes(count: int, seed: int = 0) -> tuple[Hash, ...]:
    """Sample hashes from a pairwise independent family, as the error guarantee requires."""
    prime = 2**31 - 1
    randrange = random.Random(seed).randrange
    return tuple(
        Hash(randrange(1, prime), randrange(prime), prime, wraps=False)
        for _ in range(count)
    )


def sum_into_buckets(
    vectors: np.ndarray, buckets: np.ndarray, width: int
) -> np.ndarray:
    """Sum each vector's elements by bucket, returning one row of counters per vector."""
    counters = np.zeros(len(vectors) * width, dtype=np.int64)
    indices = np.arange(0, len(counters), width)[:, None] + buckets
    np.add.at(counters, indices.ravel(), vectors.astype(np.int64, copy=False).ravel())
    return counters.reshape(-1, width)


@dataclass(frozen=True)
class CountMin:
    """The shape of a sketch: ``ceil(ln(1 / delta))`` rows of ``ceil(e / eps)`` counters."""

    eps: float
    delta: float = 0.1
    hashes: tuple[Hash, ...] = field(default=STANDARD_HASHES, repr=False)

    def __post_init__(self) -> None:
        if not 0 < self.eps < math.inf or self.width >= 2**31:
            raise ValueError(
                f"eps must be positive and give a 32-bit width, not {self.eps}"
            )
        if not 0 < self.delta < 1:
            raise ValueError(
                f"delta must lie between 0 and 1 to give a row, not {self.delta}"
            )
        if self.depth > len(self.hashes):
            raise ValueError(
                f"delta {self.delta} needs {self.depth} hashes, but there are {len(self.hashes)}"
            )

    @property
    def width(self) -> int:
        """The number of counters in a row."""
        return math.ceil(math.e / self.eps)

    @property
    def depth(self) -> int:
        """The number of rows."""
        return math.ceil(-math.log(self.delta))

    @property
    def rows(self) -> tuple[Hash, ...]:
        """The hash function for each row."""
        return self.hashes[: self.depth]

    def counters(self, vectors: np.ndarray) -> np.ndarray:
        """Build sketches of equal-length vectors, indexed by vector, row and counter."""
        length, width = vectors.shape[1], self.width
        return np.stack(
            [
                sum_into_buckets(vectors, row_hash.buckets(length, width), width)
                for row_hash in self.rows
            ],
            1,
        )

    def reached(self, length: int) -> np.ndarray:
        """Return ``min(length, width)`` bucket indices per row, including every used bucket."""
        is_unused = np.ones((self.depth, self.width), bool)
        for row_mask, row_hash in zip(is_unused, self.rows):
            row_mask[row_hash.buckets(length, self.width)] = False
        return np.sort(np.argsort(is_unused, kind="stable")[:, :length])

    def trimmed_counters(self, vectors: np.ndarray) -> np.ndarray:
        """Build sketches like `counters`, keeping only the buckets returned by `reached`."""
        length = vectors.shape[1]
        rows = [
            sum_into_buckets(
                vectors,
                np.searchsorted(indices, row_hash.buckets(length, self.width)),
                len(indices),
            )
            for indices, row_hash in zip(self.reached(length), self.rows)
        ]
        return np.stack(rows, 1)

    @cached_property
    def _remembered(self) -> dict[int, list[tuple[int, np.ndarray]]]:
        return {}

    def _places(self, length: int) -> list[tuple[int, np.ndarray]]:
        """Return, per row, the number of used buckets and each position's index among them.

        Computing this takes longer than sketching a small cohort, so recent lengths are cached.
        """
        if (layout := self._remembered.get(length)) is None:
            buckets = (row_hash.buckets(length, self.width) for row_hash in self.rows)
            layout = [
                (len(unique), inverse)
                for unique, inverse in map(np.unique_inverse, buckets)
            ]
            if sum(self._remembered) > _MAX_CACHED_POSITIONS:
                self._remembered.clear()
            self._remembered[length] = layout
        return layout

    def distinct_rows(self, length: int) -> list[int]:
        """Return the indices of the rows whose estimates can differ for this vector length.

        All collision-free rows are exact, so only the first of them is included.
        """
        is_exact = [num_used == length for num_used, _ in self._places(length)]
        return [
            r for r in range(self.depth) if not is_exact[r] or r == is_exact.index(True)
        ]

    def used_counters(
        self, vectors: np.ndarray, row_indices: Sequence[int] | None = None
    ) -> list[np.ndarray]:
        """Return one matrix per sketch row, omitting counters that no position maps to.

        Most counters in a wide sketch are unused; without them, no matrix is larger than the input.
        """
        matrices = []
        vectors = vectors.astype(np.int64, copy=False)
        for row in row_indices or range(self.depth):
            num_used, buckets = self._places(vectors.shape[1])[row]
            has_collisions = num_used < len(buckets)
            matrices.append(
                sum_into_buckets(vectors, buckets, num_used)
                if has_collisions
                else vectors
            )
        return matrices

    def distinct_counters(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return `used_counters` for the rows selected by `distinct_rows`."""
        return self.used_counters(vectors, self.distinct_rows(vectors.shape[1]))

    def inner_products(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Compute the pairwise inner products of the vectors' counters for each sketch row."""
        return [exact.inner_products(row, row) for row in self.used_counters(vectors)]

    def estimate(self, vectors: np.ndarray) -> Covariances:
        """Estimate the covariances used to score a sum from its members' merged sketches.

        The estimate is the minimum sum of squared counters across rows, divided by the vector
        length, minus the squared mean. It never underestimates unless elements are negative.
        """
        length = vectors.shape[1]
        rows = self.distinct_counters(vectors)
        return Covariances([scaled_covariances(row, length) for row in rows], length**2)


class StoredEstimate(NamedTuple):
    """`CountMin.estimate` for a matrix of sketches, each flattened in row-major order."""

    length: int
    shape: CountMin

    def distinct_counters(self, sketches: np.ndarray) -> list[np.ndarray]:
        """Return the counters for `CountMin.distinct_rows`, at most ``length`` per row."""
        rows = np.hsplit(sketches, self.shape.depth)
        if rows[0].shape[1] > self.length:
            rows = [
                row[:, indices]
                for row, indices in zip(rows, self.shape.reached(self.length))
            ]
        return [rows[r] for r in self.shape.distinct_rows(self.length)]

    def __call__(self, sketches: np.ndarray) -> Covariances:
        rows = self.distinct_counters(sketches)
        return Covariances(
            [scaled_covariances(row, self.length) for row in rows], self.length**2
        )


# The standard accuracies, from the smallest sketch to the largest.
STANDARD_SKETCHES = tuple(CountMin(eps) for eps in (0.01, 0.002, 0.001, 0.0001))
DEFAULT_SKETCH = STANDARD_SKETCHES[0]
