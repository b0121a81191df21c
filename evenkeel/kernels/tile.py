"""The unit of work for one search task: a few blocks of vectors and their combinations."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.kernels import bit_packing, exact
from evenkeel.kernels.arrays import as_matrix
from evenkeel.kernels.measures import Covariances, Measure, variance

# Output column prefixes for the members of a combination, in id order.
MEMBER_NAMES = {2: "xy", 3: "xyz", 4: "wxyz"}

# Maximum number of combinations per chunk, sized to fit in the CPU cache.
CHUNK_SIZE = 1 << 16

# Arrow's pool retains freed memory. Above this tile size, it is worth releasing for NumPy to use.
_LARGE_TILE_BYTES = 8 << 20

# Result rows, as a dict of columns or a list of records. A scalar represents a constant column.
Rows = dict[str, Any] | list[dict[str, Any]]


class Tile:
    """A batch of equal-length vectors, with at least the columns ``id`` and ``vec``.

    A tile produced by Spark also has ``block``, the block id of each row, and ``blocks``, which
    lists the source block for each member of a combination. Its rows are sorted by block.
    """

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.rows = rows
        self._derived: dict[Any, Any] = {}

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> Tile:
        """Build a tile from Spark's record batches, grouping rows by block as they arrive."""
        blocks = defaultdict(list)
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for block_id in np.unique(block_ids):
                in_block = block_ids == block_id
                blocks[block_id].append(
                    batch if in_block.all() else batch.filter(in_block)
                )
        rows = pa.concat_batches(
            [chunk for key in sorted(blocks) for chunk in blocks.pop(key)]
        )
        if rows.get_total_buffer_size() > _LARGE_TILE_BYTES:
            pa.default_memory_pool().release_unused()
        return cls(rows)

    def __len__(self) -> int:
        return len(self.rows)

    @cached_property
    def vectors(self) -> np.ndarray:
        """The vectors as the rows of a matrix, unpacked if they are bit-packed."""
        if bit_packing.is_packed(self.rows["vec"]):
            return bit_packing.unpack(self.rows["vec"]).reshape(len(self), -1)
        return as_matrix(self.rows["vec"])

    @cached_property
    def ranks(self) -> np.ndarray:
        """The 1-based dense rank of each row's id in UTF-8 order. Equal ids share a rank."""
        return pc.rank(self.rows["id"], tiebreaker="dense").to_numpy().astype(np.int64)

    @cached_property
    def spans(self) -> list[slice]:
        """The range of candidate rows for each member of a combination."""
        block_ids = self.column("block")
        return [
            slice(*np.searchsorted(block_ids, (b, b + 1)))
            for b in self.shared("blocks")
        ]

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array."""
        return self.rows[name].to_numpy(zero_copy_only=False)

    def shared(self, name: str) -> Any:
        """Return the value of a column that is constant within the tile."""
        return self.rows[name][0].as_py()

    def bound(self, tau: float | str) -> float:
        """Resolve a threshold given as a number or as the name of a constant column."""
        return self.shared(tau) if isinstance(tau, str) else tau

    @cached_property
    def trends(self) -> np.ndarray:
        """The optional ``trend`` column as a zero-padded matrix."""
        if "trend" not in self.rows.column_names:
            return np.zeros((len(self), 0), np.int64)
        widths = self.rows["trend"].value_lengths().fill_null(0).to_numpy()
        trends = np.zeros((len(self), widths.max(initial=0)), np.int64)
        trends[np.arange(trends.shape[1]) < widths[:, None]] = self.rows[
            "trend"
        ].flatten()
        return trends

    def derive(self, compute: Callable[[np.ndarray], Any]) -> Any:
        """Return ``compute(vectors)``, cached per tile."""
        if compute not in self._derived:
            self._derived[compute] = compute(self.vectors)
        return self._derived[compute]

    def on(self, column: str) -> Tile:
        """Return a tile with the same ids that uses ``column`` as its vectors."""
        if column not in self._derived:
            rows = self.rows.select(["id", column]).rename_columns(["id", "vec"])
            self._derived[column] = Tile(rows)
        return self._derived[column]

    def pair_weights(self, arity: int, measure: Measure = variance) -> Covariances:
        """Return weights whose total over all pairs of ``arity`` vectors is their sum's score."""
        if (arity, measure) not in self._derived:
            matrices, denominator = measure(self.vectors)
            weights = [
                np.add.outer(matrix.diagonal(), matrix.diagonal())
                + 2 * (arity - 1) * matrix
                for matrix in matrices
            ]
            self._derived[arity, measure] = Covariances(
                weights, (arity - 1) * denominator
            )
        return self._derived[arity, measure]

    def combinations(
        self, spans: Sequence[slice] | None = None
    ) -> Iterator[Combinations]:
        """Enumerate combinations of distinct ids, one member per span, in non-empty chunks."""
        return self._proper(_ascending_combinations(spans or self.spans))

    def completions(self, *prefixes: np.ndarray) -> Iterator[Combinations]:
        """Enumerate the `combinations` that extend the given prefixes with one final member."""
        return self._proper(_extend_prefixes(prefixes, self.spans[-1]))

    def _proper(self, chunks: Iterable[list[np.ndarray]]) -> Iterator[Combinations]:
        return filter(
            None, (Combinations(self, rows).with_different_ids() for rows in chunks)
        )

    def pick(self, *members: np.ndarray) -> Combinations:
        """Return combinations of the given rows, reindexed onto a new tile of only those rows."""
        is_used = np.zeros(len(self), dtype=bool)
        for rows in members:
            is_used[rows] = True
        new_indices = np.cumsum(is_used) - 1
        subtile = Tile(self.rows.take(np.flatnonzero(is_used)))
        return Combinations(subtile, [new_indices[rows] for rows in members])

    def run(self, kernel: Kernel, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Run a kernel and convert its output to record batches with the given schema.

        Missing columns are filled from the tile's constant columns.
        """
        batches = (self._as_batch(rows, schema) for rows in kernel(self) if rows)
        return (batch for batch in batches if batch.num_rows)

    def _as_batch(self, rows: Rows, schema: pa.Schema) -> pa.RecordBatch:
        if isinstance(rows, list):
            rows = {name: [row[name] for row in rows] for name in rows[0]}
        array_cols = {
            name
            for name in rows
            if isinstance(rows[name], list | np.ndarray | pa.Array)
        }
        num_rows = max((len(rows[name]) for name in array_cols), default=1)

        def build_column(field: pa.Field) -> pa.Array:
            if field.name in array_cols:
                return pa.array(rows[field.name], field.type)
            value = rows[field.name] if field.name in rows else self.shared(field.name)
            return pa.repeat(pa.scalar(value, field.type), num_rows)

        return pa.RecordBatch.from_arrays(
            [build_column(field) for field in schema], schema=schema
        )


class Combinations:
    """Pairs, triples or quadruples of a tile's rows, as one array of row indices per member."""

    def __init__(self, tile: Tile, members: Sequence[np.ndarray]) -> None:
        self.tile = tile
        self.members = members

    def __len__(self) -> int:
        return len(self.members[0])

    def __getitem__(self, selection) -> Combinations:
        return Combinations(self.tile, [rows[selection] for rows in self.members])

    def on(self, column: str) -> Combinations:
        """Return the same combinations, using the vectors in ``column`` for scoring."""
        return Combinations(self.tile.on(column), self.members)

    def with_different_ids(self) -> Combinations:
        """Drop combinations that contain a duplicate id."""
        if self.tile.ranks.max() == len(self.tile):
            return self
        pairs = itertools.combinations(self.each(self.tile.ranks), 2)
        return self[np.logical_and.reduce([a != b for a, b in pairs])]

    def holding(self, flag: str | None) -> Combinations:
        """Keep combinations where column ``flag`` is true for any member, or all if it is None."""
        return (
            self[np.logical_or.reduce(self.each(self.tile.column(flag)))]
            if flag
            else self
        )

    def each(self, values: np.ndarray) -> list[np.ndarray]:
        """Look up a per-row value for each member."""
        return [values[rows] for rows in self.members]

    @cached_property
    def _pair_cells(self) -> list[np.ndarray]:
        return [
            a * len(self.tile) + b for a, b in itertools.combinations(self.members, 2)
        ]

    def over_pairs(self, matrix: np.ndarray) -> np.ndarray:
        """Sum a symmetric matrix's entries over all pairs of members."""
        return reduce(
            np.add, (matrix.take(flat_indices) for flat_indices in self._pair_cells)
        )

    def fractions(self, measure: Measure = variance) -> tuple[np.ndarray, int]:
        """Return the scores of the summed members as integer numerators and their denominator."""
        weights, denominator = self.tile.pair_weights(len(self.members), measure)
        return reduce(np.minimum, map(self.over_pairs, weights)), denominator

    def score(self, measure: Measure = variance) -> np.ndarray:
        """Return the scores of the summed members."""
        return exact.divide(*self.fractions(measure))

    def in_id_order(self) -> Combinations:
        """Sort the members of each combination by id."""
        # Pack the rank into the high bits and the row index into the low bits to sort both at once.
        packed = [self.tile.ranks[rows] << 32 | rows for rows in self.members]
        for a, b in itertools.combinations(range(len(packed)), 2):
            low = np.minimum(packed[a], packed[b])
            high = np.maximum(packed[a], packed[b])
            packed[a], packed[b] = low, high
        return Combinations(self.tile, [keys & 0xFFFFFFFF for keys in packed])

    def sorted_by(self, key: np.ndarray) -> Combinations:
        """Sort the combinations by ascending key, then by their ids."""
        ranks = self.in_id_order().each(self.tile.ranks)
        return self[np.lexsort([*reversed(ranks), key])]

    def first(self, count: int, key: np.ndarray) -> Combinations:
        """Return the first ``count`` combinations by ascending key, then by their ids."""
        kth = min(count, len(self)) - 1
        is_candidate = key <= np.partition(key, kth)[kth]
        return self[is_candidate].sorted_by(key[is_candidate])[:count]

    def labels(self, columns: Sequence[str] = ("id",)) -> dict[str, pa.Array]:
        """Return the members' columns in id order, named ``x_id``, ``y_id`` and so on."""
        prefixed_members = list(
            zip(MEMBER_NAMES[len(self.members)], self.in_id_order().members)
        )
        return {
            f"{prefix}_{column}": self.tile.rows[column].take(rows)
            for column in columns
            for prefix, rows in prefixed_members
        }


Kernel = Callable[[Tile], Iterable[Rows]]
Reducer = Callable[[Combinations], Rows]


def _ascending_combinations(spans: Sequence[slice]) -> Iterator[list[np.ndarray]]:
    """Yield chunks of all strictly ascending combinations of row indices, one index per span."""
    *prefix_spans, span = spans
    if not prefix_spans:
        yield [np.arange(span.start, span.stop)]
        return
    for prefixes in _ascending_combinations(prefix_spans):
        yield from _extend_prefixes(prefixes, span)


def _extend_prefixes(
    prefixes: Sequence[np.ndarray], span: slice
) -> Iterator[list[np.ndarray]]:
    """Extend each prefix with every index in ``span`` greater than its last, yielding chunks."""
    step = max(CHUNK_SIZE // max(span.stop - span.start, 1), 1)
    for start in range(0, len(prefixes[0]), step):
        chunk = [rows[start : start + step] for rows in prefixes]
        counts = span.stop - np.maximum(chunk[-1] + 1, span.start)
        ends = np.cumsum(counts)
        last_member = np.arange(ends[-1]) - np.repeat(ends - span.stop, counts)
        yield [*(np.repeat(rows, counts) for rows in chunk), last_member]
