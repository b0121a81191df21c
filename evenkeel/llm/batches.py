"""Run NumPy code over size-limited batches of text and attach the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum bytes of text a task processes at a time, unless a single text is larger.
SLICE_BYTES = 2 << 20


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized items get their own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        )
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of their ``text`` column. Individual texts are never split."""
    for batch in batches:
        yield from (batch[span] for span in runs(_sizes(batch["text"]), max_bytes))


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def make_text_udf(
    compute: Callable[..., Mapping[str, Any]], schema: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, and any additional columns, to a struct.

    ``compute`` takes a slice of each column and returns the struct's fields for that slice.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(
                compute(*(column[span] for column in columns)), arrow_schema
            )
            for span in runs(_sizes(columns[0]), max_bytes)
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter.
    return arrow_udf(apply_in_slices, struct_type).asNondeterministic()


def read_broadcast_uncached(broadcast: Broadcast) -> Any:
    """Load a broadcast value from the executor's local file without caching it in the worker.

    An encrypted broadcast has no such file, so its value stays cached in memory.
    """
    path = getattr(broadcast, "_path", None)
    return broadcast.load_from_path(path) if path else broadcast.value


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Expand the `pack_row` struct and append ``result_cols``, replacing same-named columns."""
    replaced = {name.lower() for name in result_cols}
    input_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def add_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct to the documents as columns."""
    df = docs.select(pack_row(), struct_col.alias("found")).select("row", "found.*")
    return unpack_row(df, df.columns[1:])


def doc_key() -> Column:
    """Build a join key that identifies a document even if its id is null or not unique.

    Keys sort by ``doc_id``, nulls last. Rows with the same id and text have the same key.
    """
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    ).alias("doc")


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets of a buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
