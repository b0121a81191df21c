"""Bit packing of integer matrices, for vectors and sketches that are shuffled often.

Uses frame-of-reference encoding: a header with the matrix's shape and minimum is followed by one
bit plane per bit needed for the deltas from that minimum. It is lossless for all 64-bit integers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.kernels.arrays import chunk_slices

_HEADER = np.dtype([("least", "<i8"), ("depth", "<i4"), ("width", "<i4")])


def pack(matrices: np.ndarray) -> pa.Array:
    """Encode matrices stacked along the first axis as one binary value each."""
    count, depth, width = matrices.shape
    elements = matrices.reshape(count, -1).astype(np.int64, copy=False)
    headers = np.empty((count, 1), _HEADER)
    headers["least"] = elements.min(axis=1, keepdims=True)
    headers["depth"], headers["width"] = depth, width
    deltas = (elements - headers["least"]).view(np.uint64)
    max_deltas = deltas.max(axis=1)
    deltas = deltas.astype(np.min_scalar_type(max_deltas.max()))
    columns = [headers.view(np.uint8)]
    sizes = np.full(count, _HEADER.itemsize)
    for bit in range(int(max_deltas.max()).bit_length()):
        columns.append(np.packbits(deltas & (1 << bit) != 0, axis=1))
        sizes += columns[-1].shape[1] * (max_deltas >> bit != 0)
    data = np.hstack(columns)[np.arange(sizes.max()) < sizes[:, None]]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), count, [None, *map(pa.py_buffer, (offsets, data))]
    )


def is_packed(column: pa.Array) -> bool:
    """Return whether a column holds packed binary values rather than lists."""
    return column.type in (pa.binary(), pa.large_binary())


def get_packed_shapes(packed: pa.Array) -> np.ndarray:
    """Return the row and column counts of each packed matrix."""
    headers = b"".join(pc.binary_slice(packed, 0, _HEADER.itemsize).to_pylist())
    fields = np.frombuffer(headers, _HEADER)
    return np.column_stack([fields["depth"], fields["width"]]).astype(np.int64)


def packed_chunk_slices(packed: pa.Array) -> list[slice]:
    """Return slices of same-shape packed matrices that are small enough to unpack together."""
    return chunk_slices(np.full(len(packed), get_packed_shapes(packed[:1]).prod()))


def unpack(packed: pa.Array) -> np.ndarray:
    """Decode one or more packed matrices of the same shape, stacked along the first axis."""
    depth, width = get_packed_shapes(packed[:1])[0].tolist()
    elements = np.empty((len(packed), depth * width), np.int64)
    for chunk in packed_chunk_slices(packed):
        elements[chunk] = _unpack_elements(
            packed[chunk].cast(pa.large_binary()), depth * width
        )
    return elements.reshape(-1, depth, width)


def sum_packed(packed: pa.Array) -> pa.Array:
    """Sum one or more packed matrices of the same shape into a single packed value."""
    if len(packed) == 1:
        return packed
    total, float_total = 0, 0.0
    for chunk in packed_chunk_slices(packed):
        matrices = unpack(packed[chunk])
        total += matrices.sum(axis=0, keepdims=True)
        float_total += matrices.sum(axis=0, keepdims=True, dtype=np.float64)
    if np.abs(float_total - total).max() > 2.0**63:
        raise OverflowError("a sum does not fit 64 bits")
    return pack(total).cast(packed.type)


def _unpack_elements(packed: pa.Array, length: int) -> np.ndarray:
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    sizes = np.diff(offsets)
    rows = np.zeros((len(packed), sizes.max()), np.uint8)
    data_mask = np.arange(sizes.max()) < sizes[:, None]
    rows[data_mask] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    planes = range(_HEADER.itemsize, sizes.max(), (length + 7) // 8)
    deltas = np.zeros((len(packed), length), np.min_scalar_type(2 ** len(planes) - 1))
    for start in reversed(planes):
        deltas += deltas
        deltas |= np.unpackbits(
            rows[:, start : start + planes.step], axis=1, count=length
        )
    return (
        deltas.astype(np.int64)
        + rows[:, : _HEADER.itemsize].copy().view(_HEADER)["least"]
    )
