"""Conversions between Arrow columns and NumPy matrices within a Spark task."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIN_EXPONENT = -16


def lists_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Each row as an ``array<float>``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float32, copy=False).ravel()
    )


def pack(matrix: np.ndarray) -> pa.Array:
    """Quantize each row to int8 and encode it as binary, prefixed by a base-2 exponent byte.

    Spark shuffles and stores the rows without decoding them. Sums of the quantized values are exact
    in double precision, so they do not depend on row order.
    """
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True) / 127)
    exponents = np.maximum(exponents, MIN_EXPONENT)
    quantized = np.rint(matrix * np.ldexp(np.float32(1), -exponents))
    rows = np.hstack([exponents.astype(np.int8), quantized.astype(np.int8)])
    row_type = pa.binary(rows.shape[1])
    return pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)]).cast(
        "binary"
    )


def _concat_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate a binary column's values into one byte array. Zero-copy for a single chunk."""
    if not len(column):
        return np.zeros(0, np.int8)
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.int8)[offsets[0] : offsets[-1]]


def byte_matrix(column: pa.Array | pa.ChunkedArray, n_bytes: int) -> np.ndarray:
    """Reshape a binary column into a matrix with ``n_bytes`` bytes per row."""
    return _concat_bytes(column).reshape(-1, n_bytes)


def unpack_bytes(rows: np.ndarray) -> np.ndarray:
    """Dequantize rows from the ``byte_matrix`` of a packed column to float32."""
    values = rows[..., 1:].astype(np.float32)
    values *= np.ldexp(np.float32(1), rows[..., :1])
    return values


def unpack(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode a column written by ``pack`` into a float32 matrix."""
    return unpack_bytes(byte_matrix(column, width + 1))


def pack_exactly(sums: np.ndarray) -> pa.Array:
    """Losslessly encode sums of packed rows, given as integers in units of ``2**MIN_EXPONENT``.

    Each row uses the ``pack`` layout, followed by as many extra bit planes as it needs.
    """
    set_bits = np.bitwise_or.reduce(sums, axis=1, keepdims=True)
    lowest_bit = np.maximum(np.frexp(set_bits & -set_bits)[1] - 1, 0)
    shifts = np.maximum(
        np.frexp(np.abs(sums).max(axis=1, keepdims=True))[1] - 7, lowest_bit
    )
    parts = [shifts + MIN_EXPONENT, sums >> shifts]
    width = sums.shape[1]
    for plane in range(1, (shifts - lowest_bit).max() + 1):
        parts.append(
            np.packbits((sums >> np.maximum(shifts - plane, 0)) & 1 == 1, axis=1)
        )
    rows = np.hstack([part.astype(np.int8) for part in parts])
    lengths = 1 + width + (shifts - lowest_bit) * math.ceil(width / 8)
    buffers = (
        np.append(0, lengths).cumsum(dtype=np.int32),
        rows[np.arange(rows.shape[1]) < lengths],
    )
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, *map(pa.py_buffer, buffers)]
    )


def unpack_exactly(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode a non-empty column written by ``pack`` or ``pack_exactly`` into a float64 matrix."""
    lengths = pc.binary_length(column).to_numpy()
    plane_bytes = math.ceil(width / 8)
    rows = np.zeros((len(column), lengths.max()), np.int8)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = _concat_bytes(column)
    mantissas = rows[:, 1 : width + 1].astype(float)
    plane_offsets = range(width + 1, rows.shape[1], plane_bytes)
    for offset in plane_offsets:
        mantissas *= 2
        mantissas += np.unpackbits(rows[:, offset:].view(np.uint8), axis=1, count=width)
    return mantissas * 2.0 ** (rows[:, :1].astype(int) - len(plane_offsets))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``rows`` by row-index key. Return the distinct keys and sums, most frequent key first."""
    composite = np.sort(keys * np.int64(len(keys)) + np.arange(len(keys)))
    sorted_keys = composite // len(keys)
    order, (starts, lengths) = composite - sorted_keys * len(keys), find_runs(
        sorted_keys
    )
    starts = starts[np.argsort(-lengths)]
    totals = rows.take(order[starts], axis=0)
    # Keys with rows remaining come first, so each pass adds to a contiguous slice.
    n_active_keys = len(starts) - np.bincount(lengths).cumsum()[1:-1]
    for offset, count in enumerate(n_active_keys.tolist(), 1):
        totals[:count] += rows.take(order[offset:][starts[:count]], axis=0)
    return sorted_keys[starts], totals
