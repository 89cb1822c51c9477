"""Utilities for rebatching a task's Arrow record batches and accessing their buffers."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.ragged import bounded_slices, run_starts

# Word-level processing uses roughly 20x the memory of the raw text.
TEXT_BYTES_PER_STEP = 2 * 1024 * 1024
# Estimated per-row overhead, which keeps batches bounded even when the texts are empty.
ROW_BYTES = 256


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_STEP
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to at most ``max_bytes`` of ``text`` per batch, without ever splitting a row."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        row_sizes = pc.binary_length(rows["text"]).fill_null(0).to_numpy() + ROW_BYTES
        *full_slices, last_slice = bounded_slices(row_sizes, max_bytes)
        yield from (rows[row_slice] for row_slice in full_slices)
        pending = [rows[last_slice]]
    yield from pending


def group_aligned_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` so that no group spans batches. Assumes small groups."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = int(run_starts(*numbers(rows, *keys))[-1])
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def numbers(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named numeric columns as NumPy arrays. The columns must not contain nulls."""
    return [rows[name].to_numpy() for name in names]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``flat`` at the given element offsets."""
    buffers = [None, pa.py_buffer(offsets * flat.itemsize), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
