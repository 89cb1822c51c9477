"""Ragged array helpers for variable-length lists stored in one flat NumPy array within a task."""

from collections.abc import Iterator

import numpy as np

# Number of row pairs a task compares at a time.
PAIRS_PER_STEP = 100_000


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` by bit mask or constant division, both much faster in NumPy."""
    if divisor & (divisor - 1) == 0:
        return values & (divisor - 1)
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def run_ends(*keys: np.ndarray) -> np.ndarray:
    """For each row, return the exclusive end index of its run of equal keys."""
    bounds = np.append(run_starts(*keys), len(keys[0]))
    return np.repeat(bounds[1:], np.diff(bounds))


def bounded_slices(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield row slices costing at most ``max_cost``. A row over the limit gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + max_cost, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def row_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row ``i`` with the rows in ``range(starts[i], stops[i])``, in small chunks."""
    counts = stops - starts
    for rows in bounded_slices(counts, PAIRS_PER_STEP):
        yield parent_indices(counts[rows]) + rows.start, concat_ranges(
            starts[rows], counts[rows]
        )
