"""Search one segment of a positional index for word windows (n-grams) from benchmark items."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.postings import POSITION_BITS, decode_postings, tokenize_terms
from moodmill.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

CANDIDATES_PER_STEP = 500_000
PASSAGE_SCHEMA = "segment long, ordinal long, doc_id long, item_id string, exact boolean, start long, end long"
WINDOWS_SCHEMA = (
    "terms array<string>, item_ids array<string>, words array<int>, "
    "items array<int>, starts array<int>, sizes array<int>"
)


def build_windows(items: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Build the sliding windows for a block of items and return them as a single row.

    ``words`` holds indices into the ``terms`` dictionary. ``items``, ``starts`` and ``sizes`` give
    each window's item index, offset in ``words`` and length.
    """
    words = tokenize_terms(items["text"])
    terms = words.values.dictionary_encode()
    n_windows = np.maximum(words.counts - window_size + 1, words.counts > 0)
    columns = {
        "terms": terms.dictionary,
        "item_ids": items["item_id"],
        "words": terms.indices,
        "items": parent_indices(n_windows).astype(np.int32),
        "starts": concat_ranges(
            lengths_to_offsets(words.counts)[:-1], n_windows
        ).astype(np.int32),
        "sizes": np.repeat(np.minimum(words.counts, window_size), n_windows).astype(
            np.int32
        ),
    }
    arrays = [
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in columns.values()
    ]
    return pa.record_batch(arrays, list(columns))


@dataclass(frozen=True)
class Windows:
    """Sliding windows for a block of items.

    Each window is a row of ``term_ids``, with the words' offsets within the window in ``places``.
    Short windows are padded by repeating the last word at the same offset.
    """

    terms: pa.Array
    item_ids: pa.Array
    item_of_window: np.ndarray
    term_ids: np.ndarray
    places: np.ndarray

    @classmethod
    def of_block(cls, block: pa.Table) -> "Windows":
        """Decode the windows from one row produced by ``build_windows``."""
        words, items, starts, sizes = (
            block[name][0].values.to_numpy()
            for name in ("words", "items", "starts", "sizes")
        )
        offsets = np.minimum(
            np.arange(sizes.max(initial=1), dtype=np.int32), sizes[:, None] - 1
        )
        terms = block["terms"][0].values
        item_ids = block["item_ids"][0].values
        return cls(
            terms,
            item_ids,
            items.astype(np.int64),
            words[starts[:, None] + offsets],
            offsets,
        )


class PostingLists:
    """A segment's posting lists for the query terms, stored as one sorted array."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        term_ids = pc.index_in(rows["term"], value_set=terms).to_numpy()
        gaps = rows["gaps"].combine_chunks().take(np.argsort(term_ids))
        self.lengths = np.zeros(len(terms), np.int64)
        self._positions, self.lengths[np.sort(term_ids)] = decode_postings(gaps)
        keys = (parent_indices(self.lengths) << POSITION_BITS) + self._positions
        self._keys = np.append(keys, (len(terms) + 1) << POSITION_BITS)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[
            concat_ranges(
                lengths_to_offsets(self.lengths)[term_ids], self.lengths[term_ids]
            )
        ]

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``.

        If there is none, the result is a value far beyond the end of the segment.
        """
        base_keys = term_ids.astype(np.int64) << POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base_keys + min_positions)]
            - base_keys
        )


def _intersect_postings(
    postings: PostingLists, term_ids: np.ndarray, offsets: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices and starts where every word is within ``slop`` of its offset.

    Candidate starts come from the rarest term's posting list and are filtered by the remaining
    terms in order of increasing frequency.
    """
    frequency_order = np.argsort(postings.lengths[term_ids], axis=1)
    term_ids, offsets = (
        np.take_along_axis(array, frequency_order, 1).T for array in (term_ids, offsets)
    )
    windows = parent_indices(postings.lengths[term_ids[0]])
    starts = postings.positions(term_ids[0]) - offsets[0][windows]
    for term, offset in zip(term_ids[1:], offsets[1:]):
        expected = starts + offset[windows]
        within_slop = (
            postings.next_position(term[windows], expected - slop) <= expected + slop
        )
        windows = windows[within_slop]
        starts = starts[within_slop]
    return windows, starts


def _find_occurrences(
    postings: PostingLists, term_ids: np.ndarray, offsets: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window index, start and earliest end of each in-order match."""
    windows, starts = _intersect_postings(postings, term_ids, offsets, slop)
    if not slop:
        return windows, starts, starts + offsets[windows, -1] + 1
    # Words inserted before the rarest term shift the actual start to the left.
    windows = np.repeat(windows, slop + 1)
    starts = (starts[:, None] - np.arange(slop + 1)).ravel()
    is_start = postings.next_position(term_ids[windows, 0], starts) == starts
    windows, starts, last_positions = (
        windows[is_start],
        starts[is_start],
        starts[is_start],
    )
    for term, offset, step in zip(term_ids.T[1:], offsets.T[1:], np.diff(offsets).T):
        last_positions = postings.next_position(
            term[windows], last_positions + step[windows]
        )
        within_slop = last_positions - starts <= offset[windows] + slop
        windows = windows[within_slop]
        starts = starts[within_slop]
        last_positions = last_positions[within_slop]
    return windows, starts, last_positions + 1


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals, given as ``(start, end)`` rows."""
    spans = spans[np.argsort(spans[:, 0])]
    max_ends = np.maximum.accumulate(np.append(-1, spans[:, 1]))
    group_starts = np.flatnonzero(spans[:, 0] >= max_ends[:-1])
    return np.column_stack(
        [spans[group_starts, 0], max_ends[np.append(group_starts, len(spans))[1:]]]
    )


def find_passages(windows: Windows, slop: int, rows: pa.Table) -> pa.Table:
    """Return the passages in one segment's documents covered by each item's matching windows."""
    is_doc_list = pc.is_null(rows["term"])
    documents = rows.filter(is_doc_list)
    doc_offsets = lengths_to_offsets(documents["lengths"][0].values.to_numpy())
    postings = PostingLists(rows.filter(pc.invert(is_doc_list)), windows.terms)
    min_term_freqs = postings.lengths[windows.term_ids].min(axis=1)
    candidates = np.flatnonzero(min_term_freqs)

    # Pack the item index and exact-match flag into a tag above the position bits, so only spans
    # with the same tag can overlap.
    spans = np.zeros((0, 2), np.int64)
    for chunk in bounded_slices(
        min_term_freqs[candidates] * (slop + 1), CANDIDATES_PER_STEP
    ):
        window_ids = candidates[chunk]
        offsets = windows.places[window_ids]
        matched, starts, ends = _find_occurrences(
            postings, windows.term_ids[window_ids], offsets, slop
        )
        tags = 2 * windows.item_of_window[window_ids[matched]] + (
            ends - starts == offsets[matched, -1] + 1
        )
        in_one_document = (
            ends <= doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
        )
        new_spans = np.column_stack([starts, ends]) + (tags[:, None] << POSITION_BITS)
        spans = _merge_overlaps(np.vstack([spans, new_spans[in_one_document]]))

    (tags, _), (starts, ends) = np.divmod(spans.T, 1 << POSITION_BITS)
    ordinals = np.searchsorted(doc_offsets, starts, "right") - 1
    return pa.table(
        {
            "segment": pa.repeat(documents["segment"][0], len(spans)),
            "ordinal": ordinals,
            "doc_id": documents["doc_ids"][0].values.take(ordinals),
            "item_id": windows.item_ids.take(tags // 2),
            "exact": tags % 2 == 1,
            "start": starts - doc_offsets[ordinals],
            "end": ends - doc_offsets[ordinals],
        }
    )
