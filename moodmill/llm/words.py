"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodmill.llm.batches import to_binary_array, flatten_bytes
from moodmill.llm.ragged import lengths_to_offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Every ASCII character other than a letter or a digit.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPACE = ord(" ")


class Words(NamedTuple):
    """The flattened words of a batch of texts, in order, and the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    def lists(self) -> pa.Array:
        """Return one list of words per text."""
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.counts).astype(np.int32), self.values
        )


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split on runs of ASCII ``separators``, optionally lowercasing A-Z. Nulls yield no words."""
    uppercase, lowercase = (ascii_uppercase, ascii_lowercase) if lower else ("", "")
    translation_table = bytes.maketrans(
        uppercase.encode() + separators, lowercase.encode() + b" " * len(separators)
    )
    data, offsets = flatten_bytes(texts.fill_null(""))
    normalized = np.insert(data, offsets, SPACE).tobytes().translate(translation_table)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(normalized, np.uint8) == SPACE))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return Words(
        to_binary_array(word_bytes, lengths_to_offsets(ends - starts)).view(
            pa.string()
        ),
        counts,
    )
