"""Chat template rendering, parsing and loss masking."""

import re
from collections.abc import Callable, Collection, Sequence

import numpy as np

# Special tokens delimit each turn's text, so no token can cross the boundaries of that text.
START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")


def escape(text: str) -> str:
    r"""Escape special-token syntax by inserting an extra backslash between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape``, restoring the original text exactly."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(
    turns: Sequence[tuple[str, str]],
    trained_roles: Collection[str],
    train_on_end: bool = False,
) -> tuple[str, list[tuple[int, int]]]:
    """Render ``(role, text)`` turns. Return the text and the sorted character spans to train on."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        header = f"{START}{escape(role)}{SEPARATOR}"
        body = escape(text)
        parts += [header, body, END]
        start = length + len(header)
        length = length + len(header) + len(body) + len(END)
        if role in trained_roles:
            spans.append((start, length if train_on_end else length - len(END)))
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse text produced by ``render`` back into ``(role, text)`` turns."""
    turns = (
        turn.removeprefix(START).split(SEPARATOR) for turn in formatted.split(END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


def overlap_mask(
    starts: np.ndarray, ends: np.ndarray, spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap any span, using two binary searches per span."""
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        mask[ends.searchsorted(start, "right") : starts.searchsorted(end)] |= (
            start < end
        )
    return mask


def masked_text(
    decode: Callable[[np.ndarray], str], ids: np.ndarray, mask: np.ndarray
) -> str:
    """Decode, unescape and concatenate the runs of token ids selected by the loss mask."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return "".join(
        unescape(decode(ids[start:end])) for start, end in bounds.reshape(-1, 2)
    )
