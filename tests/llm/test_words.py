"""Property-based tests comparing the Arrow array helpers with plain Python."""

import re
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm.batches import ROW_BYTES, text_batches, group_aligned_batches
from moodmill.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words

TEXTS = st.lists(
    st.none() | st.text(st.sampled_from("aZ9 _\n\x0b\x00É\xa0😀")), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(0, 2))
def test_split_words_matches_regex(texts, offset):
    column = pa.array(texts, pa.string())[offset:]
    lowercased = [(text or "").encode().lower().decode() for text in texts[offset:]]
    patterns = {
        WHITE_SPACE: r"[^ \x09-\x0d]+",
        NOT_ALPHANUMERIC: r"[0-9a-z\x80-\U0010ffff]+",
    }
    for separators, pattern in patterns.items():
        expected = [re.findall(pattern, text) for text in lowercased]
        assert split_words(column, separators).lists().to_pylist() == expected


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_text_batches_preserve_order_and_respect_size_limit(groups):
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in groups
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in text_batches(batches, 3 * ROW_BYTES)
    ]
    assert sum(rebatched, []) == sum(groups, [])
    assert all(1 <= len(texts) <= 3 for texts in rebatched)


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1).map(sorted), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = group_aligned_batches(
        pa.table({"key": keys}).to_batches(batch_size), ["key"]
    )
    runs = [
        list(run) for batch in batches for _, run in groupby(batch["key"].to_pylist())
    ]
    assert runs == [list(run) for _, run in groupby(keys)]
