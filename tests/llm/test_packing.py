"""Tests for sequence packing against direct tokenizer output and hand-computed bin packings."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodmill.errors import InputError
from moodmill.llm import queries
from moodmill.llm.bin_search import (
    best_fit_decreasing,
    bin_count_lower_bound,
    improve_by_exchanges,
)
from moodmill.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from moodmill.llm.tokenizing import resolve_tokenizer_path
from tests.handmade import read_rows, collect_sorted_rows
from tests.llm.handmade import EDGE_CASE_TEXTS, prose, table


def reference_chunks(docs, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validated_sequence_lengths(packed_df, capacity):
    """Return each sequence's token count, asserting that it has no gaps and fits the capacity."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == seq_lengths[sequence_id] <= capacity - length
        seq_lengths[sequence_id] += length
    return list(seq_lengths.values())


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    chunks = reference_chunks(
        docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 2_048
    )
    packed_df = queries.packed_documents(spark, sample_dir)
    expected = sorted((*metadata, zlib.crc32(ids)) for *metadata, ids in chunks)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    seq_lengths = validated_sequence_lengths(packed_df, 2_048)
    assert len(seq_lengths) <= 1.005 * sum(seq_lengths) / 2_048


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_edge_case_documents(spark, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        prose(1, 20_000),
        *(prose(n, n) for n in range(40)),
    ]
    docs = [*enumerate(texts), *[(3, "one")] * 300, (None, "no id")]
    chunks_df = tokenize_pieces(table(spark, "documents", docs), path, 0, 32)
    packed_df = pack_pieces(chunks_df, 32, shard_pieces=200)
    expected = list(reference_chunks(docs, path, 32))
    assert sorted(
        collect_sorted_rows(packed_df.select(chunks_df.columns)), key=repr
    ) == sorted(expected, key=repr)
    assert min(validated_sequence_lengths(packed_df, 32)) > 0
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 32])
    ]
    assert sorted(unpacked, key=repr) == sorted(
        ((chunk[0], chunk[-1]) for chunk in expected), key=repr
    )
    with pytest.raises(InputError, match="from 1 to 31"):
        pack_pieces(chunks_df, 31)


@pytest.mark.parametrize(
    "bins",
    [
        pytest.param([[20], [12], [5]], id="a move"),
        pytest.param([[12, 5], [9, 8], [6]], id="one for one"),
        pytest.param([[8, 8], [6, 6, 6], [6]], id="two for one"),
    ],
)
def test_exchanges_reduce_bin_count(bins):
    assert len(improve_by_exchanges(bins, 20)) == 2


def test_local_search_outperforms_best_fit_on_hard_input():
    rng = random.Random(2)
    lengths = [rng.randint(400, 900) for _ in range(1_500)]
    initial_bins = best_fit_decreasing(lengths, 2_048)
    excess = len(improve_by_exchanges(initial_bins, 2_048)) - bin_count_lower_bound(
        lengths, 2_048
    )
    assert excess < (len(initial_bins) - bin_count_lower_bound(lengths, 2_048)) / 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_exchanges_preserve_items_and_never_decrease_sum_of_squared_loads(lengths):
    for initial_bins in (
        best_fit_decreasing(lengths, 30),
        [[length] for length in lengths],
    ):
        bins = improve_by_exchanges(initial_bins, 30)
        assert sorted(sum(bins, [])) == sorted(lengths)
        assert all(0 < sum(items) <= 30 for items in bins)
        assert sum(sum(items) ** 2 for items in bins) >= sum(
            sum(items) ** 2 for items in initial_bins
        )
