"""Pack documents into few training sequences, splitting only those that exceed the capacity."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.errors import InputError
from moodmill.llm.batches import to_binary_array, text_batches
from moodmill.llm.bin_search import best_fit_decreasing, improve_by_exchanges
from moodmill.llm.documents import select_id_and_text
from moodmill.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges
from moodmill.llm.tokenizing import TextEncoder, broadcast_tokenizer
from moodmill.workspace import materialize

SEQUENCE_TOKENS = 2_048
# Each shard wastes about one sequence, which is one in several thousand at this size.
SHARD_PIECES = 16_384
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _tokenize_and_chunk(
    definition: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for docs in text_batches(batches):
        encoder = encoder or TextEncoder(definition.value)
        token_ids, offsets = encoder.encode(docs["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = (doc_lengths + capacity - 1) // capacity
        doc_indices = parent_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": to_binary_array(token_ids, lengths_to_offsets(piece_lengths)),
            }
        )


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` in the document, its
    ``length`` and its token ``ids`` as little-endian 32-bit integers. A null or empty text yields
    only the end token. Duplicate rows and rows with a null id are tokenized like any other, and
    extra columns are ignored.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_and_chunk, definition, end_id, capacity), PIECE_SCHEMA
    )


def _pack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    bins = best_fit_decreasing(pieces["length"].to_pylist(), capacity)
    bins = improve_by_exchanges(bins, capacity)
    lengths = np.concatenate(bins)
    pieces_per_bin = [len(bin_items) for bin_items in bins]
    bin_indices = parent_indices(pieces_per_bin)
    starts = lengths_to_offsets(lengths)[:-1]
    offsets = starts - starts[lengths_to_offsets(pieces_per_bin)[bin_indices]]
    # Equal-length pieces are interchangeable, so sorting pieces and slots by length aligns them.
    slot_order = np.argsort(lengths, kind="stable")
    base_sequence_id = pieces["sequence_id"][0].as_py()
    return (
        pieces.drop_columns("sequence_id")
        .append_column(
            "sequence_id", pa.array(base_sequence_id + bin_indices[slot_order])
        )
        .append_column("offset", pa.array(offsets[slot_order]))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Pieces are distributed randomly into shards of about ``shard_pieces`` rows, so every shard has
    the same length distribution and no source or duplicate group is concentrated in one. Each
    shard is packed in one task with best-fit decreasing, then improved by exchanges. Sequences
    have no gaps. All input columns are shuffled, so drop ``ids`` if only the layout is needed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize the row ids so that shard assignment is stable across task retries.
    with_row_ids = pieces.withColumn("sequence_id", F.monotonically_increasing_id())
    materialized = materialize(with_row_ids, "pieces")
    n_pieces, n_valid = materialized.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise InputError(f"Every piece must have a length from 1 to {capacity}.")
    shard_id = F.pmod(
        F.xxhash64("sequence_id"), max(1, math.ceil(n_pieces / shard_pieces))
    )
    # Key each shard by the first id in its own range of sequence ids.
    sharded = materialized.withColumn("sequence_id", F.shiftleft(shard_id, 32))
    schema = sharded.withColumn("offset", F.col("sequence_id")).schema
    return sharded.groupBy("sequence_id").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
