"""A positional inverted index of a corpus, stored as a table.

The index is partitioned by document rather than by term. Each task indexes its input documents in
*segments* of a few megabytes, so building needs no shuffle and even the most frequent term has
short posting lists. A position is a zero-based word offset within a segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.batches import to_binary_array, flatten_bytes, text_batches
from moodmill.llm.documents import select_id_and_text
from moodmill.llm.ragged import lengths_to_offsets
from moodmill.llm.words import NOT_ALPHANUMERIC, Words, split_words
from moodmill.operators.lookup import lookup_join, estimate_word_table_bytes

SEGMENT_BYTES = 8 * 1024 * 1024
# Each segment has one row per term, plus one row with a null term that lists its documents.
INDEX_SCHEMA = (
    "segment long, term string, gaps binary, doc_ids array<long>, lengths array<long>"
)
POSITION_BITS = 32


def tokenize_terms(texts: pa.Array) -> Words:
    """Split texts into runs of letters, digits and non-ASCII characters, lowercasing A to Z."""
    return split_words(texts, NOT_ALPHANUMERIC)


def _encode_postings(term_ids: np.ndarray) -> pa.Array:
    """Delta-encode each term's positions as 32-bit gaps, which compress well."""
    keys = term_ids.astype(np.int64) << POSITION_BITS
    keys += np.arange(len(keys))
    keys.sort()
    positions = keys.astype("<i4")
    offsets = lengths_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return to_binary_array(gaps, offsets)


def decode_postings(gaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode posting lists into their concatenated positions and the length of each list."""
    data, offsets = flatten_bytes(gaps)
    prefix_sums = lengths_to_offsets(data.view("<i4"))
    offsets = offsets // 4
    lengths = np.diff(offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths), lengths


def _index_segments(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = ["segment", "term", "gaps", "doc_ids", "lengths"]
    first_segment = TaskContext.get().partitionId() << 32
    list_type = pa.list_(pa.int64())
    for segment, docs in enumerate(text_batches(batches, max_bytes), first_segment):
        words = tokenize_terms(docs["text"])
        terms = words.values.dictionary_encode()
        gaps = _encode_postings(terms.indices.to_numpy())
        null_lists = pa.nulls(len(gaps), list_type)
        yield pa.record_batch(
            [
                np.full(len(gaps), segment),
                terms.dictionary,
                gaps,
                null_lists,
                null_lists,
            ],
            column_names,
        )
        doc_columns = [
            pa.array([values], list_type)
            for values in (docs["doc_id"].to_pylist(), words.counts)
        ]
        null_term_columns = [pa.nulls(1, pa.string()), pa.nulls(1, pa.binary())]
        yield pa.record_batch(
            [pa.array([segment]), *null_term_columns, *doc_columns], column_names
        )


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index that can be built once and searched for any number of benchmarks."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word in ``docs`` and write the index to the new directory ``path``."""
        rows = select_id_and_text(docs).mapInArrow(
            partial(_index_segments, segment_bytes), INDEX_SCHEMA
        )
        write_options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
        rows.write.options(**write_options).parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(INDEX_SCHEMA).parquet(path))

    def _document_lists(self) -> DataFrame:
        return self.rows.filter(F.col("lengths").isNotNull())

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``n_words``, keyed by ``(segment, ordinal)``."""
        entries = F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias(
            "ordinal", "entry"
        )
        exploded = self._document_lists().select("segment", entries)
        return exploded.select("segment", "ordinal", "entry.*").toDF(
            "segment", "ordinal", "doc_id", "n_words"
        )

    def segments(self) -> DataFrame:
        """Return each ``segment`` with the ``doc_ids`` and ``lengths`` of its documents."""
        return self._document_lists().select("segment", "doc_ids", "lengths")

    def postings_of(self, query_terms: DataFrame) -> DataFrame:
        """Join ``query_terms`` on ``term`` to the posting lists (``gaps``) of each ``segment``."""
        table_bytes = estimate_word_table_bytes(
            query_terms.select(F.col("term").alias("word"))
        )
        postings = self.rows.select("segment", "term", "gaps")
        return lookup_join(postings, query_terms, ["term"], table_bytes)
