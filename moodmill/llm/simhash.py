"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import text_batches
from moodmill.llm.components import connected_components
from moodmill.llm.documents import drop_documents, select_id_and_text, materialize_ids
from moodmill.llm.pivot_tables import link_fingerprints
from moodmill.llm.ragged import parent_indices
from moodmill.llm.words import WHITE_SPACE, Words, split_words
from moodmill.operators.skew import join_skewed
from moodmill.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def _build_shingles(words: Words, width: int) -> tuple[pa.Array, np.ndarray]:
    """Return all word shingles and the index of the text each one comes from.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    text_indices = parent_indices(words.counts)
    n_windows = max(len(text_indices) - width + 1, 0)
    columns = [words.values.slice(shift, n_windows) for shift in range(width)]
    same_text = text_indices[:n_windows] == text_indices[width - 1 :]
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < width))
    shingles = [
        pc.binary_join_element_wise(*columns, " ").filter(same_text),
        pc.binary_join(words.lists().take(short_indices), " "),
    ]
    return pa.concat_arrays(shingles), np.concatenate(
        [text_indices[:n_windows][same_text], short_indices]
    )


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return one integer per text, with the bits that are set in more than half of its hashes."""
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=n_texts * 256).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=n_texts)[:, None]
    )
    return np.packbits(is_majority, axis=1).view(np.int64).ravel()


def _fingerprint_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in text_batches(batches):
        shingles, text_indices = _build_shingles(
            split_words(docs["text"], WHITE_SPACE), width
        )
        encoded = shingles.view(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED))
        bits = _majority_bits(
            np.fromiter(hashes, np.uint64, len(text_indices)), text_indices, len(docs)
        )
        yield pa.record_batch({"doc_id": docs["doc_id"], "fingerprint": bits})


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` (as a long) for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. The words of each shingle are joined
    with a space and hashed with XXH64; repeated shingles count every time. Ties resolve to a 0 bit,
    so a null or blank text has a fingerprint of zero.
    """
    schema = "doc_id long, fingerprint long"
    return select_id_and_text(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words), schema
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. The search
    is exact and runs on deduplicated fingerprints. Null and blank texts form an ordinary cluster.
    A row with a null id is assigned to the cluster of an identical fingerprint but adds no edges.
    Other columns are ignored.
    """
    fingerprints = materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("count")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    edges = link_fingerprints(nodes.filter(F.col("node").isNotNull()), max_distance)
    clusters = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", "count", F.coalesce("component_id", "node").alias("component_id")
    )
    return join_skewed(fingerprints, clusters, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows that share an id are deduplicated to one row. All rows with a null id are kept.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    id_flags = clusters.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads"),
        (F.count("*") > 1).alias("repeated"),
    )
    duplicates = materialize(id_flags.filter("NOT leads OR repeated"), "duplicates")
    unique_docs = drop_documents(docs, duplicates)
    repeated_ids = duplicates.filter("leads")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_ids = materialize_ids(repeated_ids)
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"]))
