"""Pivot-permutation index for approximate cosine similarity search using inverted lists.

A vector's *permutation* lists its nearest pivots in order of distance. The vector is added to one
inverted list for each pair among the first few pivots. Two members of a list are a candidate pair
if their permutations share enough pivots, and cosine similarity is computed only for candidates.

Pivots are random directions rather than sampled rows. The probability of finding a pair therefore
depends only on its angle, and a large group of near duplicates cannot dominate the pivots and
make its own permutations unstable.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.matrices import lists_to_matrix
from moodmill.llm.batches import numbers, group_aligned_batches
from moodmill.llm.components import merge_roots
from moodmill.llm.ragged import bounded_slices, row_pairs, run_ends
from moodmill.operators.lookup import lookup_join
from moodmill.workspace import materialize

# Long inverted lists are split into blocks. Each pair of blocks is a tile, processed by one task.
TILE_KEYS = ["scope", "low_pivot", "high_pivot", "low_block", "high_block"]
LIST_BYTES = 64
NUMBERS_PER_STEP = 1_000_000


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. The defaults give over 99% recall at cosine 0.98, higher for closer pairs.

    ``pivots`` is the pivot count and ``described`` is the permutation length. The first ``posted``
    pivots select the inverted lists, and candidates must share at least ``min_shared`` pivots.
    More pivots make the lists shorter; a lower cosine threshold needs a higher ``posted`` or
    fewer pivots. Lists are split into blocks of about ``block_rows`` rows.
    """

    pivots: int = 4_096
    described: int = 16
    posted: int = 6
    min_shared: int = 6
    block_rows: int = 128
    seed: int = 0


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, zero-padding the shorter ones."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _generate_pivots(settings: IndexSettings, dim: int) -> np.ndarray:
    # Cap the count in low dimensions, where pivots would be closer together than near duplicates.
    n_pivots = max(min(settings.pivots, 2 ** (dim + 2)), settings.described)
    pivots = np.random.default_rng([settings.seed, dim]).standard_normal(
        (dim, n_pivots)
    )
    return pivots / np.linalg.norm(pivots, axis=0)


def _compute_permutations(settings: IndexSettings, vectors: pa.Array) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    top_k = settings.described
    permutations = np.zeros((len(dims), top_k), np.int32)
    for dim in np.unique(dims).tolist():
        pivots = _generate_pivots(settings, dim)
        row_indices = np.flatnonzero(dims == dim)
        for chunk in bounded_slices(
            np.full(len(row_indices), pivots.shape[1]), NUMBERS_PER_STEP
        ):
            distances = -normalize_rows(vectors.take(row_indices[chunk])) @ pivots
            nearest_pivots = np.argpartition(distances, top_k - 1, axis=1)[:, :top_k]
            order = np.argsort(np.take_along_axis(distances, nearest_pivots, 1), axis=1)
            permutations[row_indices[chunk]] = np.take_along_axis(
                nearest_pivots, order, 1
            )
    offsets = np.arange(len(dims) + 1, dtype=np.int32) * top_k
    return pa.ListArray.from_arrays(offsets, permutations.ravel())


def add_permutations(vectors: DataFrame, settings: IndexSettings) -> DataFrame:
    """Add the ``permutation`` of each ``embedding``, which must be finite and non-zero."""

    def compute_batch(embeddings: pa.Array) -> pa.Array:
        return _compute_permutations(settings, embeddings)

    return vectors.withColumn(
        "permutation", F.arrow_udf(compute_batch, "array<int>")("embedding")
    )


def _assign_tiles(vectors: DataFrame, settings: IndexSettings) -> DataFrame:
    """Add each ``node`` to its inverted lists, once per tile that contains its ``block``."""
    nearest_pivots = F.slice("permutation", 1, settings.posted)
    with_pivots = vectors.withColumn("posted", F.sort_array(nearest_pivots))
    pivot_pairs = [
        F.struct(
            F.col("posted")[low].alias("low_pivot"),
            F.col("posted")[high].alias("high_pivot"),
        )
        for low, high in combinations(range(settings.posted), 2)
    ]
    postings = with_pivots.select(
        "scope", F.inline(F.array(*pivot_pairs)), "node", "permutation"
    )
    n_blocks = F.ceil(F.count("*") / settings.block_rows).cast("int")
    long_lists = (
        postings.groupBy(TILE_KEYS[:3])
        .agg(n_blocks.alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    long_lists = materialize(long_lists, "long-lists")
    return (
        lookup_join(
            postings, long_lists, TILE_KEYS[:3], long_lists.count() * LIST_BYTES, "left"
        )
        .fillna(1, "n_blocks")
        .withColumn("block", F.pmod(F.hash("node"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .select(*TILE_KEYS, "block", "node", "permutation")
    )


def _iter_candidate_pairs(
    settings: IndexSettings, members: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield row pairs that share enough pivots, each only from its first common inverted list."""
    permutations = lists_to_matrix(members["permutation"])
    tile_keys = numbers(members, *TILE_KEYS)
    _, _, high_pivots, low_blocks, high_blocks = tile_keys
    prefixes = permutations[:, : settings.posted]
    lower_pivots = np.where(prefixes < high_pivots[:, None], prefixes, -1)
    block_ends = run_ends(*tile_keys, *numbers(members, "block"))
    right_starts = np.where(
        low_blocks == high_blocks, np.arange(len(members)) + 1, block_ends
    )
    for left, right in row_pairs(right_starts, run_ends(*tile_keys)):
        is_first_list = (lower_pivots[left, :, None] == prefixes[right, None, :]).sum(
            axis=(1, 2)
        ) == 1
        left = left[is_first_list]
        right = right[is_first_list]
        n_shared = (permutations[left, :, None] == permutations[right, None, :]).sum(
            axis=(1, 2)
        )
        yield np.stack([left, right])[:, n_shared >= settings.min_shared]


def _retrieve_candidates(
    settings: IndexSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in group_aligned_batches(batches, TILE_KEYS):
        has_candidate = np.zeros(len(members), bool)
        for pairs in _iter_candidate_pairs(settings, members):
            has_candidate[pairs] = True
        yield members.filter(has_candidate)


def _verify_candidates(
    settings: IndexSettings, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in group_aligned_batches(batches, TILE_KEYS):
        (nodes, counts), unit_vectors = numbers(
            members, "node", "count"
        ), normalize_rows(members["embedding"])
        roots = np.arange(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        for pairs in _iter_candidate_pairs(settings, members):
            for chunk in bounded_slices(
                np.full(pairs.shape[1], unit_vectors.shape[1]), NUMBERS_PER_STEP
            ):
                matches = pairs[:, chunk][
                    :, np.vecdot(*unit_vectors[pairs[:, chunk]]) >= min_cosine
                ]
                np.add.at(n_links, matches.ravel(), counts[matches[::-1].ravel()])
                roots = merge_roots(roots, *matches)
        links = pa.record_batch(
            {"node": nodes, "root": nodes[roots], "n_links": n_links}
        )
        yield links.filter(n_links > 0)


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "block")


def link_vectors(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Link similar vectors within each ``scope``. A ``node`` represents ``count`` identical rows.

    The inverted lists hold no embeddings; these are joined in only for members with a candidate.
    Pairs are never shuffled. For each linked ``node``, a tile emits a ``root`` it is connected to
    and ``n_links``, the number of rows it matches in that tile. No link is counted in two tiles.
    """
    tiles = _assign_tiles(vectors, settings)
    candidates = _partition_by_tile(tiles).mapInArrow(
        partial(_retrieve_candidates, settings), tiles.schema
    )
    members = candidates.join(vectors.select("node", "count", "embedding"), "node")
    return _partition_by_tile(members).mapInArrow(
        partial(_verify_candidates, settings, min_cosine),
        "node long, root long, n_links long",
    )
