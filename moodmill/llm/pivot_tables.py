"""Find all fingerprints within a small Hamming distance using pivot distance tables.

Each table row holds a fingerprint's distances to about seventy reference fingerprints, the pivots.
By the triangle inequality, two rows that differ by more than the threshold in any coordinate
cannot match. The exact distance is computed only for pairs that pass this filter.

The table also provides blocking keys, which avoids an all-pairs comparison. Pivots are grouped
into families, whose members differ from the family's first pivot only within one block of bits.
If two fingerprints agree on that block, their distances to the family differ by a constant, giving
them the same *signature*. With ``max_distance + 2`` families, a matching pair shares at least two
signatures, so each pair of signatures identifies a *cell*. Oversized cells are split recursively,
using families over the remaining (open) bits, until all cells are small. No step can miss a match.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import numbers, group_aligned_batches
from moodmill.llm.components import merge_roots
from moodmill.llm.ragged import row_pairs, run_ends
from moodmill.operators.lookup import lookup_join
from moodmill.workspace import materialize

MAX_CELL_ROWS = 128
ALL_BITS = -1
CELL_BYTES = 24
MEMBER_SCHEMA = "node long, fingerprint long, cell long, open_bits long"


def _random_bits(rng: np.random.Generator, count: int) -> np.ndarray:
    return np.frombuffer(rng.bytes(8 * count), "<i8")


def pivot_families(open_bits: int, max_distance: int) -> list[np.ndarray]:
    """Split the open bits among families, each with a base pivot plus one pivot per bit.

    Each additional pivot differs from the base in its own bit and a random subset of the block's
    earlier bits, so fingerprints share a signature only if they agree on the whole block.
    """
    rng = np.random.default_rng(open_bits % 2**64)
    bits = np.left_shift(1, np.arange(64))
    families = []
    for block in np.array_split(bits[bits & open_bits != 0], max_distance + 2):
        flip_masks = block | (
            np.bitwise_or.accumulate(block) & _random_bits(rng, len(block))
        )
        families.append(_random_bits(rng, 1) ^ np.append(0, flip_masks))
    return families


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def _split_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each member of a cell to one subcell per pair of pivot families."""
    for batch in batches:
        for open_bits in batch["open_bits"].unique().to_pylist():
            members = batch.filter(batch["open_bits"].to_numpy() == open_bits)
            nodes, fingerprints, cells = numbers(members, "node", "fingerprint", "cell")
            rng = np.random.default_rng([1, open_bits % 2**64])
            signatures, block_masks = [], []
            for pivots in pivot_families(open_bits, max_distance):
                distances = hamming_distance(fingerprints[:, None], pivots)
                signatures.append(
                    (distances - distances[:, :1]) @ _random_bits(rng, len(pivots))
                )
                block_masks.append(np.bitwise_or.reduce(pivots ^ pivots[0]))
            for i, j in combinations(range(len(signatures)), 2):
                subcells = cells + signatures[i] + signatures[j] + _random_bits(rng, 1)
                remaining_bits = np.full(
                    len(nodes), open_bits ^ block_masks[i] ^ block_masks[j]
                )
                columns = [nodes, fingerprints, subcells, remaining_bits]
                yield pa.record_batch(columns, batch.schema.names)


def partition_into_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each ``node`` and ``fingerprint`` to several cells so matches share a ``cell``."""
    # A cell with fewer open bits than families cannot be split, but never exceeds this row count.
    max_rows = max(MAX_CELL_ROWS, 2 ** (max_distance + 1))
    root_cell = {
        "cell": F.lit(0).cast("long"),
        "open_bits": F.lit(ALL_BITS).cast("long"),
    }
    pending = fingerprints.select("node", "fingerprint").withColumns(root_cell)
    finalized = []
    while True:
        members = pending.mapInArrow(partial(_split_cells, max_distance), MEMBER_SCHEMA)
        oversized = members.groupBy("cell").count().filter(F.col("count") > max_rows)
        oversized = materialize(oversized.select("cell"), "crowded-cells")
        oversized_bytes = oversized.count() * CELL_BYTES
        if not oversized_bytes:
            return reduce(DataFrame.unionByName, finalized, members).drop("open_bits")
        finalized.append(
            lookup_join(members, oversized, ["cell"], oversized_bytes, "left_anti")
        )
        pending = lookup_join(
            members, oversized, ["cell"], oversized_bytes, "left_semi"
        )
        pending = materialize(pending.select(members.columns), "crowded-members")


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots = np.concatenate(pivot_families(ALL_BITS, max_distance))
    for members in group_aligned_batches(batches, ["cell"]):
        nodes, fingerprints, cells = numbers(members, "node", "fingerprint", "cell")
        distances = hamming_distance(fingerprints[:, None], pivots)
        roots = np.arange(len(nodes))
        for left, right in row_pairs(roots + 1, run_ends(cells)):
            is_candidate = (
                np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                hamming_distance(fingerprints[left], fingerprints[right])
                <= max_distance
            )
            roots = merge_roots(roots, left[is_match], right[is_match])
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``node`` to ``root`` links that connect fingerprints within ``max_distance``.

    ``fingerprints`` has one row per distinct ``fingerprint``, identified by ``node``. The links
    form the same connected components as all matching pairs would, but each cell emits fewer
    links than it has members.
    """
    cells = (
        partition_into_cells(fingerprints, max_distance)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(partial(_link_cells, max_distance), "node long, root long")
