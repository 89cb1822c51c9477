"""Partition the tokens of encoded texts by word-weight block, and aggregate their scores by text."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import numbers, text_batches
from moodmill.llm.lm_words import (
    BlockPartitioner,
    WordRanking,
    WordWeights,
    build_events,
    hash_rows,
)
from moodmill.llm.maxent import MaxEnt
from moodmill.llm.ragged import lengths_to_offsets, concat_ranges, run_starts
from moodmill.llm.shipping import BroadcastDataclass

# An n-gram history that would fill more than this fraction of a block is split to limit skew.
HOT_KEY_FRACTION = 0.25
# Scores are summed in fixed point with this unit, so totals do not depend on summation order.
SCORE_UNIT = 2.0**-24
# Each batch of texts sends a payload to every block, so small batches would produce tiny payloads.
PARTITION_BATCH_BYTES = 8 * 1024 * 1024
# The first rows of a payload hold its events. The next two hold each event's training flag and
# the delta-encoded index of its text within the batch.
SEEN, STEPS = 4, 5


def _compress(rows: Sequence[np.ndarray], starts: Sequence[int] = (0,)) -> list[bytes]:
    """Split integer rows at the column offsets ``starts`` and compress each slice into a payload.

    Values are stored as byte planes, omitting the high-order bytes that a row never uses.
    """
    widths = [
        8 if row.min() < 0 else (int(row.max()).bit_length() + 7) // 8 for row in rows
    ]
    planes = np.empty((sum(widths), len(rows[0])), np.uint8)
    for row, row_planes in zip(rows, np.split(planes, np.cumsum(widths))):
        for byte_index, plane in enumerate(row_planes):
            np.right_shift(row, 8 * byte_index, out=plane, casting="unsafe")
    return [
        bytes([len(rows), *widths])
        + chunk.shape[1].to_bytes(4)
        + pa.compress(chunk.ravel(), "zstd", asbytes=True)
        for chunk in np.split(planes, starts[1:], axis=1)
    ]


def _decompress(parcels: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded payloads concatenated column-wise, and the column count of each."""
    n_rows = parcels[0][0]
    payload_widths = [payload[1 : n_rows + 1] for payload in parcels]
    sizes = [int.from_bytes(payload[n_rows + 1 : n_rows + 5]) for payload in parcels]
    max_widths = np.max([list(widths) for widths in set(payload_widths)], axis=0)
    plane_offsets = lengths_to_offsets(max_widths)
    column_offsets = lengths_to_offsets(sizes)
    indices_by_widths = {
        widths: concat_ranges(plane_offsets[:-1], list(widths))
        for widths in set(payload_widths)
    }
    planes = np.zeros((plane_offsets[-1], column_offsets[-1]), np.uint8)
    for payload, plane_indices, start, size in zip(
        parcels,
        map(indices_by_widths.get, payload_widths),
        column_offsets.tolist(),
        sizes,
    ):
        buffer = pa.decompress(payload[n_rows + 5 :], len(plane_indices) * size, "zstd")
        planes[plane_indices, start : start + size] = np.frombuffer(
            buffer, np.uint8
        ).reshape(len(plane_indices), size)
    rows = np.zeros(
        (n_rows, column_offsets[-1]), np.uint32 if max_widths.max() <= 4 else np.int64
    )
    for row, row_planes in zip(rows, np.split(planes, plane_offsets[1:])):
        for plane in row_planes[::-1]:
            row <<= 8
            row |= plane
    return rows, np.array(sizes)


def _merge_heavy_hitters(summaries: list[np.ndarray], n_kept: int) -> np.ndarray:
    """Merge key-count summaries, decrementing all counts until at most ``n_kept`` keys remain."""
    keys, counts = np.hstack(summaries)
    order = np.argsort(keys, stable=True)
    starts = run_starts(keys[order])
    keys = keys[order[starts]]
    counts = np.add.reduceat(counts[order], starts)
    if len(keys) > n_kept:
        counts -= np.partition(counts, -n_kept - 1)[-n_kept - 1]
    return np.array([keys, counts]).compress(counts > 0, axis=1)


def _count_pairs(
    words: BroadcastDataclass,
    blocks: BlockPartitioner,
    n_kept: int,
    among: np.ndarray | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one summary of a task's hot word pairs, limited to the sorted keys ``among`` if given.

    The summary has at most ``n_kept`` rows. Counts are exact if there are no more distinct pairs
    than that. Otherwise they are underestimated by less than the token count divided by ``n_kept``
    (Misra and Gries, 1982).
    """
    summaries = [np.zeros((2, 0), np.int64)]
    n_buffered = 0
    for texts in text_batches(batches):
        pairs = words.value.decode(texts).before("words", (1, 2))
        for distance in range(2):
            pairs = pairs.compress(blocks.word_parts(pairs[distance]) > 1, axis=1)
        pair_counts = np.array(np.unique(hash_rows(*pairs), return_counts=True))
        if among is not None:
            pair_counts = pair_counts[
                :, among[np.searchsorted(among[:-1], pair_counts[0])] == pair_counts[0]
            ]
        summaries.append(pair_counts)
        n_buffered += pair_counts.shape[1]
        if n_buffered > n_kept:
            summaries = [_merge_heavy_hitters(summaries, n_kept)]
            n_buffered = 0
    yield pa.record_batch(
        list(_merge_heavy_hitters(summaries, n_kept)), ["key", "count"]
    )


def plan_blocks(
    texts: DataFrame,
    words: BroadcastDataclass,
    ranked_words: DataFrame,
    n_tokens: int,
    tokens_per_block: int,
) -> BlockPartitioner:
    """Build a partitioner sized for the encoded training ``texts``, splitting hot histories.

    The number of pairs is quadratic in the number of hot words, but few pairs are hot themselves.
    A bounded summary per core finds all candidates, and a second pass counts them exactly.
    """
    hot_threshold = HOT_KEY_FRACTION * tokens_per_block
    n_kept = math.ceil(2 * n_tokens / hot_threshold)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    texts = texts.select("text", "rare").coalesce(parallelism)

    def collect_hot_keys(counts: DataFrame, threshold: float) -> np.ndarray:
        n_splits = F.ceil(F.col("count") / hot_threshold).alias("parts")
        hot_keys = (
            counts.filter(F.col("count") > threshold)
            .select("key", n_splits)
            .toArrow()
            .sort_by("key")
        )
        return np.array(numbers(hot_keys, "key", "parts"))

    def aggregate_pair_counts(among: np.ndarray | None = None) -> DataFrame:
        count_fn = partial(_count_pairs, words, blocks, n_kept, among)
        counts = texts.mapInArrow(count_fn, "key long, count long")
        return counts.groupBy("key").agg(F.sum("count").alias("count"))

    n_blocks = max(math.ceil(n_tokens / tokens_per_block), 1)
    hot_words = collect_hot_keys(
        ranked_words.withColumnRenamed("code", "key"), hot_threshold
    )
    blocks = BlockPartitioner(n_blocks, hot_words, np.zeros((2, 0), np.int64))
    candidates, _ = collect_hot_keys(aggregate_pair_counts(), hot_threshold / 2)
    if not len(candidates):
        return blocks
    return replace(
        blocks,
        busy_pairs=collect_hot_keys(aggregate_pair_counts(candidates), hot_threshold),
    )


def _sort_by_first(rows: list[np.ndarray]) -> list[np.ndarray]:
    """Stably sort all arrays by the first. With few keys, scattering is faster than gathering."""
    positions = np.empty(len(rows[0]), np.int64)
    positions[np.argsort(rows[0], stable=True)] = np.arange(len(positions))
    results = [np.empty_like(row) for row in rows]
    for result, row in zip(results, rows):
        result[positions] = row
    return results


def _partition_events(
    words: BroadcastDataclass,
    blocks: BroadcastDataclass,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    words, blocks = words.value, blocks.value
    for texts in text_batches(batches, PARTITION_BATCH_BYTES):
        tokens = words.decode(texts)
        row_ids = texts["row"].to_numpy()
        events = build_events(tokens)
        block_ids = blocks.of(events, concat_ranges(0, tokens.counts))
        text_indices = np.repeat(np.arange(len(row_ids), dtype=np.int32), tokens.counts)
        is_training = np.repeat(
            texts["seen"].to_numpy(zero_copy_only=False).view(np.uint8), tokens.counts
        )
        block_ids, text_indices, is_training, *events = _sort_by_first(
            [block_ids, text_indices, is_training, *events]
        )
        starts = run_starts(block_ids)
        text_deltas = np.ediff1d(text_indices, to_begin=text_indices[0])
        text_deltas[starts] = text_indices[starts]
        payloads = _compress([row_ids]) + _compress(
            [*events, is_training, text_deltas], starts
        )
        columns = [
            np.append(-1 - row_ids[0], block_ids[starts]),
            np.full(len(payloads), row_ids[0]),
        ]
        yield pa.record_batch(
            [*columns, pa.array(payloads)], ["block", "batch", "events"]
        )


def build_event_payloads(
    texts: DataFrame,
    words: BroadcastDataclass,
    blocks: BroadcastDataclass,
    scored: bool,
) -> DataFrame:
    """Build an ``events`` payload for each ``batch`` of encoded texts and each ``block``.

    A text that is both ``seen`` and ``scored`` is sent only once. Each batch also emits a payload
    of its row ids, under a unique negative block id.
    """
    partition_fn = partial(_partition_events, words, blocks)
    input_df = texts.select("row", "seen", "text", "rare")
    payloads = input_df.mapInArrow(
        partition_fn, "block long, batch long, events binary"
    )
    return payloads.withColumn("scored", F.lit(scored))


@dataclass
class _BlockScorer:
    """Scores blocks sequentially, reusing lookup tables that are built once per task."""

    maxent: BroadcastDataclass
    ranking: BroadcastDataclass

    @cached_property
    def _parts(self) -> tuple[MaxEnt, WordRanking]:
        return self.maxent.value, self.ranking.value

    def _sums(self, parcels: list[bytes], scored: np.ndarray) -> list[bytes]:
        rows, sizes = _decompress(parcels)
        events = rows[:SEEN]
        is_training = rows[SEEN] > 0
        is_scored = np.repeat(scored, sizes)
        weights = WordWeights(*self._parts, events.compress(is_training, axis=1))
        log_probs = np.zeros(len(is_training))
        is_held_out = is_scored & ~is_training
        log_probs[is_held_out] = weights.log10_chances(
            events.compress(is_held_out, axis=1)
        )
        if (is_scored & is_training).any():
            log_probs[is_training] = weights.log10_learned()
        losses = np.rint(log_probs[is_scored] / -SCORE_UNIT).astype(np.int64)
        text_deltas = rows[STEPS][is_scored]
        payload_starts = lengths_to_offsets(sizes[scored])[:-1]
        is_text_start = text_deltas > 0
        is_text_start[payload_starts] = True
        text_starts = np.flatnonzero(is_text_start)
        partial_sums = [text_deltas[text_starts], np.add.reduceat(losses, text_starts)]
        return _compress(partial_sums, np.searchsorted(text_starts, payload_starts))

    def score_block(self, parcels: pa.Table) -> pa.Table:
        to_score = parcels.filter(parcels["scored"])
        is_row_id_block = parcels["block"][0].as_py() < 0
        sums = to_score["events"]
        if len(to_score) and not is_row_id_block:
            sums = self._sums(
                parcels["events"].to_pylist(), parcels["scored"].to_numpy()
            )
            sums = pa.array(sums, pa.binary())
        columns = [to_score["batch"], np.full(len(to_score), is_row_id_block), sums]
        return pa.table(columns, ["batch", "lists_rows", "sums"])


def _sum_scores(parcels: pa.Table) -> pa.Table:
    *partial_sums, row_ids = parcels.sort_by("lists_rows")["sums"].to_pylist()
    (row_ids,), _ = _decompress([row_ids])
    (text_deltas, losses), sizes = _decompress(partial_sums)
    cumulative_deltas = lengths_to_offsets(text_deltas)
    text_indices = cumulative_deltas[1:] - np.repeat(
        cumulative_deltas[lengths_to_offsets(sizes)[:-1]], sizes
    )
    totals = np.zeros(len(row_ids), np.int64)
    np.subtract.at(totals, text_indices, losses.astype(np.int64))
    return pa.table({"row": row_ids.astype(np.int64), "score": totals * SCORE_UNIT})


def score_payloads(
    parcels: DataFrame,
    maxent: BroadcastDataclass,
    ranking: BroadcastDataclass,
    n_replicas: int,
) -> DataFrame:
    """Compute the ``score`` of each scored ``row``, using ``n_replicas`` replicas of each block.

    A block's weights are many times larger than its training events, so they are trained in the
    task that uses them and never stored or shuffled. Only unscored payloads are sent to every
    replica, so with multiple replicas the scored texts must not be training (``seen``) texts.
    """
    scorer = _BlockScorer(maxent, ranking)
    assigned_replica = F.array(F.pmod(F.xxhash64("batch"), n_replicas))
    all_replicas = F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))
    replicated = parcels.withColumn(
        "copy",
        F.explode(F.when(F.col("scored"), assigned_replica).otherwise(all_replicas)),
    )
    partial_sums = replicated.groupBy("block", "copy").applyInArrow(
        lambda block: scorer.score_block(block),
        "batch long, lists_rows boolean, sums binary",
    )
    return partial_sums.groupBy("batch").applyInArrow(
        _sum_scores, "row long, score double"
    )
