"""Language model vocabulary: exact word counts and word-to-slot assignment.

The most frequent words each have a dedicated slot. All other words are hashed by suffix into shared
slots and ranked by count within each slot. A word's mass is its count plus one. Each shared slot
reserves rank 0 and a pseudocount of one for unseen words, so token probabilities sum to 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm.batches import to_binary_array, flatten_bytes, numbers, text_batches
from moodmill.llm.lm_words import WordRanking
from moodmill.llm.maxent import TokenBatch
from moodmill.llm.ragged import lengths_to_offsets, concat_ranges, fast_mod
from moodmill.llm.shipping import BroadcastDataclass
from moodmill.llm.words import WHITE_SPACE, Words, split_words
from moodmill.workspace import new_scratch_path, scratch_folder, store

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = " "
ENDING_BYTES = 3
# Longer words are excluded from the broadcast vocabulary to bound its size.
MAX_VOCAB_WORD_BYTES = 64
COUNT_BATCH_BYTES = 8 * 1024 * 1024
ENCODE_BATCH_BYTES = 4 * 1024 * 1024
TOKEN_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_batches(batches, COUNT_BATCH_BYTES):
        counts = pc.value_counts(split_words(docs["text"], WHITE_SPACE).values)
        yield pa.record_batch(counts.flatten(), ["word", "count"])
        yield pa.record_batch({"word": [END_TOKEN], "count": [len(docs)]})


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``word``, including the end token."""
    counts = texts.mapInArrow(_count_tokens, "word string, count long")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def hash_to_shared_slots(words: pa.Array, n_slots: int) -> np.ndarray:
    """Hash each word's suffix bytes to a slot in the upper half of the slot range."""
    data, offsets = flatten_bytes(words)
    suffixes = np.zeros(len(words), np.int64)
    for distance in range(1, ENDING_BYTES + 1):
        suffixes = (
            suffixes * 256 + data[np.maximum(offsets[1:] - distance, offsets[:-1])]
        )
    return n_slots // 2 + (suffixes * 2_654_435_761 >> 16) % (n_slots // 2)


def _shared_slot_column(n_slots: int) -> Column:
    def assign_slots(words: pa.Array) -> pa.Array:
        return pa.array(hash_to_shared_slots(words, n_slots))

    return F.arrow_udf(assign_slots, "long")("word").alias("slot")


@dataclass(frozen=True)
class WordList:
    """The most frequent words and the mass of every slot, broadcast for lookup without a join."""

    words: pa.Array
    counts: np.ndarray
    slots: np.ndarray
    slot_masses: np.ndarray
    codes: np.ndarray

    @classmethod
    def of_counts(cls, counts: DataFrame, max_words: int, n_slots: int) -> "WordList":
        """Select the end token and up to ``max_words`` words from ``count_tokens`` output."""
        masses = np.repeat([0.0, 1.0], n_slots // 2)
        by_slot = counts.groupBy(_shared_slot_column(n_slots))
        by_slot = by_slot.agg(F.sum(F.col("count") + 1).alias("mass"))
        np.add.at(masses, *numbers(by_slot.toArrow(), "slot", "mass"))

        candidates = counts.filter(F.octet_length("word") <= MAX_VOCAB_WORD_BYTES)
        top_words = candidates.orderBy(
            F.col("word") != END_TOKEN, F.desc("count"), "word"
        ).limit(max_words + 1)
        top_words = top_words.toArrow()
        words = pa.array([END_TOKEN, *top_words["word"][1:].to_pylist()])
        word_counts = (
            top_words["count"].to_numpy() if len(top_words) else np.zeros(1, np.int64)
        )
        slots = hash_to_shared_slots(words, n_slots)
        dedicated = np.arange(min(len(words), n_slots // 2))
        np.subtract.at(
            masses,
            slots[dedicated],
            word_counts[dedicated] + (word_counts[dedicated] > 0),
        )
        slots[dedicated], masses[dedicated] = dedicated, word_counts[dedicated] + 1
        ranks = (slots >= n_slots // 2).astype(np.int64)
        ranks[np.argsort(slots, stable=True)] += concat_ranges(0, np.bincount(slots))
        return cls(words, word_counts, slots, masses, ranks * n_slots + slots)

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, Words]:
        """Return the tokens and out-of-vocabulary (OOV) words. OOV words share the next free id."""
        words = split_words(texts, WHITE_SPACE)
        token_ids = pc.index_in(words.values, value_set=self.words)
        token_ids = token_ids.fill_null(len(self.words)).to_numpy()
        offsets = lengths_to_offsets(words.counts)
        oov_idx = np.flatnonzero(token_ids == len(self.words))
        oov_words = Words(
            words.values.take(oov_idx), np.diff(np.searchsorted(oov_idx, offsets))
        )
        slots = np.append(self.slots, 0).take(token_ids)
        slots[oov_idx] = hash_to_shared_slots(oov_words.values, len(self.slot_masses))
        token_ids = np.insert(token_ids, offsets[1:], 0)
        slots = np.insert(slots, offsets[1:], 0)
        return TokenBatch(token_ids, slots, words.counts + 1), oov_words

    def decode(self, batch: pa.RecordBatch) -> TokenBatch:
        """Decode ``encode_texts`` rows into tokens, with each word represented by its code."""
        data, offsets = flatten_bytes(batch["text"])
        token_ids = data.view("<i4")
        offsets = offsets // 4
        rare_positions, rare_codes = (
            field.to_numpy() for field in batch["rare"].flatten().flatten()
        )
        fits_int32 = max(self.codes.max(), rare_codes.max(initial=0)) < 2**31
        codes = self.codes.astype(np.int32 if fits_int32 else np.int64).take(
            token_ids, mode="clip"
        )
        oov_idx = np.flatnonzero(token_ids < 0)
        codes[oov_idx] = -token_ids[oov_idx]
        n_rare = batch["rare"].value_lengths().fill_null(0).to_numpy()
        oov_starts = np.repeat(np.searchsorted(oov_idx, offsets[:-1]), n_rare)
        codes[oov_idx[oov_starts + rare_positions]] = rare_codes
        return TokenBatch(
            codes, fast_mod(codes, len(self.slot_masses)), np.diff(offsets)
        )


def rank_words(counts: DataFrame, words: WordList) -> DataFrame:
    """Add each word's ``slot`` and unique ``code`` to ``counts``. Those in ``words`` rank first."""
    n_slots = len(words.slot_masses)
    dedicated = words.words[: n_slots // 2]
    dedicated = counts.sparkSession.createDataFrame(
        pa.table({"word": dedicated, "own": np.arange(len(dedicated))})
    )
    word_slots = counts.join(F.broadcast(dedicated), "word", "left").select(
        "word",
        "count",
        F.coalesce("own", _shared_slot_column(n_slots)).alias("slot"),
        (F.octet_length("word") > MAX_VOCAB_WORD_BYTES).alias("is_long"),
    )
    window = Window.partitionBy("slot").orderBy("is_long", F.desc("count"), "word")
    rank = F.row_number().over(window) - (F.col("slot") < n_slots // 2).cast("long")
    return word_slots.withColumn("code", rank * n_slots + F.col("slot"))


def fetch_ranking(ranked_words: DataFrame, width: int) -> WordRanking:
    """Collect the shared slots of ``rank_words`` output, run-length encoded by count."""
    shared_slots = np.arange(width**2 // 2, width**2)
    runs = ranked_words.filter(F.col("slot") >= width**2 // 2).groupBy(
        "slot", "is_long", "count"
    )
    runs = runs.agg(F.min("code").alias("code"), F.count("*").alias("size")).toArrow()
    unseen_runs = [
        shared_slots,
        shared_slots,
        np.zeros_like(shared_slots),
        np.ones_like(shared_slots),
    ]
    runs = np.hstack([unseen_runs, numbers(runs, "code", "slot", "count", "size")])
    _, slots, counts, run_lengths = runs[:, np.lexsort(runs[:2])]
    knots = lengths_to_offsets(run_lengths)
    masses = lengths_to_offsets(run_lengths * (counts + 1))
    starts = knots[np.searchsorted(slots, np.arange(width**2 + 1))]
    return WordRanking(width, starts, knots.astype(float), masses.astype(float))


def _encode(
    words: BroadcastDataclass, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.append(words.value.counts, 0)
    is_known = np.sign(counts)
    log_counts = np.log10(counts + 1)
    for docs in text_batches(batches, ENCODE_BATCH_BYTES):
        tokens, oov_words = words.value.encode(docs["text"])
        offsets = lengths_to_offsets(tokens.counts)
        token_ids = np.where(
            tokens.words < len(counts) - 1, tokens.words, -tokens.slots
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "seen": docs["seen"],
                "n_tokens": tokens.counts,
                "n_known": np.add.reduceat(is_known.take(tokens.words), offsets[:-1]),
                "log_counts": np.add.reduceat(
                    log_counts.take(tokens.words), offsets[:-1]
                ),
                "text": to_binary_array(token_ids.astype("<i4"), offsets),
                "unlisted": oov_words.lists(),
            }
        )


def encode_texts(
    docs: DataFrame,
    words: BroadcastDataclass,
    ranked_words: DataFrame,
    n_partitions: int = 1,
) -> DataFrame:
    """Encode and store each document with a ``row`` id, its count aggregates and its tokens.

    ``text`` holds each token's vocabulary index, or its negated slot if it is out of vocabulary
    (OOV). ``rare`` holds the codes of OOV words that occur in the training data. ``seen`` flags the
    training texts. A hash sets each text's ``order`` and assigns it to one of ``n_partitions``
    partitions, which can be read independently.
    """
    spark = docs.sparkSession
    texts = docs.mapInArrow(
        partial(_encode, words),
        "doc_id long, seen boolean, n_tokens long, n_known long, log_counts double, text binary, "
        "unlisted array<string>",
    ).withColumn("row", F.monotonically_increasing_id())
    with scratch_folder(spark, "listed-tokens") as scratch_dir:
        texts = store(texts, scratch_dir, **TOKEN_WRITE_OPTIONS)
        # Frequent words were already resolved map-side, so this join has no hot keys.
        rare_words = (
            texts.select("row", F.posexplode("unlisted").alias("place", "word"))
            .join(ranked_words, "word")
            .groupBy("row")
            .agg(
                F.collect_list(F.struct("place", "code")).alias("rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
            )
        )
        texts = texts.join(rare_words.hint("merge"), "row", "left").select(
            "row",
            "doc_id",
            "seen",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull(F.array_size("rare"))).alias("n_known"),
            (F.col("log_counts") + F.zeroifnull("log_rare")).alias("log_counts"),
            "text",
            "rare",
            F.xxhash64("doc_id", "text").alias("order"),
        )
        texts = texts.withColumn("part", F.pmod("order", n_partitions))
        return store(
            texts, new_scratch_path(spark, "tokens"), ["part"], **TOKEN_WRITE_OPTIONS
        )
