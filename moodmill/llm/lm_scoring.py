"""Document scoring with a hashed maximum-entropy language model trained on Spark."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.errors import InputError
from moodmill.functions.matrices import pack, unpack
from moodmill.llm.batches import to_binary_array, flatten_bytes, text_batches
from moodmill.llm.documents import select_id_and_text
from moodmill.llm.lm_blocks import build_event_payloads, plan_blocks, score_payloads
from moodmill.llm.lm_vocabulary import (
    MAX_VOCAB_WORD_BYTES,
    WordList,
    count_tokens,
    encode_texts,
    fetch_ranking,
    rank_words,
)
from moodmill.llm.lm_words import BlockPartitioner, WordRanking
from moodmill.llm.maxent import FEATURES, MaxEnt
from moodmill.llm.shipping import BroadcastDataclass
from moodmill.operators.lookup import can_broadcast
from moodmill.workspace import materialize, scratch_folder, short_lived_shuffles, store

# A block of word weights is replicated when it has more than this many tokens to score.
SCORED_PER_COPY = 2_000_000
# Number of weight rows per block when shuffling updates.
BLOCK_ROWS = 64
UPDATE_SCHEMA = "block long, uses binary, changes binary"


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training schedule for a language model.

    The model has ``classes`` classes, each with that many slots. Each slot feature is hashed into
    ``blocks_per_feature`` weight blocks, trained on shards of about ``tokens_per_shard`` tokens
    over at least ``rounds`` averaging rounds. Word features get a separate weight block for every
    ``tokens_per_block`` training tokens. The ``listed_words`` most frequent words are broadcast,
    and the rest are resolved with a join.
    """

    classes: int = 32
    blocks_per_feature: int = 625
    listed_words: int = 250_000
    rounds: int = 2
    tokens_per_block: int = 250_000
    tokens_per_shard: int = 2_000_000

    def __post_init__(self):
        n_weights = len(FEATURES) * self.blocks_per_feature * BLOCK_ROWS * self.classes
        if not can_broadcast(
            max(4 * n_weights, self.listed_words * (MAX_VOCAB_WORD_BYTES + 20))
        ):
            raise InputError(
                "A model of this size is too large to send to every executor."
            )
        if self.classes % 2:
            raise InputError("The number of classes must be even.")

    def schedule(self, n_tokens: int) -> tuple[int, int]:
        """Return the number of rounds and shards per round. Both grow as ``sqrt(n_tokens)``."""
        n_shards = max(math.ceil(n_tokens / self.tokens_per_shard), 1)
        n_rounds = max(self.rounds, math.isqrt(n_shards))
        return n_rounds, math.ceil(n_shards / n_rounds)


def _to_update_batch(
    block_ids: np.ndarray, counts: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    packed, _ = flatten_bytes(pack(deltas.reshape(len(block_ids) * BLOCK_ROWS, -1)))
    columns = [
        to_binary_array(
            values, np.arange(len(block_ids) + 1) * (len(values) // len(block_ids))
        )
        for values in (counts.astype("<f4").ravel(), packed)
    ]
    return pa.record_batch([block_ids, *columns], ["block", "uses", "changes"])


def _read_updates(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = len(batch["changes"][0].as_py()) // BLOCK_ROWS - 1
    counts = flatten_bytes(batch["uses"])[0].view("<f4")
    deltas = unpack(batch["changes"], width)
    return (
        batch["block"].to_numpy(),
        _reshape_to_blocks(counts),
        _reshape_to_blocks(deltas),
    )


def _reshape_to_blocks(values: np.ndarray) -> np.ndarray:
    return values.reshape(len(values) // BLOCK_ROWS, BLOCK_ROWS, -1)


def _learn(
    words: BroadcastDataclass, start: BroadcastDataclass, shard: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the model on one shard and yield updates for the modified blocks."""
    model = start.value.copy()
    for texts in text_batches(shard.sort_by("order").to_batches()):
        model.learn(words.value.decode(texts))
    model.weights -= start.value.weights
    counts = _reshape_to_blocks(model.uses - start.value.uses)
    deltas = _reshape_to_blocks(model.weights)
    for block_ids in filter(
        len, np.array_split(np.flatnonzero(counts.any(axis=(1, 2))), 16)
    ):
        yield _to_update_batch(block_ids, counts[block_ids], deltas[block_ids])


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average row deltas weighted by update count, so shards that skip a row do not dilute it."""
    total_counts = defaultdict(float)
    weighted_sums = defaultdict(float)
    for batch in filter(len, batches):
        for block_id, counts, deltas in zip(*_read_updates(batch)):
            total_counts[block_id] += counts.astype(float)
            weighted_sums[block_id] += counts.astype(float) * deltas
    if weighted_sums:
        counts = np.stack(list(total_counts.values()))
        deltas = np.stack(list(weighted_sums.values()), dtype=np.float32)
        deltas /= np.maximum(counts, 1)
        yield _to_update_batch(np.array(list(weighted_sums)), counts, deltas)


def _train_round(texts: DataFrame, words: BroadcastDataclass, model: MaxEnt) -> None:
    model_bc = BroadcastDataclass(texts.sparkSession, model)
    updates = texts.groupBy("shard").applyInArrow(
        lambda shard: pa.Table.from_batches(_learn(words, model_bc, shard)),
        UPDATE_SCHEMA,
    )
    averaged = (
        updates.repartition("block")
        .mapInArrow(_average_updates, UPDATE_SCHEMA)
        .toArrow()
    )
    model_bc.destroy()
    for block_ids, counts, deltas in map(
        _read_updates, filter(len, averaged.to_batches())
    ):
        _reshape_to_blocks(model.uses)[block_ids] += counts
        _reshape_to_blocks(model.weights)[block_ids] += deltas


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ranked words, encoded corpus, training texts and driver-side components."""

    ranked: DataFrame
    corpus: DataFrame
    texts: DataFrame
    n_tokens: int
    n_distinct: int
    words: WordList
    ranking: WordRanking
    blocks: BlockPartitioner
    maxent: MaxEnt

    @property
    def counts(self) -> DataFrame:
        """The ``count`` of each distinct ``word``, including the end token."""
        return self.ranked.select("word", "count")

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text: ``base_score`` uses add-one smoothed
        unigram frequencies and ``score`` uses the model. Text is split on ASCII whitespace, A to Z
        are lower-cased, and an end token is appended, so a null or empty text has one token.
        Duplicate rows and rows with a null id are scored separately. Other columns are ignored.

        If ``docs`` is omitted, score the corpus the model was fitted on, including held-out rows.
        That corpus is already encoded, and a single shuffle serves both training and scoring.
        """
        components = self.words, self.blocks, self.maxent, self.ranking
        vocab_bc, partitioner_bc, maxent_bc, ranking_bc = (
            BroadcastDataclass(self.texts.sparkSession, component)
            for component in components
        )
        non_training_flag = {"seen": F.lit(False)}
        if docs is None:
            texts = self.corpus
        else:
            texts = encode_texts(
                select_id_and_text(docs).withColumns(non_training_flag),
                vocab_bc,
                self.ranked,
            )
        n_scored = texts.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0]
        n_replicas = n_scored // (self.blocks.count * SCORED_PER_COPY) + 1
        if docs is None and n_replicas == 1:
            payloads = build_event_payloads(
                texts, vocab_bc, partitioner_bc, scored=True
            )
        else:
            payloads = build_event_payloads(
                texts.withColumns(non_training_flag),
                vocab_bc,
                partitioner_bc,
                scored=True,
            )
            payloads = payloads.union(
                build_event_payloads(self.texts, vocab_bc, partitioner_bc, scored=False)
            )
        scores = score_payloads(payloads, maxent_bc, ranking_bc, n_replicas)
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        return texts.join(scores, "row").select(
            "doc_id",
            "n_tokens",
            "n_known",
            (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
            "score",
        )


def fit_language_model(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    held_out: Column | None = None,
) -> LanguageModel:
    """Fit a language model on all tokens in ``docs``. Empty input gives uniform slot probabilities.

    Rows matching ``held_out``, a predicate on ``doc_id`` and ``text``, are kept for scoring only.

    In each round, shards run SGD on their own texts from the same slot weights, and their deltas
    are averaged in a shuffle before the next round. Failed tasks are safe to retry. A hash of each
    document determines its shard and position, so file layout and parallelism do not affect the
    model.
    """
    docs, spark = select_id_and_text(docs), docs.sparkSession
    docs = docs.withColumn(
        "seen", F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    )
    with short_lived_shuffles(spark):
        with scratch_folder(spark, "token-counts") as scratch_dir:
            counts = store(
                count_tokens(docs.filter("seen").select("text")), scratch_dir
            )
            n_tokens, n_distinct = counts.agg(
                F.zeroifnull(F.sum("count")), F.count("*")
            ).first()
            vocab = WordList.of_counts(
                counts, settings.listed_words, settings.classes**2
            )
            ranked_words = materialize(rank_words(counts, vocab), "ranked-words")
        masses = vocab.slot_masses.reshape(settings.classes, -1)
        model = MaxEnt.untrained(masses, settings.blocks_per_feature * BLOCK_ROWS)
        vocab_bc = BroadcastDataclass(spark, vocab)
        n_rounds, n_shards = settings.schedule(n_tokens)
        corpus = encode_texts(docs, vocab_bc, ranked_words, n_rounds)
        train_texts = corpus.filter("seen")
        shard = F.pmod("order", n_rounds * n_shards).alias("shard")
        for round_idx in range(n_rounds):
            round_texts = train_texts.filter(F.col("part") == round_idx)
            _train_round(
                round_texts.select("text", "rare", "order", shard), vocab_bc, model
            )
        partitioner = plan_blocks(
            train_texts, vocab_bc, ranked_words, n_tokens, settings.tokens_per_block
        )
        vocab_bc.destroy()
        ranking = fetch_ranking(ranked_words, settings.classes)
    return LanguageModel(
        ranked_words,
        corpus,
        train_texts,
        n_tokens,
        n_distinct,
        vocab,
        ranking,
        partitioner,
        model,
    )
