"""Label propagation over the bipartite graph of statuses and words.

The edge table is the large side of the join, so shuffling it is avoided where possible. A bounded
number of common words accounts for nearly all edges, and their scores are broadcast to edges
partitioned by status. Only the edges of the remaining words are shuffled, and none of those words
is frequent enough to cause skew.
"""

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.text import tokenize_message
from moodmill.operators.lexicon import unambiguous_entries
from moodmill.operators.lookup import match_words
from moodmill.operators.ordering import number_rows
from moodmill.session import shuffle_partitions
from moodmill.workspace import cached, materialize

NEUTRAL_SCORE = 0.5
MAX_COMMON_WORDS = 1_000_000
ITERATIONS_PER_CHECKPOINT = 5


class _Edges(NamedTuple):
    """Edges (``status_id``, ``word_id``) for common words and, if there are any, rare words."""

    common: DataFrame
    rare: DataFrame | None

    def with_scores(self, scores: DataFrame) -> DataFrame:
        """Join all edges to ``scores`` on ``word_id``, with the result partitioned by status."""
        is_common = F.col("word_id") < MAX_COMMON_WORDS
        scored = self.common.join(F.broadcast(scores.filter(is_common)), "word_id")
        if self.rare is None:
            return scored
        return scored.unionByName(
            _repartition_by_status(self.rare.join(scores.filter(~is_common), "word_id"))
        )


def _repartition_by_status(edges: DataFrame) -> DataFrame:
    """Repartition by status with an explicit partition count so edge tables are co-partitioned."""
    return edges.repartition(shuffle_partitions(edges.sparkSession), "status_id")


def _content_tokens(statuses: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per status with its ``tokens``, removing stop words before deduplicating."""
    tokenized = statuses.select(
        "status_id", tokenize_message(F.col("text")).alias("tokens")
    )
    matched = match_words(tokenized, F.col("tokens"), stop_words, "stopped")
    filtered = matched.select(
        "status_id", F.array_except("tokens", "stopped").alias("tokens")
    )
    return filtered.dropDuplicates(["status_id"])


def _build_word_vertices(
    status_words: DataFrame, lexicon_df: DataFrame, min_statuses: int
) -> DataFrame:
    """Index eligible words by descending frequency, with an ``anchor`` score for seed words."""
    counts = status_words.groupBy("word").agg(F.count("*").alias("n_statuses"))
    eligible = counts.filter(F.col("n_statuses") >= min_statuses)
    seed_score = (F.col("polarity") == "positive").cast("double").alias("anchor")
    words = eligible.join(
        unambiguous_entries(lexicon_df).select("word", seed_score), "word", "left"
    )
    return materialize(
        number_rows(words, [F.desc("n_statuses"), "word"], "word_id"), "words"
    )


def _build_edges(
    status_words: DataFrame, words: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> _Edges:
    """Build edges from ``status_words`` (partitioned by status) and cache them with ``keep``."""
    is_common = F.col("word_id") < MAX_COMMON_WORDS
    # Join on a fixed-size hash so the common words can be broadcast regardless of their length.
    word_hash = F.xxhash64("word").alias("key")
    word_ids = F.broadcast(words.filter(is_common).select(word_hash, "word_id"))
    indexed = status_words.select("*", word_hash).join(word_ids, "key", "left")
    common = indexed.select("status_id", "word_id").dropna(subset="word_id")
    common = keep(common.sortWithinPartitions("status_id"))
    if words.count() <= MAX_COMMON_WORDS:
        return _Edges(common, None)
    unmatched = indexed.filter(F.isnull("word_id")).select("status_id", "word")
    rare = unmatched.join(words.filter(~is_common), "word").select(
        "status_id", "word_id"
    )
    return _Edges(
        common, keep(rare.repartition("word_id").sortWithinPartitions("word_id"))
    )


def _propagate_once(edges: _Edges, scores: DataFrame) -> DataFrame:
    """Run one iteration: average word scores per status, then status scores per word."""
    status_score = F.avg(F.coalesce("anchor", "score")).over(
        Window.partitionBy("status_id")
    )
    return (
        edges.with_scores(scores)
        .withColumn("score", status_score)
        .groupBy("word_id")
        .agg(F.max("anchor").alias("anchor"), F.avg("score").alias("score"))
    )


def propagate_polarity(
    statuses: DataFrame,
    lexicon_df: DataFrame,
    stop_words: DataFrame,
    iterations: int = 10,
    min_statuses: int = 5,
) -> DataFrame:
    """Score unlabelled words from 0 to 1 by propagating polarity between co-occurring words.

    Words in exactly one list are seeds, clamped to 1 or 0. All other words start at 0.5.
    """
    with ExitStack() as stack:

        def cache_eagerly(df: DataFrame) -> DataFrame:
            # The planner only knows the partitioning once count() has populated the cache.
            stack.enter_context(cached(df)).count()
            return df

        tokenized = stack.enter_context(cached(_content_tokens(statuses, stop_words)))
        status_words = tokenized.select("status_id", F.explode("tokens").alias("word"))
        words = _build_word_vertices(status_words, lexicon_df, min_statuses)
        edges = _build_edges(status_words, words, cache_eagerly)
        # With both common and rare edges, scores are read twice, so checkpoint every iteration.
        checkpoint_interval = ITERATIONS_PER_CHECKPOINT if edges.rare is None else 1
        scores = words.select("word_id", "anchor", F.lit(NEUTRAL_SCORE).alias("score"))
        for iteration in range(1, iterations + 1):
            scores = _propagate_once(edges, scores)
            if iteration % checkpoint_interval == 0 or iteration == iterations:
                scores = materialize(scores, "word-scores")
    unlabelled = words.filter(F.col("anchor").isNull())
    return unlabelled.join(scores.drop("anchor"), "word_id").select(
        "word", "n_statuses", "score"
    )
