"""Approximate aggregations with low memory and shuffle cost, regardless of cardinality."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.instants import hour_start
from moodmill.functions.polarity import mood
from moodmill.functions.text import (
    distinct_tokens,
    split_document,
    is_document_token,
    split_message,
)
from moodmill.operators.feed import holds_status
from moodmill.operators.lexicon import Lexicon, score_lexicon
from moodmill.session import keys_frame
from moodmill.workspace import materialize

# HyperLogLog sketches with 2**16 registers have a standard error of 0.4%.
SKETCH_BITS = 16
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def distinct_authors(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Estimate hourly and cumulative distinct author counts per mood.

    HLL sketches ignore duplicates, so statuses need no deduplication and are not shuffled.
    """
    sketch = F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    hourly = score_lexicon(statuses, lexicon).groupBy(hour_start(), mood()).agg(sketch)
    window = Window.partitionBy("mood").orderBy("hour_start")
    return hourly.select(
        "hour_start",
        "mood",
        F.hll_sketch_estimate("sketch").alias("authors"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "authors_so_far"
        ),
    )


def vocabulary_sizes(
    docs: DataFrame, datasets: Sequence[str], total_label: str
) -> DataFrame:
    """Return exact ``n_tokens`` and approximate ``distinct_tokens`` per ``dataset`` and overall."""
    tokens = docs.select(
        "dataset", F.explode(split_document(F.col("text"))).alias("token")
    )
    sketches = (
        tokens.filter(is_document_token(F.col("token")))
        .select("dataset", F.xxhash64("token").alias("token"))
        .groupBy("dataset")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("token", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("dataset", F.explode(F.array("dataset", F.lit(total_label))))
    )
    all_datasets = keys_frame(docs.sparkSession, "dataset", [*datasets, total_label])
    return (
        sketches.unionByName(all_datasets, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_tokens"),
        )
    )


def delay_quantiles(parsed_lines: DataFrame) -> DataFrame:
    """Return approximate quantiles of status ingestion delay in microseconds, per arrival hour."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        parsed_lines.filter(holds_status())
        .groupBy(hour_start("received_at"))
        .agg(
            F.count("*").alias("n_statuses"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max(delay).alias("max_us"),
        )
    )


def _count_common_tokens(
    batches: Iterator[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """Count tokens per batch and mood, dropping those with a message fraction below ``error``."""
    for batch in batches:
        for mood_label in batch["mood"].unique():
            messages = batch["tokens"].filter(pc.equal(batch["mood"], mood_label))
            counts = messages.flatten().value_counts()
            common = counts.filter(
                pc.greater_equal(counts.field("counts"), error * len(messages))
            )
            columns = [pa.repeat(mood_label, len(common)), *common.flatten()]
            yield pa.record_batch(columns, ["mood", "token", "n"])


def frequent_tokens(
    messages: DataFrame,
    lexicon: Lexicon,
    stop_words: DataFrame,
    support: float = 0.01,
    error: float = 0.002,
) -> DataFrame:
    """Return each mood's tokens that meet the minimum ``support``, with a count ``estimate``.

    Uses lossy counting. Each batch prunes tokens found in less than an ``error`` fraction of its
    messages, so the long tail is never shuffled and an estimate undercounts by less than
    ``error`` times ``n_messages``. No token below ``support - error`` is reported.
    """
    tokenized = messages.select(split_message(F.col("msg_value")).alias("pieces"))
    # Append an empty sentinel token to every message; its count gives the number of messages.
    tokens = F.array_append(distinct_tokens(F.col("pieces")), "").alias("tokens")
    partial_counts = (
        lexicon.score_tokens(tokenized, F.col("pieces"))
        .select(mood(), tokens)
        .mapInArrow(
            partial(_count_common_tokens, error=error),
            "mood string, token string, n long",
        )
    )
    estimates = partial_counts.groupBy("mood", "token").agg(
        F.sum("n").alias("estimate")
    )
    counts = materialize(estimates, "token-counts")
    is_total = F.col("token") == ""
    mood_totals = counts.filter(is_total).select(
        "mood", F.col("estimate").alias("n_messages")
    )
    return (
        counts.filter(~is_total)
        .join(F.broadcast(mood_totals), "mood")
        .filter(F.col("estimate") >= (support - error) * F.col("n_messages"))
        .join(stop_words, F.col("token") == F.col("word"), "left_anti")
        .select("mood", "token", "n_messages", "estimate")
    )
