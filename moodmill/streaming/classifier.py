"""Streaming inference with a saved classifier, and incremental training from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.instants import period_start
from moodmill.functions.polarity import LABELS
from moodmill.models.bernoulli import model_from_counts
from moodmill.models.word_model import WordModel
from moodmill.operators.series import INTERVAL_SECONDS
from moodmill.operators.vocabulary import Vocabulary
from moodmill.operators.word_counts import (
    DEFAULT_RULE,
    SelectionRule,
    WordCounts,
    content_words,
    class_sizes_from_counts,
    word_frequencies,
)
from moodmill.sources.filesystem import Location
from moodmill.sources.stored import BatchLog, KeyedTable
from moodmill.sources.tables import SCHEMAS
from moodmill.streaming.runner import (
    LARGE_STATE_CONFIG,
    AVAILABLE_NOW,
    RunOptions,
    run_stream,
)
from moodmill.streaming.windows import increment_window_counters

PREDICTION_OUTCOMES = (*LABELS, "unreadable")
WINDOW_SCHEMA = "window_start timestamp, n_pos long, n_neg long, n_unreadable long"
WORD_COUNT_SCHEMA = "word string, pos_df long, neg_df long"


def unreadable_messages(spark: SparkSession, output: str) -> BatchLog:
    """Return the dead-letter table for messages whose value is null or invalid UTF-8."""
    return BatchLog(spark, f"{output}/unreadable", SCHEMAS["messages"])


def _count_outcomes(decoded_df: DataFrame, model: WordModel) -> DataFrame:
    """Count the messages in each window by prediction outcome."""
    window_start = period_start(F.col("ts"), INTERVAL_SECONDS).alias("window_start")
    predictions = model.predict(
        decoded_df.select(window_start, "text", F.isnull("text").alias("bad"))
    )
    outcome = F.when(F.col("bad"), "unreadable").otherwise(F.col("predicted"))
    count_exprs = [
        F.count_if(F.col("verdict") == name).alias(f"n_{name}")
        for name in PREDICTION_OUTCOMES
    ]
    return (
        predictions.withColumn("verdict", outcome)
        .groupBy("window_start")
        .agg(*count_exprs)
    )


def stream_predictions(
    messages: DataFrame,
    model_path: str,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Classify messages with a saved model and count them by class per 10-second window.

    Each batch increments the stored window counts, so the stream is stateless and never drops
    late messages.
    """
    spark = messages.sparkSession
    model = WordModel.load(spark, model_path)
    dead_letter_table = unreadable_messages(spark, output)
    table = KeyedTable(spark, f"{output}/windows", WINDOW_SCHEMA, ["window_start"])
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dead_letter_table.append(batch_df.filter(text.isNull()), batch_id)
        counts = _count_outcomes(batch_df.withColumn("text", text), model)
        increment_window_counters(table, counts, counts.columns[1:], batch_id)

    run_stream(messages.filter(F.col("ts").isNotNull()), output, process_batch, options)
    return table.read()


def load_latest_model(spark: SparkSession, output: str) -> WordModel | None:
    """Load the latest ``stream_naive_bayes`` model, or None until both classes have been seen."""
    versions = [
        name for name in Location(spark, f"{output}/models").names() if name.isdigit()
    ]
    return (
        WordModel.load(spark, f"{output}/models/{versions[-1]}") if versions else None
    )


def stream_naive_bayes(
    train_df: DataFrame,
    stop_words: DataFrame,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
    rule: SelectionRule = DEFAULT_RULE,
) -> WordModel | None:
    """Update word counts from a stream of labelled documents and publish a model after each batch.

    Selection thresholds only increase as documents arrive, so a word can enter the vocabulary only
    in a batch that contains it. Each model can therefore be built from the batch's words and the
    previous vocabulary, without scanning the long tail of stored counts.
    """
    spark = train_df.sparkSession
    counts_table = KeyedTable(spark, f"{output}/counts", WORD_COUNT_SCHEMA, ["word"])
    model = load_latest_model(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal model
        updates_df = counts_table.upsert(batch_df, batch_id)
        class_sizes, model_path = (
            class_sizes_from_counts(updates_df),
            f"{output}/models/{batch_id:010d}",
        )
        if not all(class_sizes) or Location(spark, model_path).exists():
            return
        if model is None:
            candidates_df = counts_table.read()
        else:
            unchanged_df = model.vocabulary.table.join(updates_df, "word", "left_anti")
            candidates_df = updates_df.union(unchanged_df.select(updates_df.columns))
        selected_df = candidates_df.filter(rule.admits(WordCounts.plain(class_sizes)))
        model = model_from_counts(
            Vocabulary.of(content_words(selected_df, stop_words)), class_sizes
        )
        model.save(model_path)

    run_stream(
        word_frequencies(train_df), output, process_batch, options, LARGE_STATE_CONFIG
    )
    return load_latest_model(spark, output)
