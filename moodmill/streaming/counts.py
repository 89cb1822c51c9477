"""Streaming counts of positive and negative words. Each job returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.instants import MINUTE
from moodmill.functions.polarity import POLARITIES, hit_sum_aggregates
from moodmill.operators.lexicon import (
    Lexicon,
    polarity_totals,
    score_lexicon,
    unpivot_polarity,
)
from moodmill.operators.lookup import lookup_join
from moodmill.operators.series import (
    INTERVAL_SECONDS,
    running_totals,
    sum_windows,
    windowed_polarity,
)
from moodmill.progress import preview_counts
from moodmill.session import SHUFFLE_PARTITIONS
from moodmill.sources.stored import BatchLog, KeyedTable
from moodmill.streaming.redeliveries import score_and_deduplicate
from moodmill.streaming.runner import (
    LARGE_STATE_CONFIG,
    AVAILABLE_NOW,
    RunOptions,
    apply_watermark,
    run_stream,
)
from moodmill.streaming.windows import increment_window_counters
from moodmill.workspace import cached

WINDOW_STATE_PARTITIONS = 4
COUNTERS = ("n_messages", "hits")
SHARD_ROW_BYTES = 48


def _window_state_settings(lexicon: Lexicon) -> dict[str, str]:
    """Return Spark settings for a stream that shuffles only partial aggregates per window.

    Each partition adds a commit or a file per batch. With the thousands of shuffle partitions
    typical of a large cluster, that overhead would exceed the cost of the aggregation.
    """
    return (
        {SHUFFLE_PARTITIONS: str(WINDOW_STATE_PARTITIONS)} if lexicon.is_inline else {}
    )


def count_history(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of hit counts per window and polarity.

    ``hits_before`` is set on rows whose count was changed by a backfill.
    """
    schema = "window_start timestamp, polarity string, n_messages long, hits long, hits_before long"
    return KeyedTable(spark, f"{output}/history", schema, ["window_start", "polarity"])


def backfilled_offsets(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of the last offset backfilled into the history for each shard."""
    return KeyedTable(
        spark, f"{output}/recounted", "shard_id long, last_offset long", ["shard_id"]
    )


def arrival_history(spark: SparkSession, output: str) -> BatchLog:
    """Return the table of hit counts per batch and polarity."""
    return BatchLog(
        spark, f"{output}/batches", "polarity string, n_messages long, hits long"
    )


def _window_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "window_start timestamp, n_messages long, positive long, negative long"
    return KeyedTable(spark, f"{output}/windows", schema, ["window_start"])


def _filter_after_backfill(batch_df: DataFrame, offsets_table: KeyedTable) -> DataFrame:
    """Filter out messages whose offsets are already covered by a backfill."""
    if offsets_table.is_new():
        return batch_df
    offsets = offsets_table.read()
    joined_df = lookup_join(
        batch_df, offsets, ["shard_id"], offsets.count() * SHARD_ROW_BYTES, "left"
    )
    return joined_df.filter(
        F.coalesce(F.col("msg_offset") > F.col("last_offset"), F.lit(True))
    )


def stream_polarity(
    messages: DataFrame,
    lexicon: Lexicon,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Count hits per 10-second event-time window and upsert them into the history table.

    Each batch increments the stored counts, which preserves any backfill corrections.
    """
    history = count_history(messages.sparkSession, output)
    offsets_table = backfilled_offsets(messages.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = windowed_polarity(
            _filter_after_backfill(batch_df, offsets_table), lexicon
        )
        with cached(windows):
            stored_df = increment_window_counters(
                history, unpivot_polarity(windows), COUNTERS, batch_id
            )
            totals = windows.agg(
                F.sum("n_messages").alias("n_messages"), *hit_sum_aggregates()
            )
            preview_counts(f"Batch {batch_id}", unpivot_polarity(totals.fillna(0)))
        sorted_df = stored_df.orderBy(F.desc("window_start"), F.desc("polarity"))
        preview_counts("Its latest windows", sorted_df.drop("hits_before"))

    run_stream(
        messages.drop("topic", "msg_key"),
        output,
        process_batch,
        options,
        _window_state_settings(lexicon),
    )
    return history.read()


def write_count_history(
    messages: DataFrame,
    lexicon: Lexicon,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Count hits by arrival, appending each non-empty batch's counts under its ``batch_id``."""
    history = arrival_history(messages.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = polarity_totals(score_lexicon(batch_df, lexicon, "msg_value"))
        stored_df = history.append(counts.filter(F.col("n_messages") > 0), batch_id)
        preview_counts(f"Batch {batch_id}", stored_df)

    run_stream(messages.select("msg_value"), output, process_batch, options)
    return history.read()


def stream_running_totals(
    messages: DataFrame,
    lexicon: Lexicon,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain cumulative hit counts at 10-second intervals.

    The table stores per-window counts and running totals are computed on read, so a late message
    updates one row instead of every subsequent row.
    """
    table = _window_table(messages.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id)
        preview_counts(
            f"Totals after batch {batch_id}", table.read().agg(*hit_sum_aggregates())
        )

    windows = windowed_polarity(apply_watermark(messages, lateness), lexicon)
    run_stream(windows, output, process_batch, options, _window_state_settings(lexicon))
    return running_totals(table.read())


def stream_sliding_windows(
    messages: DataFrame,
    lexicon: Lexicon,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
    lateness: str | None = None,
) -> DataFrame:
    """Count hits in one-minute windows that slide every 10 seconds."""
    table = _window_table(messages.sparkSession, output)
    watermarked_df = apply_watermark(messages, lateness)
    windows = windowed_polarity(watermarked_df, lexicon, MINUTE, slide=INTERVAL_SECONDS)
    run_stream(windows, output, table.upsert, options, _window_state_settings(lexicon))
    return table.read()


def stream_distinct_statuses(
    statuses: DataFrame,
    lexicon: Lexicon,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
    lateness: str | None = None,
) -> DataFrame:
    """Count deduplicated statuses and their hits per 10-second window."""
    table = _window_table(statuses.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increment_window_counters(
            table, sum_windows(batch_df), ["n_messages", *POLARITIES], batch_id
        )

    scored_df = score_and_deduplicate(
        statuses.select("status_id", "ts", "text"), lexicon, lateness
    )
    run_stream(scored_df, output, process_batch, options, LARGE_STATE_CONFIG)
    return table.read().withColumnRenamed("n_messages", "n_statuses")
