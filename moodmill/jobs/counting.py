"""Jobs that count lexicon hits, backfill the count history and export it for charting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.lexicon import Lexicon, lexicon_entries, unpivot_polarity
from moodmill.operators.series import (
    chart_series,
    chart_series_by_arrival,
    windowed_polarity,
)
from moodmill.sources.filesystem import Location
from moodmill.sources.text_files import read_lexicon
from moodmill.sources.topics import DEFAULT_TOPIC, open_log
from moodmill.streaming.counts import (
    arrival_history,
    count_history,
    backfilled_offsets,
    stream_polarity,
    write_count_history,
)
from moodmill.streaming.runner import RunOptions
from moodmill.workspace import cached, store

DEFAULT_DURATION_SECONDS = 100


def import_lexicon(
    spark: SparkSession, positive_path: str, negative_path: str, output: str
) -> DataFrame:
    """Write the distinct entries of two word-list files as a table, and return it."""
    return store(
        lexicon_entries(read_lexicon(spark, positive_path, negative_path)), output
    )


def count_polarity(
    spark: SparkSession,
    source: str,
    positive_path: str,
    negative_path: str,
    output: str,
    topic: str = DEFAULT_TOPIC,
    duration: float | None = DEFAULT_DURATION_SECONDS,
    follow: bool = False,
    by_arrival: bool = False,
) -> DataFrame:
    """Count lexicon hits in a topic of the log at ``source``, and return the count history.

    Messages are grouped into 10-second event-time windows, or by micro-batch if ``by_arrival`` is
    set. The job stops after ``duration`` seconds, or earlier at the end of the input unless
    ``follow`` is set. Rerun with the same ``output`` to resume.
    """
    lexicon = Lexicon(read_lexicon(spark, positive_path, negative_path))
    messages = open_log(source).read_message_stream(spark, topic)
    options = RunOptions(follow, duration)
    if by_arrival:
        return write_count_history(messages, lexicon, output, options)
    return stream_polarity(messages, lexicon, output, options)


def _update_backfill_watermarks(messages: DataFrame, output: str) -> None:
    watermarks = backfilled_offsets(messages.sparkSession, output)
    latest = (
        messages.groupBy("shard_id")
        .agg(F.max("msg_offset").alias("last_offset"))
        .dropna()
    )
    with cached(latest.subtract(watermarks.read())) as updates:
        if updates.count():
            watermarks.upsert(updates.hint("rebalance"))


def backfill_history(messages: DataFrame, lexicon: Lexicon, output: str) -> DataFrame:
    """Recompute counts from ``messages`` and ``lexicon``, and reconcile the history in ``output``.

    Only missing or incorrect counts are upserted, so the job is idempotent. Corrected rows keep
    their original count in ``hits_before``. ``messages`` must contain the entire log to date. Stop
    any stream writing to this history first. When resumed, the stream skips backfilled offsets and
    counts only newer messages.
    """
    if {"shard_id", "msg_offset"} <= set(messages.columns):
        _update_backfill_watermarks(messages, output)
    history = count_history(messages.sparkSession, output)
    counts = unpivot_polarity(windowed_polarity(messages, lexicon))
    if history.is_new():
        history.upsert(counts)
        return history.read()
    existing = history.read().select(
        *history.keys,
        F.struct("n_messages", "hits").alias("stored"),
        F.coalesce("hits_before", "hits").alias("hits_before"),
    )
    joined = counts.join(existing, history.keys, "left")
    is_changed = ~F.struct("n_messages", "hits").eqNullSafe(F.col("stored"))
    with cached(joined.filter(is_changed).drop("stored")) as corrections:
        if corrections.count():
            history.upsert(corrections.hint("rebalance"))
    return history.read()


def export_chart_series(
    spark: SparkSession, history_path: str, output: str
) -> DataFrame:
    """Export the count history under ``history_path`` as per-window or per-batch chart series."""
    Location(spark, history_path).require_present()
    by_arrival = arrival_history(spark, history_path)
    if Location(spark, by_arrival.path).exists():
        return store(chart_series_by_arrival(by_arrival.read()), output)
    return store(chart_series(count_history(spark, history_path).read()), output)
