"""Start streaming queries from their checkpoints and stop them gracefully between batches."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodmill.operators.series import INTERVAL_SECONDS
from moodmill.session import temporary_settings
from moodmill.sources.filesystem import Location

# Use RocksDB to keep per-status, per-author or per-word state on executor disk, not on the heap.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
POLL_SECONDS = 0.05
# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunOptions:
    """Trigger and duration options for a streaming query.

    By default, the query ends after processing the input available at startup. With ``follow``, it
    keeps processing new input, triggering a batch every ``interval`` seconds. In either mode it
    stops after ``duration`` seconds, if set.
    """

    follow: bool = False
    duration: float | None = None
    interval: float = INTERVAL_SECONDS


AVAILABLE_NOW = RunOptions()


def apply_watermark(stream: DataFrame, lateness: str | None) -> DataFrame:
    """Set a watermark of ``lateness`` (e.g. ``"3 hours"``) to evict old state and drop late rows.

    If ``lateness`` is None, no rows are dropped as late and state is retained indefinitely.
    """
    return stream if lateness is None else stream.withWatermark("ts", lateness)


def with_checkpoint_location(writer: DataStreamWriter, output: str) -> DataStreamWriter:
    """Store the checkpoint next to the output tables so they are moved or deleted together."""
    return writer.option("checkpointLocation", f"{output}/checkpoint")


def read_stream_id(spark: SparkSession, output: str) -> str:
    """Read the query ID from the checkpoint metadata. The ID is stable across restarts."""
    return Location(spark, f"{output}/checkpoint/metadata").read_json()["id"]


def _is_query_busy(query: StreamingQuery) -> bool:
    status = query.status
    is_initializing = status["message"].startswith("Initializing")
    return query.isActive and (is_initializing or status["isTriggerActive"])


def await_query(query: StreamingQuery, duration: float | None) -> None:
    """Wait until the query ends or ``duration`` elapses, then stop once the running batch commits.

    The wait for the commit has no timeout, so every run advances by at least one batch.
    """
    try:
        if query.awaitTermination(duration) is False:
            last_progress = query.lastProgress
            while _is_query_busy(query) and query.lastProgress == last_progress:
                query.awaitTermination(POLL_SECONDS)
            if error := query.exception():
                raise error
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    options: RunOptions,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``process_batch`` on each batch's new or updated rows. Any exception stops the query."""
    writer = with_checkpoint_location(stream.writeStream, output).outputMode("update")
    if options.follow:
        writer = writer.trigger(processingTime=f"{options.interval} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _QUERY_START_LOCK, temporary_settings(stream.sparkSession, settings or {}):
        query = writer.foreachBatch(process_batch).start()
    await_query(query, options.duration)
