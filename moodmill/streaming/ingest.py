"""Streaming producers that filter statuses from the feed and publish their text as messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.feed import holds_status, line_outcome, parse_feed
from moodmill.operators.geo import WORLD, Box
from moodmill.operators.ordering import number_rows
from moodmill.operators.statuses import ENGLISH, filter_keywords, filter_language
from moodmill.sources.stored import BatchLog
from moodmill.sources.tables import SCHEMAS
from moodmill.sources.topics import DEFAULT_TOPIC, MessageLog, encode_messages
from moodmill.streaming.runner import (
    AVAILABLE_NOW,
    RunOptions,
    run_stream,
    read_stream_id,
)
from moodmill.workspace import cached


def _with_next_offsets(posts: DataFrame, output: str, batch_id: int) -> DataFrame:
    """Assign each post a sequential ``msg_offset``, continuing from the previous batch."""
    offset_log = BatchLog(posts.sparkSession, f"{output}/offsets", "next_offset long")
    start_offset = sum(
        row.next_offset for row in offset_log.read_batch(batch_id - 1).collect()
    )
    numbered = number_rows(posts.drop("msg_offset"), [], "msg_offset")
    offset_log.append(
        numbered.agg((F.count("*") + start_offset).alias("next_offset")), batch_id
    )
    return numbered.withColumn("msg_offset", F.col("msg_offset") + start_offset)


def _publish_batch(
    posts: DataFrame,
    sink: MessageLog,
    topic: str,
    shard: int,
    output: str,
    batch_id: int,
) -> None:
    """Publish a batch under a name that is stable across replays and unique to this producer."""
    batch_name = f"{read_stream_id(posts.sparkSession, output)}-{batch_id:010d}"
    sharded_posts = posts.withColumn("shard_id", F.lit(shard).cast("long"))
    sink.write_messages(encode_messages(sharded_posts, topic), batch_name)


def quarantine(spark: SparkSession, output: str) -> BatchLog:
    """Return the quarantine log of ingested feed lines that are not statuses."""
    return BatchLog(
        spark, f"{output}/quarantine", f"{SCHEMAS['feed_lines']}, kind string"
    )


def ingest_statuses(
    lines: DataFrame,
    sink: MessageLog,
    output: str,
    languages: Sequence[str] = ENGLISH,
    box: Box = WORLD,
    topic: str = DEFAULT_TOPIC,
    options: RunOptions = AVAILABLE_NOW,
    shard: int = 0,
    has_line_ids: bool = True,
) -> None:
    """Publish statuses from a stream of feed lines, filtered by ``languages`` and ``box``.

    The message offset is the line ID, or the next available offset if lines have no IDs. The
    message timestamp is the line's arrival time, falling back to the status timestamp. Each
    producer writing to a file-based log needs its own ``shard``. Non-status lines are quarantined
    under ``output``. A failed write stops the job.
    """
    sink.create(lines.sparkSession)
    quarantine_log = quarantine(lines.sparkSession, output)
    should_keep = ~holds_status() | (line_outcome(languages, box) == "published")
    payload = (
        F.when(holds_status(), F.col("text"))
        .otherwise(F.col("payload"))
        .alias("payload")
    )
    received_at = F.coalesce("received_at", F.when(holds_status(), F.col("ts"))).alias(
        "received_at"
    )
    filtered = (
        parse_feed(lines)
        .filter(should_keep)
        .select("line_id", received_at, payload, "kind")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            posts = (
                batch.filter(holds_status())
                .drop("kind")
                .toDF("msg_offset", "ts", "text")
            )
            posts = (
                posts if has_line_ids else _with_next_offsets(posts, output, batch_id)
            )
            _publish_batch(posts, sink, topic, shard, output, batch_id)
            quarantine_log.append(batch.filter(~holds_status()), batch_id)

    run_stream(filtered, output, process_batch, options)


def ingest_keywords(
    statuses: DataFrame,
    track_terms: DataFrame,
    sink: MessageLog,
    output: str,
    languages: Sequence[str] = ENGLISH,
    topic: str = DEFAULT_TOPIC,
    options: RunOptions = AVAILABLE_NOW,
    shard: int = 0,
) -> None:
    """Publish statuses from a stream that mention a tracked keyword, regardless of location.

    In a file-based log, messages are assigned the next offsets in ``shard`` and also retain their
    ``status_id`` and matched ``terms``.
    """
    sink.create(statuses.sparkSession)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        posts = _with_next_offsets(
            filter_keywords(batch, track_terms), output, batch_id
        )
        _publish_batch(posts, sink, topic, shard, output, batch_id)

    candidates = filter_language(statuses, languages).select("status_id", "ts", "text")
    run_stream(candidates, output, process_batch, options)
