"""Process a message backlog in rate-limited batches, resuming across runs.

Spark's file source can split a log only at file boundaries. This job splits it by offset, like a
Kafka consumer. The ledger doubles as the checkpoint: each batch's offset ranges and counts are
committed in one atomic rename, so an interrupted batch leaves no partial output and is retried.
"""

import time
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.errors import InputError
from moodmill.functions.instants import floor_divide
from moodmill.functions.polarity import hit_sum_aggregates
from moodmill.jobs.counting import DEFAULT_DURATION_SECONDS
from moodmill.operators.lexicon import Lexicon, score_lexicon, unpivot_polarity
from moodmill.operators.lookup import lookup_join
from moodmill.operators.ordering import running_sums
from moodmill.progress import preview_counts, report
from moodmill.sources.stored import BatchLog
from moodmill.sources.topics import DEFAULT_TOPIC, FolderLog, select_topic
from moodmill.streaming.counts import SHARD_ROW_BYTES
from moodmill.streaming.lateness import OFFSET_BLOCK_BITS
from moodmill.workspace import materialize

LEDGER_SCHEMA = (
    "shard_id long, first_offset long, last_offset long, "
    "n_messages long, positive long, negative long"
)


def _get_backlog(
    messages: DataFrame, ledger: BatchLog, starts: Mapping[int, int]
) -> DataFrame:
    """Return each shard's pending offsets: after its last commit, or else from its start offset."""
    columns = [
        pa.array(list(values), pa.int64())
        for values in (starts.keys(), starts.values())
    ]
    start_offsets = messages.sparkSession.createDataFrame(
        pa.table(columns, ["shard_id", "start"])
    )
    committed = (
        ledger.read().groupBy("shard_id").agg(F.max("last_offset").alias("committed"))
    )
    bounds = materialize(committed.join(start_offsets, "shard_id", "full"), "marks")
    positions = messages.select("shard_id", "msg_offset")
    offset = F.col("msg_offset")
    joined = lookup_join(
        positions, bounds, ["shard_id"], bounds.count() * SHARD_ROW_BYTES, "left"
    )
    is_pending = F.coalesce(
        offset > F.col("committed"), offset >= F.col("start"), F.lit(True)
    )
    return joined.filter(is_pending).select(positions.columns)


def _plan_batches(backlog: DataFrame, rate_limit: int) -> DataFrame:
    """Compute the offset range per shard and ``step``. Only offsets are read and shuffled."""
    block = F.shiftright("msg_offset", OFFSET_BLOCK_BITS)
    ranked = running_sums(
        backlog, block, ["msg_offset"], {"rank": F.lit(1)}, by=["shard_id"]
    )
    step = floor_divide(F.col("rank") - 1, rate_limit).alias("step")
    return ranked.groupBy(step, "shard_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("n_messages"),
    )


def _count_batch(messages: DataFrame, ranges: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ledger rows with the message and hit counts for each shard's offset range."""
    ranges = ranges.select("shard_id", "first_offset", "last_offset")
    range_stats = ranges.agg(F.count("*"), F.min("first_offset"), F.max("last_offset"))
    n_shards, *bounds = range_stats.first()
    # Literal bounds are pushed down to the scan, enabling data skipping on an offset-ordered log.
    candidates = messages.filter(F.col("msg_offset").between(*bounds))
    joined = lookup_join(candidates, ranges, ["shard_id"], n_shards * SHARD_ROW_BYTES)
    batch = joined.filter("msg_offset BETWEEN first_offset AND last_offset")
    scored = score_lexicon(batch, lexicon, "msg_value")
    return scored.groupBy(ranges.columns).agg(
        F.count("*").alias("n_messages"), *hit_sum_aggregates()
    )


def catch_up(
    spark: SparkSession,
    source: str,
    lexicon: Lexicon,
    output: str,
    rate_limit: int,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: Mapping[int, int] | None = None,
    duration: float | None = DEFAULT_DURATION_SECONDS,
) -> DataFrame:
    """Count lexicon hits in the log directory ``source`` in batches, and return the ledger.

    Each batch reads up to ``rate_limit`` messages per shard. A shard already in the ledger under
    ``output`` resumes after its last committed offset. Other shards start at their entry in
    ``starting_offsets``, defaulting to the earliest message. No batch starts after ``duration``
    seconds, except the first of a run, and a batch in progress always completes.
    """
    if rate_limit < 1:
        raise InputError("The rate limit must be at least 1.")
    start_time = time.monotonic()
    messages = select_topic(FolderLog(source).read_messages(spark), topic)
    ledger = BatchLog(spark, f"{output}/ledger", LEDGER_SCHEMA)
    first_batch = ledger.read().agg(F.zeroifnull(F.max("batch_id") + 1)).first()[0]
    backlog = _get_backlog(messages, ledger, starting_offsets or {})
    plan = materialize(_plan_batches(backlog, rate_limit), "batch-plan")
    n_steps, n_remaining = (
        plan.agg(F.max("step") + 1, F.sum("n_messages")).fillna(0).first()
    )
    for step, batch_no in enumerate(range(first_batch, first_batch + n_steps)):
        counts = _count_batch(messages, plan.filter(F.col("step") == step), lexicon)
        committed = ledger.append(counts, batch_no)
        totals = committed.agg(
            F.sum("n_messages").alias("n_messages"), *hit_sum_aggregates()
        )
        preview_counts(f"Batch {batch_no}", unpivot_polarity(totals))
        n_remaining -= totals.first().n_messages
        if duration is not None and time.monotonic() - start_time >= duration:
            break
    report(f"Backlog left: {n_remaining} messages")
    return (
        ledger.read().select(F.col("batch_id").alias("batch_no"), "*").drop("batch_id")
    )
