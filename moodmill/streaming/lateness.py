"""Detect late-arriving messages within each shard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.errors import InputError, OutOfOrderError
from moodmill.functions.instants import MICROS_PER_SECOND
from moodmill.functions.polarity import POLARITIES
from moodmill.operators.lexicon import Lexicon, score_lexicon
from moodmill.operators.ordering import preceding_max
from moodmill.operators.series import INTERVAL_SECONDS
from moodmill.sources.stored import BatchLog
from moodmill.streaming.runner import AVAILABLE_NOW, RunOptions, run_stream
from moodmill.workspace import cached

# Each shard is split across tasks in blocks of 2**16 offsets.
OFFSET_BLOCK_BITS = 16
POSITION_COLUMNS = ("shard_id", "msg_offset", "ts")
LATE_SCHEMA = "shard_id long, msg_offset long, ts timestamp, behind_us long, positive long, negative long"
PROGRESS_SCHEMA = (
    "shard_id long, last_offset long, newest_ts timestamp, went_back boolean"
)


def arrives_in_offset_order(log: DataFrame) -> bool:
    """Check that batching files by modification time always preserves per-shard offset order."""
    modified_at = F.unix_millis("_metadata.file_modification_time").alias("written")
    files = log.groupBy("shard_id", modified_at, "_metadata.file_path").agg(
        F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
    )
    offset_window = Window.partitionBy("shard_id").orderBy("first")
    overlaps = F.lag("last").over(offset_window) >= F.col("first")
    out_of_order = F.lag("written").over(offset_window) >= F.col("written")
    return (
        files.select((overlaps | out_of_order).alias("astray"))
        .filter("astray")
        .isEmpty()
    )


def _update_progress(progress: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each shard's max offset and timestamp after ``batch``, flagging offset regressions."""
    combined = batch.select(*POSITION_COLUMNS).unionByName(
        progress, allowMissingColumns=True
    )
    return combined.groupBy("shard_id").agg(
        F.max(F.coalesce("msg_offset", "last_offset")).alias("last_offset"),
        F.max(F.coalesce("ts", "newest_ts")).alias("newest_ts"),
        (F.min("msg_offset") <= F.max("last_offset")).alias("went_back"),
    )


def _find_late_messages(
    batch: DataFrame, progress: DataFrame, seconds: int
) -> DataFrame:
    """Return messages more than ``seconds`` behind their shard's running maximum timestamp."""
    # Carry over earlier batches by adding each shard's progress as a synthetic first message.
    seed_rows = progress.select("shard_id", "last_offset", "newest_ts").toDF(
        *POSITION_COLUMNS
    )
    combined = batch.unionByName(seed_rows, allowMissingColumns=True)
    block = F.shiftright("msg_offset", OFFSET_BLOCK_BITS)
    with_max = preceding_max(
        combined, ["shard_id"], block, ["msg_offset"], "ts", "newest_ts"
    )
    with_delay = with_max.withColumn(
        "behind_us", F.unix_micros("newest_ts") - F.unix_micros("ts")
    )
    return with_delay.filter(F.col("behind_us") > seconds * MICROS_PER_SECOND)


def stream_late_messages(
    messages: DataFrame,
    lexicon: Lexicon,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
    seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Append messages over ``seconds`` late within their shard to a side table, with lexicon hits.

    Batches must arrive in per-shard offset order, as they do from a message log. Shard progress is
    stored in a small table because per-key streaming state would send a hot shard to a single task.
    Each batch is read and scored once, and only positions and hit counts are shuffled. A message
    with a null shard or offset is an error.
    """
    spark = messages.sparkSession
    late_log = BatchLog(spark, f"{output}/late", LATE_SCHEMA)
    progress_log = BatchLog(spark, f"{output}/progress", PROGRESS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_progress = progress_log.read_batch(batch_id - 1)
        scored = score_lexicon(batch, lexicon, "msg_value").select(
            *POSITION_COLUMNS, *POLARITIES
        )
        with cached(scored):
            if scored.filter("shard_id IS NULL OR msg_offset IS NULL").count():
                raise InputError(
                    f"Batch {batch_id} has messages without a shard or an offset."
                )
            regressed = (
                progress_log.append(_update_progress(prev_progress, scored), batch_id)
                .filter("went_back")
                .first()
            )
            if regressed:
                raise OutOfOrderError(
                    f"Batch {batch_id} goes back in shard {regressed.shard_id}."
                )
            late_df = _find_late_messages(scored, prev_progress, seconds)
            late_log.append(
                late_df.select(*POSITION_COLUMNS, "behind_us", *POLARITIES), batch_id
            )

    timestamped = messages.filter(F.col("ts").isNotNull())
    run_stream(
        timestamped.select(*POSITION_COLUMNS, "msg_value"),
        output,
        process_batch,
        options,
    )
    return late_log.read().drop("batch_id")
