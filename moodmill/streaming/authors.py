"""Streaming jobs that maintain per-author tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import is_polar, mood
from moodmill.operators.authors import aggregate_activity_slots, sessions_from_slots
from moodmill.operators.lexicon import Lexicon, score_lexicon
from moodmill.sources.stored import KeyedTable
from moodmill.streaming.redeliveries import score_and_deduplicate
from moodmill.streaming.runner import (
    LARGE_STATE_CONFIG,
    AVAILABLE_NOW,
    RunOptions,
    run_stream,
)


def stream_latest_moods(
    statuses: DataFrame,
    lexicon: Lexicon,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest non-neutral status for each author.

    Rows are ordered by event time and status ID rather than arrival order, so a late or duplicate
    status cannot overwrite a newer one and the stream can be stateless.
    """
    schema = "user_id long, status_id long, ts timestamp, mood string"
    order_cols = ["ts", "status_id"]
    table = KeyedTable(
        statuses.sparkSession, f"{output}/moods", schema, ["user_id"], order_cols
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        non_neutral_df = score_lexicon(batch_df, lexicon).filter(is_polar())
        moods_df = non_neutral_df.select(
            "user_id", F.struct(*order_cols, mood()).alias("status")
        )
        latest_df = moods_df.groupBy("user_id").agg(F.max("status").alias("status"))
        table.upsert(latest_df.select("user_id", "status.*"), batch_id)

    run_stream(
        statuses.select("user_id", *order_cols, "text"), output, process_batch, options
    )
    return table.read()


def stream_sessions(
    statuses: DataFrame,
    lexicon: Lexicon,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain each author's posting sessions, including open sessions.

    Each batch aggregates activity into fixed time slots, which are merged into sessions on read.
    Spark's built-in session windows would not emit open sessions and would cause skew by sending
    all of a high-volume author's rows to one task.
    """
    schema = (
        "batch_id long, user_id long, slot_start timestamp, first_ts timestamp, last_ts timestamp, "
        "n_statuses long, positive long, negative long"
    )
    keys = ["batch_id", "user_id", "slot_start"]
    table = KeyedTable(statuses.sparkSession, f"{output}/slots", schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots = aggregate_activity_slots(batch_df).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        table.upsert(slots, batch_id)

    input_df = statuses.select("status_id", "user_id", "ts", "text")
    run_stream(
        score_and_deduplicate(input_df, lexicon, lateness),
        output,
        process_batch,
        options,
        LARGE_STATE_CONFIG,
    )
    return sessions_from_slots(table.read())
