"""Polarity by author. The data can be heavily skewed by a single automated account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.instants import MICROS_PER_SECOND, MINUTE
from moodmill.functions.polarity import POLARITIES, is_polar, hit_sum_aggregates
from moodmill.session import shuffle_partitions

SESSION_GAP_SECONDS = 10 * MINUTE


def _merge_timeline_segments(
    segments: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Merge consecutive timeline segments, counting polarity flips at their boundaries."""
    window = Window.partitionBy(keys).orderBy(order_by)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    with_previous = segments.withColumns(
        {
            "previous": F.last("closes_positive", ignorenulls=True).over(
                preceding_rows
            ),
            "position": F.when(
                F.col("opens_positive").isNotNull(), F.row_number().over(window)
            ),
        }
    )
    boundary_flips = F.count_if(F.col("previous") != F.col("opens_positive"))
    return with_previous.groupBy(keys).agg(
        F.sum("n_statuses").alias("n_statuses"),
        *hit_sum_aggregates(),
        (F.sum("n_flips") + boundary_flips).alias("n_flips"),
        F.min_by("opens_positive", "position").alias("opens_positive"),
        F.max_by("closes_positive", "position").alias("closes_positive"),
    )


def author_profiles(scores: DataFrame) -> DataFrame:
    """Count each author's statuses, hits and polarity changes between polar statuses (``n_flips``).

    Timelines are range-partitioned to spread a high-volume author across tasks. Each range is
    reduced to its flip count and first and last polarity, then the partial aggregates are merged.
    """
    is_positive = F.when(is_polar(), F.col("positive") > F.col("negative"))
    status_segments = scores.repartitionByRange(
        "user_id", "ts", "status_id"
    ).withColumns(
        {
            "range_id": F.spark_partition_id(),
            "n_statuses": F.lit(1),
            "n_flips": F.lit(0),
            "opens_positive": is_positive,
            "closes_positive": is_positive,
        }
    )
    # Hash partitioning on the window keys could put several ranges of a skewed author in one task.
    n_ranges = shuffle_partitions(scores.sparkSession)
    partitioned = status_segments.repartitionById(n_ranges, "range_id")
    ranges = _merge_timeline_segments(
        partitioned, ["user_id", "range_id"], ["ts", "status_id"]
    )
    authors = _merge_timeline_segments(ranges, ["user_id"], ["range_id"])
    return authors.select("user_id", "n_statuses", *POLARITIES, "n_flips")


def aggregate_activity_slots(
    scored_parts: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate scored status parts by author and slot, a tumbling window of ``gap`` seconds.

    Inactivity within a slot cannot exceed ``gap``, so a slot never spans two sessions. Unlike a
    session, a slot is a fixed key, allowing map-side aggregation and additive late updates.
    """
    slots = scored_parts.groupBy("user_id", F.window("ts", f"{gap} seconds")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("part") == 0).alias("n_statuses"),
        *hit_sum_aggregates(),
    )
    return slots.withColumn("slot_start", F.col("window.start")).drop("window")


def sessions_from_slots(slots: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each author's slots, splitting on inactivity longer than ``gap`` seconds.

    A slot may appear in several rows with overlapping time ranges.
    """
    window = Window.partitionBy("user_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("first_ts") - F.unix_micros(previous_end)
    return (
        slots.withColumn("opens", idle_micros > gap * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_statuses").alias("n_statuses"),
            *hit_sum_aggregates(),
        )
        .drop("session")
    )
