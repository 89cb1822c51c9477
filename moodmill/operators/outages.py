"""Detect feed outages and measure the backlog of in-flight statuses when the feed resumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.instants import (
    DAY,
    MICROS_PER_SECOND,
    floor_divide,
    epoch_period_index,
)
from moodmill.operators.feed import holds_status, parse_feed
from moodmill.operators.lookup import lookup_join
from moodmill.operators.ordering import preceding_max, running_sums
from moodmill.operators.series import INTERVAL_SECONDS
from moodmill.workspace import materialize

GAP_ROW_BYTES = 48


def find_arrival_gaps(lines: DataFrame, seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """Return gaps longer than ``seconds`` between arrivals, with the ``window`` each one ends in.

    Such a gap must cross a window boundary, so only the first and last arrival of each window
    are compared.
    """
    windows = lines.groupBy(
        epoch_period_index(F.col("received_at"), seconds).alias("window")
    ).agg(
        F.min("received_at").alias("resumed_at"), F.max("received_at").alias("last_at")
    )
    day = floor_divide(F.col("window") * seconds, DAY)
    windows = materialize(windows, "arrivals")
    with_previous = preceding_max(
        windows, [], day, ["window"], "last_at", "silent_from"
    )
    gap_micros = F.unix_micros("resumed_at") - F.unix_micros("silent_from")
    n_empty_windows = (
        F.col("window") - epoch_period_index(F.col("silent_from"), seconds) - 1
    )
    return with_previous.filter(gap_micros > seconds * MICROS_PER_SECOND).select(
        "window", "silent_from", "resumed_at", n_empty_windows.alias("empty_windows")
    )


def outage_report(lines: DataFrame, seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """Return each outage with its backlog size and catch-up time.

    ``n_pending`` counts statuses posted before the outage ended and received at or after its end.
    ``caught_up_at`` is when the last of them arrived. A status can span any number of outages, so
    instead of a range join this uses a running count (+1 when posted, -1 when received) that is
    read at the end of each outage.
    """
    gaps = materialize(find_arrival_gaps(lines, seconds), "silences")
    delayed = parse_feed(lines).filter(
        holds_status() & (F.col("ts") < F.col("received_at"))
    )
    event_structs = [
        F.struct(F.col(name).alias("at"), F.lit(delta).alias("change"))
        for name, delta in (("ts", 1), ("received_at", -1))
    ]
    events = delayed.select("received_at", F.inline(F.array(*event_structs)))
    events = events.withColumn("window", epoch_period_index(F.col("at"), seconds))
    n_bytes = gaps.count() * GAP_ROW_BYTES
    resume_times = gaps.select("window", "resumed_at")
    joined = lookup_join(events, resume_times, ["window"], n_bytes, "left")

    # Order within a window: 0 = events before the feed resumes, 1 = the outage row, 2 = the rest.
    phase = F.when(F.col("at") < F.col("resumed_at"), 0).otherwise(2).alias("phase")
    deltas = joined.groupBy("window", phase).agg(
        F.sum("change").alias("change"), F.max("received_at").alias("latest")
    )
    deltas = deltas.unionByName(
        gaps.withColumn("phase", F.lit(1)), allowMissingColumns=True
    )
    day = floor_divide(F.col("window") * seconds, DAY)
    order = ["window", "phase"]
    sums = {"n_pending": F.zeroifnull("change")}
    backlog = running_sums(materialize(deltas, "steps"), day, order, sums)
    report = preceding_max(backlog, [], day, order, "latest", "caught_up_at")
    caught_up_at = F.when(F.col("n_pending") > 0, F.col("caught_up_at")).alias(
        "caught_up_at"
    )
    return report.filter(F.col("phase") == 1).select(
        *gaps.columns[1:], "n_pending", caught_up_at
    )
