"""Polarity time series. Messages are aggregated into windows before any further processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    epoch_period_index,
    period_start,
)
from moodmill.functions.polarity import POLARITIES, hit_sum_aggregates
from moodmill.operators.lexicon import Lexicon, unpivot_polarity
from moodmill.operators.ordering import running_sums
from moodmill.session import keys_frame
from moodmill.workspace import materialize

INTERVAL_SECONDS = 10
GRAIN_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def sum_windows(
    partial_scores: DataFrame, seconds: int = INTERVAL_SECONDS, slide: int | None = None
) -> DataFrame:
    """Aggregate partial scores into message and hit counts per epoch-aligned window of ``ts``."""
    window = F.window("ts", f"{seconds} seconds", f"{slide or seconds} seconds")
    n_messages = F.count_if(F.col("part") == 0).alias("n_messages")
    totals = partial_scores.groupBy(window).agg(n_messages, *hit_sum_aggregates())
    return totals.select(
        F.col("window.start").alias("window_start"), "n_messages", *POLARITIES
    )


def windowed_polarity(
    messages: DataFrame,
    lexicon: Lexicon,
    seconds: int = INTERVAL_SECONDS,
    slide: int | None = None,
) -> DataFrame:
    """Return ``n_messages`` and hit counts per non-empty window, for batch or streaming input.

    Windows last ``seconds`` and start every ``slide`` seconds (tumbling by default). Messages
    with a null timestamp are dropped.
    """
    timestamped = messages.select("ts", "msg_value").filter(F.col("ts").isNotNull())
    return sum_windows(lexicon.score_in_parts(timestamped, "msg_value"), seconds, slide)


def polarity_series(history: DataFrame, by: str = "window_start") -> DataFrame:
    """Pivot ``history`` to one row per window or batch, with a column for each polarity."""
    hits = [
        F.sum(F.when(F.col("polarity") == p, F.col("hits")).otherwise(0)).alias(p)
        for p in POLARITIES
    ]
    return history.groupBy(by).agg(F.max("n_messages").alias("n_messages"), *hits)


def batch_history_totals(history: DataFrame) -> DataFrame:
    """Return message, hit and batch totals per polarity for a batch history, or zeros if empty."""
    polarities_df = keys_frame(history.sparkSession, "polarity", POLARITIES)
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("n_messages", "hits")]
    padded = history.unionByName(polarities_df, allowMissingColumns=True)
    return padded.groupBy("polarity").agg(*sums, F.count("batch_id").alias("n_batches"))


def series_peak(series: DataFrame) -> DataFrame:
    """Return a single row with ``peak``, the maximum hit count across both polarities."""
    return series.agg(F.max(F.greatest(*POLARITIES)).alias("peak"))


def number_time_steps(series: DataFrame, time_index: Column) -> DataFrame:
    """Add a 0-based ``step`` over the integer ``time_index`` range, filling gaps with zeros.

    Steps are derived from the index and generated in parallel, so no sort is needed.
    """
    indexed = series.withColumn("tick", time_index)
    min_index, max_index = indexed.agg(F.min("tick"), F.max("tick")).first()
    start, end = (0, 0) if min_index is None else (min_index, max_index + 1)
    dense = (
        series.sparkSession.range(start, end).toDF("tick").join(indexed, "tick", "left")
    )
    return dense.select(
        (F.col("tick") - start).alias("step"), "tick", *POLARITIES
    ).fillna(0)


def chart_series(history: DataFrame, seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """Build chart data from a windowed history: both series by step, plus their ``peak``."""
    series = polarity_series(history)
    steps = number_time_steps(
        series, epoch_period_index(F.col("window_start"), seconds)
    )
    window_start = F.timestamp_seconds(F.col("tick") * seconds).alias("window_start")
    chart = steps.select("step", window_start, *POLARITIES)
    return chart.withColumn("peak", series_peak(series).scalar())


def chart_series_by_arrival(history: DataFrame) -> DataFrame:
    """Build chart data from a batch history, like ``chart_series`` but with one step per batch."""
    series = polarity_series(history, "batch_id")
    chart = number_time_steps(series, F.col("batch_id")).withColumnRenamed(
        "tick", "batch_id"
    )
    return chart.withColumn("peak", series_peak(series).scalar())


def running_totals(series: DataFrame) -> DataFrame:
    """Return cumulative hit counts per polarity, up to and including each window."""
    sums = {f"{polarity}_total": F.col(polarity) for polarity in POLARITIES}
    day = epoch_period_index(F.col("window_start"), DAY)
    return running_sums(series, day, ["window_start"], sums).select(
        "window_start", *sums
    )


def time_rollup(minute_totals: DataFrame) -> DataFrame:
    """Roll up one-minute windows to each ``grain``, plus a grand total dated to the first day."""
    start = F.col("window_start")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), period_start(start, seconds).alias("period")
        )
        for grain, seconds in GRAIN_SECONDS.items()
    ]
    overall = F.struct(
        F.lit("all").alias("grain"), F.lit(None).cast("timestamp").alias("period")
    )
    return (
        minute_totals.select("*", F.inline(F.array(*periods, overall)))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", period_start(F.min(start), DAY)).alias("period_start"),
            F.sum("n_messages").alias("n_messages"),
            *hit_sum_aggregates(),
        )
        .drop("period")
    )


def find_spikes(
    messages: DataFrame,
    lexicon: Lexicon,
    lookback: int = 30,
    factor: int = 3,
    min_hits: int = 5,
) -> DataFrame:
    """Return minutes whose hits exceed ``factor`` times the mean of the prior ``lookback`` minutes.

    The first ``lookback`` minutes are skipped as a warm-up period. Each count is exploded to the
    minutes whose lookback includes it, which avoids moving the whole series into one partition.
    """
    minute_totals = materialize(windowed_polarity(messages, lexicon, MINUTE), "minutes")
    counts = unpivot_polarity(minute_totals)
    lag = F.col("lag")
    minute = epoch_period_index(F.col("window_start"), MINUTE) + lag
    rolling_totals = (
        counts.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lookback))))
        .groupBy(minute.alias("minute"), "polarity")
        .agg(
            F.sum(F.when(lag == 0, F.col("hits"))).alias("hits"),
            F.sum(F.when(lag > 0, F.col("hits")).otherwise(0)).alias("recent"),
        )
    )
    first_minute = minute_totals.agg(
        epoch_period_index(F.min("window_start"), MINUTE)
    ).scalar()
    return rolling_totals.filter(
        (F.col("minute") >= first_minute + lookback)
        & (F.col("hits") >= min_hits)
        & (F.col("hits") * lookback > F.col("recent") * factor)
    ).select(
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start"),
        "polarity",
        "hits",
        (F.col("recent") / lookback).alias("baseline"),
    )
