"""Streaming status counts with retractions for deleted and superseded statuses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.instants import period_start
from moodmill.functions.polarity import POLARITIES
from moodmill.operators.feed import holds_status, parse_feed
from moodmill.operators.lexicon import Lexicon, score_lexicon
from moodmill.operators.lookup import broadcast_if_small
from moodmill.operators.series import INTERVAL_SECONDS
from moodmill.operators.statuses import ENGLISH, in_languages
from moodmill.sources.stored import KeyedTable
from moodmill.streaming.runner import AVAILABLE_NOW, RunOptions, run_stream
from moodmill.streaming.windows import increment_window_counters
from moodmill.workspace import cached

COUNTERS = ("n_statuses", "n_deleted", *POLARITIES)
WINDOW_SCHEMA = ", ".join(
    ["window_start timestamp", *(f"{name} long" for name in COUNTERS)]
)
# The full state stored per status. window_start is null if its language is not selected.
STATE_TYPE = (
    "struct<deleted boolean, "
    "line struct<line_id long, window_start timestamp, positive long, negative long>>"
)
STATE_SCHEMA = f"status_id long, now {STATE_TYPE}, before {STATE_TYPE}"
ID_BYTES = 24


def _aggregate_status_updates(
    lines: DataFrame, lexicon: Lexicon, languages: Sequence[str]
) -> DataFrame:
    """Return the ``deleted`` flag and latest ``line``, if any, for each status in a batch."""
    parsed = parse_feed(lines).filter(holds_status() | F.isnotnull("deleted_id"))
    window = F.when(
        in_languages(languages), period_start(F.col("ts"), INTERVAL_SECONDS)
    )
    line = F.when(
        holds_status(), F.struct("line_id", window.alias("window_start"), *POLARITIES)
    )
    return (
        score_lexicon(parsed, lexicon)
        .groupBy(F.coalesce("deleted_id", "status_id").alias("status_id"))
        .agg(F.bool_or(~holds_status()).alias("deleted"), F.max(line).alias("line"))
    )


def _compute_state_transitions(updates: DataFrame, states: DataFrame) -> DataFrame:
    """Return the old (``before``) and new (``now``) state of each status changed by ``updates``."""
    updated_ids = broadcast_if_small(updates.select("status_id"), ID_BYTES)
    previous = states.select("status_id", F.col("now").alias("before"))
    joined = updates.join(
        previous.join(updated_ids, "status_id", "left_semi"), "status_id", "left"
    )
    merged = [
        F.greatest(name, f"before.{name}").alias(name) for name in ("deleted", "line")
    ]
    return joined.select("status_id", F.struct(*merged).alias("now"), "before").filter(
        ~F.col("now").eqNullSafe(F.col("before"))
    )


def _counter_deltas(state: Column, sign: int) -> Column:
    """Return a status state's contribution to its window's counters, multiplied by ``sign``."""
    deleted = state["deleted"].cast("long")
    line = state["line"]
    counts = [
        1 - deleted,
        deleted,
        *(line[polarity] * (1 - deleted) for polarity in POLARITIES),
    ]
    deltas = [(sign * count).alias(name) for name, count in zip(COUNTERS, counts)]
    return F.struct(line["window_start"].alias("window_start"), *deltas)


def stream_retractions(
    lines: DataFrame,
    lexicon: Lexicon,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
    languages: Sequence[str] = ENGLISH,
) -> DataFrame:
    """Count active statuses, their lexicon hits, and deleted statuses per 10-second window.

    The line with the highest ID is the current version of a status, and a delete notice retracts it
    regardless of arrival order. Each batch first upserts its state transitions, then applies the
    resulting counter deltas. Replays read back the stored transitions, so they are idempotent.
    """
    spark = lines.sparkSession
    states = KeyedTable(spark, f"{output}/statuses", STATE_SCHEMA, ["status_id"])
    windows = KeyedTable(spark, f"{output}/windows", WINDOW_SCHEMA, ["window_start"])
    delta_array = F.array(
        _counter_deltas(F.col("now"), 1), _counter_deltas(F.col("before"), -1)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_status_updates(batch, lexicon, languages)) as updates:
            changes = states.upsert(
                _compute_state_transitions(updates, states.read()), batch_id
            )
        deltas = changes.select(F.inline(delta_array)).filter(
            F.isnotnull("window_start")
        )
        sums = deltas.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in COUNTERS)
        )
        increment_window_counters(windows, sums, COUNTERS, batch_id)

    run_stream(lines, output, process_batch, options)
    return windows.read().filter(F.col("n_statuses") + F.col("n_deleted") > 0)
