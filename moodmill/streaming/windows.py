"""Per-window counter tables, updated incrementally by each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.sources.stored import KeyedTable
from moodmill.workspace import cached


def increment_window_counters(
    table: KeyedTable, increments: DataFrame, counters: Sequence[str], batch_id: int
) -> DataFrame:
    """Add ``increments`` (one row per key) to the stored ``counters`` and return the changed rows.

    The table is the only state, so late rows are never dropped and corrections to the table are
    preserved. Only the batch's ``window_start`` range is read, and replays are idempotent.
    """
    if table.is_new():
        return table.upsert(increments, batch_id)
    with cached(increments):
        start_us = F.unix_micros("window_start")
        bounds = increments.agg(F.min(start_us), F.max(start_us)).fillna(0).first()
        in_range = F.col("window_start").between(
            *(F.timestamp_micros(F.lit(t)) for t in bounds)
        )
        existing = table.read().filter(in_range)
        deltas = increments.withColumnsRenamed(
            {name: f"added_{name}" for name in counters}
        )
        sum_exprs = {
            name: F.zeroifnull(name) + F.col(f"added_{name}") for name in counters
        }
        totals = deltas.join(existing, table.keys, "left").withColumns(sum_exprs)
        return table.upsert(totals.select(existing.columns), batch_id)
