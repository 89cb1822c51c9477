"""Deduplicate redelivered statuses within and across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.operators.lexicon import Lexicon
from moodmill.streaming.runner import apply_watermark


def score_and_deduplicate(
    statuses: DataFrame, lexicon: Lexicon, lateness: str | None
) -> DataFrame:
    """Compute partial scores and emit each status only in the first batch that contains it.

    Scoring runs first to avoid shuffling text. Unlike ``dropDuplicates``, an aggregation combines
    heavily duplicated rows before the shuffle. ``current_timestamp`` is constant within a batch and
    its replays, so a status is new if it has only one processing timestamp. Duplicates share the
    same ``ts``, and including it in the grouping key lets the watermark evict old IDs from state.
    """
    partial_scores = apply_watermark(lexicon.score_in_parts(statuses, "text"), lateness)
    grouped = partial_scores.withColumn("seen", F.current_timestamp()).groupBy(
        partial_scores.columns
    )
    flagged = grouped.agg((F.min("seen") == F.max("seen")).alias("is_new"))
    return flagged.filter("is_new").drop("is_new")
