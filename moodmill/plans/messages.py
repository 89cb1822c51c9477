"""Batch reports on the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.instants import MINUTE
from moodmill.functions.polarity import POLARITIES
from moodmill.functions.text import ascii_text, tokenize_message
from moodmill.jobs.counting import backfill_history, export_chart_series
from moodmill.operators import trends
from moodmill.operators.lexicon import (
    Lexicon,
    compare_with_legacy_totals,
    score_lexicon,
    unambiguous_entries,
)
from moodmill.operators.series import find_spikes, time_rollup, windowed_polarity
from moodmill.operators.sketches import frequent_tokens
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import read_post_messages, word_lists
from moodmill.sources.tables import read_table, read_texts
from moodmill.streaming.counts import count_history
from moodmill.workspace import new_scratch_path, store


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each post as ASCII and extract the distinct tokens used for lexicon matching."""
    value = F.col("msg_value")
    decoded = read_post_messages(spark, data_dir).select(
        "shard_id",
        "msg_offset",
        ascii_text(value).alias("ascii_text"),
        tokenize_message(value).alias("tokens"),
    )
    return decoded.withColumns(
        {
            "tokens": F.array_join("tokens", " "),
            "n_tokens": F.size("tokens").cast("long"),
        }
    )


MESSAGE_TOKENS_SQL = f"""
WITH decoded AS (
    SELECT *, {sql.VALUE_AS_ASCII} AS ascii_text FROM messages WHERE topic = 'posts'),
cut AS (SELECT *, {sql.message_tokens("ascii_text")} AS pieces FROM decoded),
kept AS (SELECT *, list_filter(pieces, lambda w, i: list_position(pieces, w) = i) AS once FROM cut)
SELECT shard_id, msg_offset, ascii_text, coalesce(array_to_string(once, ' '), '') AS tokens,
    len(once) AS n_tokens
FROM kept"""


def score_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of positive and negative lexicon hits per post."""
    output = output or new_scratch_path(spark, "scores")
    scored = score_lexicon(
        read_post_messages(spark, data_dir), word_lists(spark, data_dir), "msg_value"
    )
    return store(scored.select("shard_id", "msg_offset", "ts", *POLARITIES), output)


MESSAGE_SCORES_SQL = f"""
WITH {sql.SCORED_POSTS}
SELECT shard_id, msg_offset, {sql.utc_timestamp("ts")} AS ts, positive, negative FROM scored"""


def polarity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum lexicon hits per topic, with and without counting the empty token as a match."""
    messages = read_texts(spark, data_dir, "messages")
    return compare_with_legacy_totals(messages, read_table(spark, data_dir, "lexicon"))


TOPIC_TOTALS_SQL = f"""
WITH {sql.scored("messages", sql.VALUE_AS_ASCII)}
SELECT topic, polarity, count(*) AS n_messages, sum(hits)::BIGINT AS hits,
    sum(hits)::BIGINT + count(*) FILTER (contains(' ' || {sql.VALUE_AS_ASCII} || ' ', '  '))
        AS hits_with_empty
FROM {sql.BY_POLARITY} GROUP BY ALL"""


def polarity_chart_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the positive and negative time series at 10-second intervals, with their peak."""
    output = output or new_scratch_path(spark, "chart")
    backfill_history(
        read_post_messages(spark, data_dir), word_lists(spark, data_dir), output
    )
    return export_chart_series(spark, output, f"{output}/series")


CHART_SERIES_SQL = f"""
WITH {sql.SCORED_TIMED_POSTS},
windows AS (SELECT {sql.WINDOW_START} AS window_start, {sql.SUMMED_HITS} FROM scored GROUP BY ALL),
clock AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 SECOND))
        AS window_start
    FROM windows)
SELECT row_number() OVER (ORDER BY window_start) - 1 AS step, window_start,
    coalesce(windows.positive, 0) AS positive, coalesce(windows.negative, 0) AS negative,
    max(greatest(windows.positive, windows.negative)) OVER () AS peak
FROM clock LEFT JOIN windows USING (window_start)"""


def backfill_polarity_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the count history if missing, then backfill it excluding ambiguous lexicon words."""
    output = output or new_scratch_path(spark, "backfill")
    messages = read_post_messages(spark, data_dir)
    entries = read_table(spark, data_dir, "lexicon")
    if count_history(spark, output).is_new():
        backfill_history(messages, Lexicon(entries), output)
    history = backfill_history(messages, Lexicon(unambiguous_entries(entries)), output)
    hits_before = F.coalesce("hits_before", "hits").alias("hits_before")
    return history.select("window_start", "polarity", hits_before, "hits")


CORRECTED_HISTORY_SQL = f"""
WITH {sql.SCORED_TIMED_POSTS},
in_both AS (
    SELECT row_id, count(*) - count(DISTINCT word) AS n_contradictory FROM hit GROUP BY ALL)
SELECT {sql.WINDOW_START} AS window_start, polarity, sum(hits)::BIGINT AS hits_before,
    sum(hits - coalesce(n_contradictory, 0))::BIGINT AS hits
FROM {sql.BY_POLARITY} LEFT JOIN in_both USING (row_id) GROUP BY ALL"""


def polarity_time_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write lexicon hits per minute, hour, day and overall, partitioned by grain."""
    output = output or new_scratch_path(spark, "rollup")
    minute_counts = windowed_polarity(
        read_post_messages(spark, data_dir), word_lists(spark, data_dir), MINUTE
    )
    return store(time_rollup(minute_counts), output, ["grain"])


TIME_ROLLUP_SQL = f"""
WITH {sql.SCORED_TIMED_POSTS},
periods AS (
    SELECT positive, negative, {sql.period("ts", 60)} AS minute, {sql.HOUR_START} AS hour,
        {sql.period("ts", 86400)} AS day, min({sql.period("ts", 86400)}) OVER () AS "all"
    FROM scored)
SELECT grain, period_start, count(*) AS n_messages, {sql.SUMMED_HITS}
FROM (UNPIVOT periods ON minute, hour, day, "all" INTO NAME grain VALUE period_start)
GROUP BY ALL"""


def polarity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a polarity's hits exceed three times the trailing 30-minute mean."""
    return find_spikes(read_post_messages(spark, data_dir), word_lists(spark, data_dir))


SPIKES_SQL = f"""
WITH {sql.SCORED_TIMED_POSTS},
minutes AS (
    SELECT {sql.period("ts", 60)} AS minute_start, polarity, sum(hits)::BIGINT AS hits
    FROM {sql.BY_POLARITY} GROUP BY ALL),
judged AS (
    SELECT *, min(minute_start) OVER () AS first_minute,
        sum(hits) OVER (PARTITION BY polarity ORDER BY minute_start
            RANGE INTERVAL 30 MINUTE PRECEDING) - hits AS recent
    FROM minutes)
SELECT minute_start, polarity, hits, recent / 30 AS baseline FROM judged
WHERE minute_start >= first_minute + INTERVAL 30 MINUTE AND hits >= 5 AND 10 * hits > recent"""


def top_lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lexicon words by hit count for each hour and polarity."""
    entries = read_table(spark, data_dir, "lexicon")
    return trends.top_lexicon_words(read_post_messages(spark, data_dir), entries)


TOP_WORDS_SQL = f"""
WITH {sql.SCORED_TIMED_POSTS},
words AS (
    SELECT {sql.HOUR_START} AS hour_start, polarity, word, count(*) AS hits
    FROM hit JOIN tokenized USING (row_id) GROUP BY ALL)
SELECT hour_start, polarity,
    (row_number() OVER (PARTITION BY hour_start, polarity ORDER BY hits DESC, word))::INT AS place,
    word, hits, hits / sum(hits) OVER (PARTITION BY hour_start, polarity) AS share
FROM words QUALIFY place <= 10"""


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tokens occur in at least 1% of the positive, negative or neutral posts."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return frequent_tokens(
        read_post_messages(spark, data_dir), word_lists(spark, data_dir), stop_words
    )
