"""Reports on the raw feed and the jobs that read it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.instants import hour_start
from moodmill.jobs.archive import StatusArchive
from moodmill.jobs.feed import ingest_feed, split_capture
from moodmill.operators.feed import line_outcome, parse_feed
from moodmill.operators.outages import outage_report
from moodmill.operators.series import polarity_series
from moodmill.operators.sketches import delay_quantiles
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import word_lists
from moodmill.sources.tables import read_texts, table_path
from moodmill.sources.topics import FolderLog
from moodmill.streaming.counts import stream_polarity
from moodmill.workspace import new_scratch_path


def ingest_feed_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the feed's geotagged English statuses and return the messages written to the log."""
    output = output or new_scratch_path(spark, "ingest")
    log = FolderLog(f"{output}/log")
    ingest_feed(
        spark, table_path(data_dir, "feed_lines"), log.path, f"{output}/producer"
    )
    return log.read_messages(spark).select(
        F.col("msg_offset").alias("line_id"),
        "topic",
        "ts",
        F.hex("msg_value").alias("value_hex"),
    )


PUBLISHED_MESSAGES_SQL = f"""
WITH {sql.PARSED_FEED}
SELECT line_id, 'posts' AS topic, {sql.utc_timestamp("received_at")} AS ts, hex(encode(text)) AS value_hex
FROM {sql.PUBLISHED_LINES}"""


def feed_to_polarity_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the feed producer, then the counting consumer, and return the polarity time series.

    The two jobs communicate only through the message log.
    """
    output = output or new_scratch_path(spark, "feed-to-series")
    log = FolderLog(f"{output}/log")
    ingest_feed(
        spark, table_path(data_dir, "feed_lines"), log.path, f"{output}/producer"
    )
    messages = log.read_message_stream(spark)
    lexicon = word_lists(spark, data_dir)
    return polarity_series(stream_polarity(messages, lexicon, f"{output}/counter"))


FEED_SERIES_SQL = f"""
WITH {sql.PARSED_FEED}, {sql.scored(sql.PUBLISHED_LINES)}
SELECT {sql.period("received_at", 10)} AS window_start, count(*) AS n_messages, {sql.SUMMED_HITS}
FROM scored GROUP BY ALL"""


def parse_feed_statuses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split statuses from other feed lines, write them to a typed table and return them."""
    output = output or new_scratch_path(spark, "capture")
    statuses, _ = split_capture(read_texts(spark, data_dir, "feed_lines"), output)
    return statuses


FEED_STATUSES_SQL = f"""
WITH {sql.PARSED_FEED}
SELECT line_id, status_id, ts, user_id, text, lang, lon, lat FROM parsed WHERE kind = 'status'"""


def feed_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all feed lines by arrival hour and outcome (published, or the rejection reason)."""
    parsed = parse_feed(read_texts(spark, data_dir, "feed_lines"))
    outcomes = parsed.groupBy(hour_start("received_at"), line_outcome())
    return outcomes.agg(F.count("*").alias("n_lines"))


FEED_OUTCOMES_SQL = f"""
WITH {sql.PARSED_FEED}
SELECT {sql.period("received_at", 3600)} AS hour_start,
    CASE WHEN kind <> 'status' THEN kind
        WHEN lang IS DISTINCT FROM 'en' THEN 'other_language'
        WHEN lon IS NULL OR lat IS NULL THEN 'unlocated'
        WHEN abs(lon) > 180 OR abs(lat) > 90 THEN 'outside_box'
        ELSE 'published' END AS outcome,
    count(*) AS n_lines
FROM parsed GROUP BY ALL"""


def merge_feed_into_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed's upserts and deletes to the status archive and return the result."""
    output = output or new_scratch_path(spark, "archive")
    archive = StatusArchive(spark, output)
    archive.start_from(read_texts(spark, data_dir, "statuses"))
    archive.merge(read_texts(spark, data_dir, "feed_lines"))
    return archive.read()


MERGED_ARCHIVE_SQL = f"""
WITH {sql.PARSED_FEED}
SELECT status_id, ts, user_id, text, lang, lon, lat, origin
FROM (
    SELECT *, 'feed' AS origin FROM parsed WHERE kind = 'status'
    UNION ALL BY NAME
    SELECT * REPLACE ({sql.utc_timestamp("ts")} AS ts), 'archive' AS origin FROM statuses)
WHERE status_id NOT IN (
    SELECT deleted_id FROM parsed WHERE kind = 'notice' AND deleted_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY line_id DESC NULLS LAST) = 1"""


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles, to show how long count windows must stay open."""
    return delay_quantiles(parse_feed(read_texts(spark, data_dir, "feed_lines")))


def feed_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed outages longer than 10 seconds and the number of statuses each delayed."""
    return outage_report(read_texts(spark, data_dir, "feed_lines"))


OUTAGES_SQL = f"""
WITH {sql.PARSED_FEED},
lines AS (SELECT kind, ts, {sql.utc_timestamp("received_at")} AS arrival FROM parsed),
silences AS (
    SELECT lag(arrival) OVER (ORDER BY arrival) AS silent_from, arrival AS resumed_at FROM lines
    QUALIFY epoch_us(resumed_at) - epoch_us(silent_from) > 10000000)
SELECT silent_from, resumed_at,
    (epoch_ms({sql.period("resumed_at", 10)}) - epoch_ms({sql.period("silent_from", 10)}))
        // 10000 - 1 AS empty_windows,
    count(arrival) AS n_pending, max(arrival) AS caught_up_at
FROM silences LEFT JOIN lines ON kind = 'status' AND ts < resumed_at AND arrival >= resumed_at
GROUP BY silent_from, resumed_at"""
