"""Streaming jobs that run on a data directory until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.polarity import positive_share
from moodmill.jobs.catch_up import catch_up
from moodmill.models.bernoulli import word_probability
from moodmill.operators.corpus import training
from moodmill.operators.statuses import filter_language
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import naive_bayes, save_model, word_lists
from moodmill.session import empty_frame
from moodmill.sources.tables import read_table, stream_table, table_path
from moodmill.sources.topics import FolderLog, select_topic
from moodmill.streaming import authors, classifier, counts, lateness
from moodmill.streaming.ingest import ingest_keywords
from moodmill.workspace import new_scratch_path


def _stream_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_topic(stream_table(spark, data_dir, "messages"))


def _stream_english_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_language(stream_table(spark, data_dir, "statuses"))


def stream_keyword_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish English statuses that mention a tracked term and return the published messages."""
    output = output or new_scratch_path(spark, "keywords")
    log = FolderLog(f"{output}/log")
    terms = read_table(spark, data_dir, "track_terms")
    ingest_keywords(
        stream_table(spark, data_dir, "statuses"), terms, log, f"{output}/producer"
    )
    return log.read_messages(spark, "status_id long, terms array<string>").select(
        "status_id",
        "ts",
        F.col("msg_value").cast("string").alias("text"),
        F.array_join("terms", " ").alias("terms"),
    )


KEYWORD_MENTIONS_SQL = f"""
WITH {sql.scored("statuses WHERE lang = 'en'")}
SELECT status_id, {sql.utc_timestamp("ts")} AS ts, text, string_agg(term, ' ' ORDER BY term) AS terms
FROM (SELECT *, unnest(tokens) AS term FROM tokenized) JOIN {sql.TERMS} USING (term)
GROUP BY row_id, status_id, ts, text"""


def stream_running_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running totals of positive and negative lexicon hits at 10-second intervals."""
    output = output or new_scratch_path(spark, "running-totals")
    lexicon = word_lists(spark, data_dir)
    return counts.stream_running_totals(_stream_posts(spark, data_dir), lexicon, output)


RUNNING_TOTALS_SQL = f"""
WITH {sql.SCORED_TIMED_POSTS},
windows AS (SELECT {sql.WINDOW_START} AS window_start, {sql.SUMMED_HITS} FROM scored GROUP BY ALL)
SELECT window_start, (sum(positive) OVER (ORDER BY window_start))::BIGINT AS positive_total,
    (sum(negative) OVER (ORDER BY window_start))::BIGINT AS negative_total
FROM windows"""


def stream_sliding_polarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute smoothed polarity over one-minute windows that slide every 10 seconds."""
    output = output or new_scratch_path(spark, "sliding")
    lexicon = word_lists(spark, data_dir)
    windows = counts.stream_sliding_windows(
        _stream_posts(spark, data_dir), lexicon, output
    )
    return windows.select("*", positive_share())


SLIDING_WINDOWS_SQL = f"""
WITH {sql.SCORED_TIMED_POSTS}
SELECT {sql.WINDOW_START} - to_seconds(back) AS window_start, count(*) AS n_messages,
    {sql.SUMMED_HITS}, sum(positive) / nullif(sum(positive + negative), 0) AS positive_share
FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM scored) GROUP BY ALL"""


def stream_distinct_status_polarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count deduplicated statuses and their lexicon hits per 10-second window."""
    output = output or new_scratch_path(spark, "distinct-statuses")
    lexicon = word_lists(spark, data_dir)
    return counts.stream_distinct_statuses(
        _stream_english_statuses(spark, data_dir), lexicon, output
    )


STATUS_WINDOWS_SQL = f"""
WITH {sql.SCORED_STATUSES}
SELECT {sql.WINDOW_START} AS window_start, count(*) AS n_statuses, {sql.SUMMED_HITS}
FROM scored GROUP BY ALL"""


def stream_late_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return late posts with the lexicon hits they add to earlier windows.

    A post is late if it is over 10 seconds behind the latest event time seen in its shard.
    """
    # If the files are not in offset order, a micro-batch must read all available files.
    static_posts = select_topic(read_table(spark, data_dir, "messages"))
    in_offset_order = lateness.arrives_in_offset_order(static_posts)
    posts = select_topic(
        stream_table(spark, data_dir, "messages", bounded=in_offset_order)
    )
    output = output or new_scratch_path(spark, "late-messages")
    lexicon = word_lists(spark, data_dir)
    return lateness.stream_late_messages(posts, lexicon, output)


LATE_MESSAGES_SQL = f"""
WITH {sql.SCORED_TIMED_POSTS}
SELECT shard_id, msg_offset, {sql.utc_timestamp("scored.ts")} AS ts,
    max(epoch_us(scored.ts)) OVER (PARTITION BY shard_id ORDER BY msg_offset) - epoch_us(scored.ts)
        AS behind_us,
    positive, negative
FROM scored QUALIFY behind_us > 10000000"""


def stream_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the posts classified as positive and negative per 10-second window."""
    model_path = save_model(naive_bayes(spark, data_dir, "labeled_posts"))
    output = output or new_scratch_path(spark, "live-predictions")
    return classifier.stream_predictions(
        _stream_posts(spark, data_dir), model_path, output
    )


DECODED_POSTS_SQL = """(
    SELECT ts, try(decode(msg_value)) AS text
    FROM messages WHERE topic = 'posts' AND ts IS NOT NULL)"""
PREDICTED_WINDOWS_SQL = f"""
WITH {sql.naive_bayes(sql.union_posts_with(DECODED_POSTS_SQL))}
SELECT {sql.WINDOW_START} AS window_start, count(text) FILTER (predicted = 'pos') AS n_pos,
    count(text) FILTER (predicted = 'neg') AS n_neg, count(*) - count(text) AS n_unreadable
FROM predictions WHERE split = 'live' GROUP BY ALL"""


def stream_author_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize statuses by author with a 10-minute inactivity gap and sum hits per session."""
    output = output or new_scratch_path(spark, "sessions")
    lexicon = word_lists(spark, data_dir)
    return authors.stream_sessions(
        _stream_english_statuses(spark, data_dir), lexicon, output
    )


AUTHOR_SESSIONS_SQL = f"""
WITH {sql.SCORED_STATUSES},
pauses AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM scored),
sessions AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY user_id ORDER BY ts) AS session
    FROM pauses)
SELECT user_id, {sql.utc_timestamp("min(ts)")} AS first_ts, {sql.utc_timestamp("max(ts)")} AS last_ts,
    count(*) AS n_statuses, {sql.SUMMED_HITS}
FROM sessions GROUP BY user_id, session"""


def stream_author_latest_mood(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest positive or negative status for each author."""
    output = output or new_scratch_path(spark, "moods")
    lexicon = word_lists(spark, data_dir)
    return authors.stream_latest_moods(
        _stream_english_statuses(spark, data_dir), lexicon, output
    )


LATEST_MOODS_SQL = f"""
WITH {sql.SCORED_STATUSES}
SELECT user_id, status_id, {sql.utc_timestamp("ts")} AS ts, mood FROM scored WHERE mood <> 'neutral'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY scored.ts DESC, status_id DESC) = 1"""


def stream_naive_bayes_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train Naive Bayes incrementally on streamed posts and return its word probabilities."""
    train = training(stream_table(spark, data_dir, "labeled_posts"))
    output = output or new_scratch_path(spark, "live-model")
    stop_words = read_table(spark, data_dir, "stop_words")
    model = classifier.stream_naive_bayes(train, stop_words, output)
    if model is None:
        schema = "word string, pos_df long, neg_df long, p_given_pos double, p_given_neg double"
        return empty_frame(spark, schema)
    return model.vocabulary.table.select(
        "word",
        "pos_df",
        "neg_df",
        word_probability(F.col("pos_df"), model.sizes.pos).alias("p_given_pos"),
        word_probability(F.col("neg_df"), model.sizes.neg).alias("p_given_neg"),
    )


POST_MODEL_SQL = f"""
WITH {sql.naive_bayes(sql.POSTS)}
SELECT word, pos_df, neg_df, p AS p_given_pos, q AS p_given_neg FROM vocabulary"""


def stream_backlog_catch_up(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the post backlog in up to four rate-limited batches and return the batch log.

    The first run stops early; the second resumes and runs to completion.
    """
    output = output or new_scratch_path(spark, "catch-up")
    shard_counts = (
        select_topic(read_table(spark, data_dir, "messages"))
        .groupBy("shard_id")
        .count()
    )
    rate_limit = shard_counts.agg(F.ceil(F.max("count") / 4)).first()[0] or 1
    source = table_path(data_dir, "messages")
    lexicon = word_lists(spark, data_dir)
    catch_up(spark, source, lexicon, output, rate_limit, duration=0)
    return catch_up(spark, source, lexicon, output, rate_limit, duration=None)


CATCH_UP_LEDGER_SQL = f"""
WITH {sql.SCORED_POSTS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY msg_offset) AS n FROM scored)
SELECT (n - 1) // (SELECT (max(n) + 3) // 4 FROM ranked) AS batch_no, shard_id,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS n_messages,
    {sql.SUMMED_HITS}
FROM ranked GROUP BY batch_no, shard_id"""
