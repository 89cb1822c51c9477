"""Reports on the archived English statuses by location, author and subject."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.instants import hour_start
from moodmill.operators import geo, trends
from moodmill.operators.authors import author_profiles
from moodmill.operators.sketches import distinct_authors
from moodmill.operators.statuses import deduplicate_statuses, score_statuses
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import read_english_statuses, word_lists
from moodmill.sources.tables import read_table
from moodmill.workspace import new_scratch_path, store


def route_statuses_to_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the statuses in each bounding box, including their text, partitioned by ``box_id``."""
    output = output or new_scratch_path(spark, "boxes")
    statuses = deduplicate_statuses(
        read_english_statuses(spark, data_dir), "ts", "text", "lon", "lat"
    )
    routed = geo.join_boxes(statuses, read_table(spark, data_dir, "watch_boxes"))
    # Rebalance so that small partitions produce one file and large ones are split across tasks.
    written = store(routed.hint("rebalance", "box_id"), output, ["box_id"])
    return written.select("box_id", "status_id", "ts")


BOX_STATUSES_SQL = f"""
SELECT box_id, status_id, {sql.utc_timestamp("ts")} AS ts
FROM {sql.ENGLISH_STATUSES} JOIN watch_boxes ON {sql.IN_BOX}"""


def polarity_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses and lexicon hits per monitored bounding box, including empty boxes."""
    statuses = read_english_statuses(spark, data_dir)
    scores = score_statuses(statuses, word_lists(spark, data_dir), "lon", "lat")
    return geo.polarity_by_box(scores, read_table(spark, data_dir, "watch_boxes"))


BOX_POLARITY_SQL = f"""
WITH {sql.SCORED_STATUSES}
SELECT box_id, box_name, count(status_id) AS n_statuses,
    coalesce(sum(positive), 0)::BIGINT AS positive, coalesce(sum(negative), 0)::BIGINT AS negative,
    sum(positive) / nullif(sum(positive + negative), 0) AS positive_share
FROM watch_boxes LEFT JOIN scored ON {sql.IN_BOX} GROUP BY ALL"""


def polarity_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly polarity on a global grid of one-degree cells."""
    geotagged = geo.filter_bounding_box(read_english_statuses(spark, data_dir))
    columns = [hour_start(), "user_id", "lon", "lat"]
    return geo.polarity_by_cell(
        score_statuses(geotagged, word_lists(spark, data_dir), *columns)
    )


GRID_MAP_SQL = f"""
WITH {sql.SCORED_STATUSES}
SELECT {sql.HOUR_START} AS hour_start, floor(lon)::INT AS cell_lon, floor(lat)::INT AS cell_lat,
    count(*) AS n_statuses, count(DISTINCT user_id) AS n_authors, {sql.SUMMED_HITS}
FROM scored WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY ALL"""


def polarity_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses, lexicon hits and polarity changes per author."""
    statuses = read_english_statuses(spark, data_dir)
    return author_profiles(
        score_statuses(statuses, word_lists(spark, data_dir), "user_id", "ts")
    )


AUTHOR_PROFILES_SQL = f"""
WITH {sql.SCORED_STATUSES},
timelines AS (
    SELECT *, lag(mood) OVER (PARTITION BY user_id, mood = 'neutral' ORDER BY ts, status_id)
        AS previous
    FROM scored)
SELECT user_id, count(*) AS n_statuses, {sql.SUMMED_HITS},
    count(*) FILTER (mood <> previous) AS n_flips
FROM timelines GROUP BY ALL"""


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per hour and mood, so that high-volume accounts count once."""
    return distinct_authors(
        read_english_statuses(spark, data_dir), word_lists(spark, data_dir)
    )


def polarity_by_tracked_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly polarity for the statuses that mention each tracked term."""
    statuses = read_english_statuses(spark, data_dir)
    terms = read_table(spark, data_dir, "track_terms")
    return trends.polarity_by_term(statuses, terms, word_lists(spark, data_dir))


TERM_POLARITY_SQL = f"""
WITH {sql.SCORED_STATUSES}
SELECT term, {sql.HOUR_START} AS hour_start, count(*) AS n_statuses, {sql.SUMMED_HITS}
FROM (SELECT *, unnest(tokens) AS term FROM scored) JOIN {sql.TERMS} USING (term) GROUP BY ALL"""


def trending_hashtag_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-rising hashtags per hour, with the polarity of their statuses."""
    return trends.trending_hashtags(
        read_english_statuses(spark, data_dir), word_lists(spark, data_dir)
    )


TRENDING_HASHTAGS_SQL = f"""
WITH {sql.SCORED_STATUSES},
hourly AS (
    SELECT {sql.HOUR_START} AS hour_start, hashtag, count(*) AS n_statuses, {sql.SUMMED_HITS}
    FROM (SELECT *, unnest(tokens) AS hashtag FROM scored)
    WHERE regexp_full_match(hashtag, '#[a-z0-9_]+') GROUP BY ALL),
rises AS (
    SELECT hourly.*, hourly.n_statuses - coalesce(earlier.n_statuses, 0) AS rise
    FROM hourly LEFT JOIN hourly AS earlier ON earlier.hashtag = hourly.hashtag
        AND earlier.hour_start = hourly.hour_start - INTERVAL 1 HOUR)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, hashtag))::INT AS place,
    hashtag, n_statuses, rise, positive, negative
FROM rises WHERE rise > 0 QUALIFY place <= 10"""


def most_polar_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative statuses per hour."""
    statuses = read_english_statuses(spark, data_dir)
    return trends.most_polar_statuses(statuses, word_lists(spark, data_dir))


MOST_POLAR_SQL = f"""
WITH {sql.SCORED_STATUSES},
polar AS (
    SELECT *, {sql.HOUR_START} AS hour_start, abs(positive - negative) AS margin
    FROM scored WHERE mood <> 'neutral')
SELECT hour_start, mood,
    (row_number() OVER (PARTITION BY hour_start, mood ORDER BY margin DESC, status_id))::INT
        AS place,
    status_id, margin, text
FROM polar QUALIFY place <= 5"""
