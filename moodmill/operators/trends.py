"""Hourly trend breakdowns: top lexicon words, tracked terms, hashtags and example statuses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.instants import HOUR, hour_start, epoch_period_index
from moodmill.functions.polarity import POLARITIES, is_polar, mood, hit_sum_aggregates
from moodmill.functions.text import is_hashtag, split_message
from moodmill.operators.lexicon import Lexicon, score_lexicon
from moodmill.operators.lookup import lookup_join
from moodmill.operators.ordering import top_per_group
from moodmill.operators.statuses import deduplicate_statuses, with_mentions
from moodmill.workspace import materialize

TOP_STATUS_ROW_BYTES = 80


def top_lexicon_words(
    messages: DataFrame, lexicon_df: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` lexicon words per hour and polarity by message count, with hit share."""
    scored = score_lexicon(
        messages.filter(F.col("ts").isNotNull()), Lexicon(lexicon_df), "msg_value"
    )
    counts = (
        scored.select(hour_start(), F.explode("hit_words").alias("word"))
        .groupBy("hour_start", "word")
        .agg(F.count("*").alias("hits"))
        .join(lexicon_df.distinct(), "word")
    )
    keys = ["hour_start", "polarity"]
    share = F.col("hits") / F.sum("hits").over(Window.partitionBy(keys))
    top = top_per_group(
        counts.withColumn("share", share), keys, [F.desc("hits"), "word"], k
    )
    return top.select(*keys, "place", "word", "hits", "share")


def _with_raw_tokens(statuses: DataFrame) -> DataFrame:
    return statuses.select(
        "status_id", hour_start(), split_message(F.col("text")).alias("pieces")
    )


def _hourly_polarity_by_subject(
    statuses: DataFrame, lexicon: Lexicon, subjects: Column, name: str
) -> DataFrame:
    """Count distinct statuses and sum their lexicon hits per hour and element of ``subjects``."""
    scored = lexicon.score_tokens(statuses, F.col("pieces"))
    mentions = deduplicate_statuses(
        scored, "hour_start", *POLARITIES, F.explode(subjects).alias(name)
    )
    n_statuses = F.count("*").alias("n_statuses")
    return mentions.groupBy(name, "hour_start").agg(n_statuses, *hit_sum_aggregates())


def polarity_by_term(
    statuses: DataFrame, track_terms: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Count the statuses mentioning each tracked term per hour, and sum their lexicon hits."""
    mentions = with_mentions(_with_raw_tokens(statuses), F.col("pieces"), track_terms)
    matched = mentions.filter(F.size("terms") > 0)
    return _hourly_polarity_by_subject(matched, lexicon, F.col("terms"), "term")


def trending_hashtags(statuses: DataFrame, lexicon: Lexicon, k: int = 10) -> DataFrame:
    """Return the top ``k`` hashtags per hour by hour-over-hour increase in status count."""
    tagged = _with_raw_tokens(statuses.filter(F.col("text").contains("#")))
    hourly = _hourly_polarity_by_subject(
        tagged, lexicon, F.filter("pieces", is_hashtag), "hashtag"
    )
    window = Window.partitionBy("hashtag").orderBy(
        epoch_period_index(F.col("hour_start"), HOUR)
    )
    prev_count = F.coalesce(
        F.sum("n_statuses").over(window.rangeBetween(-1, -1)), F.lit(0)
    )
    rising = hourly.withColumn("rise", F.col("n_statuses") - prev_count).filter(
        F.col("rise") > 0
    )
    top = top_per_group(rising, ["hour_start"], [F.desc("rise"), "hashtag"], k)
    return top.select(
        "hour_start", "place", "hashtag", "n_statuses", "rise", *POLARITIES
    )


def most_polar_statuses(statuses: DataFrame, lexicon: Lexicon, k: int = 5) -> DataFrame:
    """Return the top ``k`` statuses per hour and mood by polarity margin, with their text.

    Text is excluded during ranking and joined back only for the top statuses.
    """
    margin = F.abs(F.col("positive") - F.col("negative")).alias("margin")
    polar = score_lexicon(statuses, lexicon).filter(is_polar())
    keys = ["hour_start", "mood"]
    order_by = [F.desc("margin"), "status_id"]
    # Pre-filter to each partition's top k. dense_rank gives redelivered duplicates the same rank.
    local_rank = F.dense_rank().over(
        Window.partitionBy(*keys, "task").orderBy(*order_by)
    )
    partition_id = F.spark_partition_id().alias("task")
    ranked = polar.select("status_id", hour_start(), mood(), margin, partition_id)
    ranked = ranked.withColumn("rank", local_rank)
    candidates = deduplicate_statuses(
        ranked.filter(F.col("rank") <= k), *keys, "margin"
    )
    top = top_per_group(candidates, keys, order_by, k)
    top_statuses = materialize(top, "winners")
    texts = statuses.select("status_id", "text")
    with_text = lookup_join(
        texts, top_statuses, ["status_id"], top_statuses.count() * TOP_STATUS_ROW_BYTES
    )
    return with_text.select(
        "hour_start", "mood", "place", "status_id", "margin", "text"
    ).distinct()
