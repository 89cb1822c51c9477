"""Filter, deduplicate and score statuses (the feed's short public posts)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import POLARITIES
from moodmill.functions.text import ascii_lower, split_message
from moodmill.operators.lexicon import Lexicon, score_lexicon
from moodmill.operators.lookup import match_words

ENGLISH = ("en",)


def in_languages(languages: Sequence[str] = ENGLISH) -> Column:
    """Return whether ``lang`` exactly matches one of ``languages``; false when it is null."""
    return F.col("lang").isNotNull() & F.col("lang").isin(*languages)


def filter_language(
    statuses: DataFrame, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Return the statuses tagged with one of ``languages``."""
    return statuses.filter(in_languages(languages))


def deduplicate_statuses(statuses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``status_id`` with the given ``columns``.

    Redeliveries are exact duplicates, so this uses a plain ``distinct``, which deduplicates
    map-side before the shuffle. Extract what is needed from the text first to reduce shuffle size.
    """
    return statuses.select("status_id", *columns).distinct()


def score_statuses(
    statuses: DataFrame, lexicon: Lexicon, *columns: Column | str
) -> DataFrame:
    """Return one row per status with the given ``columns`` and its hit counts."""
    return deduplicate_statuses(score_lexicon(statuses, lexicon), *columns, *POLARITIES)


def with_mentions(df: DataFrame, tokens: Column, track_terms: DataFrame) -> DataFrame:
    """Add ``terms``, the tracked keywords found in ``tokens``, ignoring keywords' ASCII case."""
    words = track_terms.select(ascii_lower(F.col("term")).alias("word"))
    return match_words(df, tokens, words.filter(F.col("word") != ""), "terms")


def filter_keywords(statuses: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Return the statuses that mention a tracked keyword, with their sorted ``terms``."""
    mentions = with_mentions(statuses, split_message(F.col("text")), track_terms)
    return mentions.filter(F.size("terms") > 0).withColumn(
        "terms", F.sort_array("terms")
    )
