"""Lexicon expansion suggestions based on word embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.text import ascii_lower, strip_to_word, can_match_message
from moodmill.models.paragraph_vectors import ParagraphVectors
from moodmill.operators.neighbours import nearest_words
from moodmill.workspace import materialize

SUGGESTIONS_PER_WORD = 5


def suggest_words(
    embedding: ParagraphVectors,
    lexicon_df: DataFrame,
    stop_words: DataFrame,
    k: int = SUGGESTIONS_PER_WORD,
    min_occurrences: int = 1,
) -> DataFrame:
    """Return the ``k`` nearest candidate words for each lexicon ``word`` and ``polarity``.

    Tokens that differ only in attached punctuation are merged, using the most frequent token's
    vector and summing their ``occurrences``. Lexicon entries, stop words and words that cannot
    match a message are excluded. Vectors of rare words are unreliable, so consider raising
    ``min_occurrences``. An entry missing from the corpus gets one row with a null suggestion.
    """
    normalized = strip_to_word(ascii_lower(F.col("word"))).alias("bare")
    most_frequent_vector = F.max_by("weights", F.struct("occurrences", "word")).alias(
        "weights"
    )
    occurrences = F.sum("occurrences").alias("occurrences")
    words = embedding.words().groupBy(normalized).agg(occurrences, most_frequent_vector)
    words = materialize(words.filter(F.col("bare") != ""), "bare-words")
    entries = (
        lexicon_df.filter(F.col("word") != "")
        .distinct()
        .select("word", "polarity", normalized)
    )

    is_eligible = can_match_message(F.col("bare")) & (
        F.col("occurrences") >= min_occurrences
    )
    excluded = entries.select("bare").union(stop_words.select(normalized))
    candidates = words.filter(is_eligible).join(excluded, "bare", "left_anti")
    nearest = nearest_words(
        embedding.word_vectors(
            words.drop("occurrences").join(entries, "bare", "left_semi")
        ),
        embedding.word_vectors(candidates.withColumnRenamed("bare", "word")),
        k,
    )
    counts = words.select(F.col("bare").alias("similar_word"), "occurrences")
    return entries.join(nearest.join(counts, "similar_word"), "bare", "left").select(
        "word", "polarity", "place", "similar_word", "similarity", "occurrences"
    )
