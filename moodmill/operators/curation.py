"""Lexicon validation and expansion using labelled documents or unlabelled statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import (
    POLARITIES,
    is_polar,
    lexicon_label,
    hit_sum_aggregates,
)
from moodmill.functions.text import ascii_text, split_message
from moodmill.operators.evaluation import confusion_counts
from moodmill.operators.lexicon import (
    Lexicon,
    lexicon_entries,
    score_lexicon,
    unambiguous_entries,
)
from moodmill.operators.lookup import lookup_join, estimate_word_table_bytes
from moodmill.operators.statuses import deduplicate_statuses, score_statuses
from moodmill.operators.word_counts import (
    ALL_DOCUMENTS_KEY,
    class_sizes,
    content_words,
    count_documents,
    class_sizes_from_counts,
)
from moodmill.workspace import materialize

# Whitespace and sentence punctuation. Hyphens, apostrophes, # and @ count as part of a word.
WORD_BOUNDARY = r'[\s.,;:!?"()]+'


def lexicon_accuracy(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Evaluate the lexicon as a classifier, returning confusion counts and the number of ties."""
    predictions = score_lexicon(docs, lexicon).withColumn("predicted", lexicon_label())
    return confusion_counts(predictions, also=[F.count_if(~is_polar()).alias("n_ties")])


def audit_lexicon_entries(lexicon_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Count each entry's documents per class and check whether the rates match its polarity."""
    sizes = class_sizes(docs)
    counts = count_documents(
        score_lexicon(docs, Lexicon(lexicon_df)), F.col("hit_words")
    )
    entries = (
        lexicon_entries(lexicon_df)
        .select("word", "polarity")
        .join(counts, "word", "left")
    )
    # Compare rates by cross-multiplying, using decimals to avoid precision loss and overflow.
    pos_rate = F.col("pos_df").cast("decimal(19)") * max(sizes.neg, 1)
    neg_rate = F.col("neg_df").cast("decimal(19)") * max(sizes.pos, 1)
    verdict = (
        F.when(F.greatest("pos_df", "neg_df") == 0, "unseen")
        .when(pos_rate == neg_rate, "even")
        .when((pos_rate > neg_rate) == (F.col("polarity") == "positive"), "agrees")
        .otherwise("disagrees")
    )
    return entries.fillna(0).withColumn("verdict", verdict)


def count_missed_hits(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the messages in which each lexicon word is matched (``hits``) or ``missed``.

    A word is missed when it occurs only with punctuation or a line break attached.
    """
    clean_tokens = F.split(F.lower(ascii_text(F.col("msg_value"))), WORD_BOUNDARY)
    scored = score_lexicon(messages, lexicon, "msg_value").select(
        "msg_value", "hit_words"
    )
    rescored = lexicon.score_tokens(
        scored.withColumnRenamed("hit_words", "counted"), clean_tokens
    )
    words = rescored.withColumn(
        "word", F.explode(F.array_union("counted", "hit_words"))
    )
    is_hit = F.array_contains("counted", F.col("word"))
    return words.groupBy("word").agg(
        F.count_if(is_hit).alias("hits"), F.count_if(~is_hit).alias("missed")
    )


def coverage_by_language(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute status counts, hit counts and the fraction of statuses with a hit per language."""
    has_hits = (F.greatest(*POLARITIES) > 0).cast("int")
    return (
        score_statuses(statuses, lexicon, "lang")
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_statuses"),
            *hit_sum_aggregates(),
            F.avg(has_hits).alias("hit_share")
        )
    )


def find_candidate_words(
    statuses: DataFrame,
    lexicon_df: DataFrame,
    stop_words: DataFrame,
    min_statuses: int = 5,
) -> DataFrame:
    """Return non-lexicon words with ``lean``, their smoothed positive/negative likelihood ratio."""
    texts = deduplicate_statuses(statuses, "text").withColumn(
        "pieces", split_message(F.col("text"))
    )
    polar = Lexicon(lexicon_df).score_tokens(texts, F.col("pieces")).filter(is_polar())
    counts = count_documents(
        polar.withColumn("label", lexicon_label()), F.col("pieces")
    )
    n_positive = F.col("pos_df")
    n_negative = F.col("neg_df")
    should_keep = (n_positive + n_negative >= min_statuses) | (
        F.col("word") == ALL_DOCUMENTS_KEY
    )
    counts = materialize(counts.filter(should_keep), "mood-counts")
    sizes = class_sizes_from_counts(counts)
    ratio = ((n_positive + 1) / (sizes.pos + 2)) / ((n_negative + 1) / (sizes.neg + 2))
    return content_words(counts, stop_words.union(lexicon_df.select("word"))).select(
        "word",
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        ratio.alias("lean"),
    )


def find_polarity_shifters(
    docs: DataFrame, lexicon_df: DataFrame, min_pairs: int = 5
) -> DataFrame:
    """Count how often each word precedes a lexicon entry, and one that contradicts the label.

    ``lift`` is the word's mismatch rate over the overall rate. Values far above 1 suggest negation.
    """
    tokens = docs.select(
        "label", F.array_remove(split_message(F.col("text")), "").alias("first")
    )
    shifted = tokens.withColumn("word", F.slice("first", 2, F.size("first")))
    bigrams = shifted.select("label", F.inline(F.arrays_zip("first", "word")))
    entries = unambiguous_entries(lexicon_df)
    matched = lookup_join(
        bigrams, entries, ["word"], estimate_word_table_bytes(entries)
    )
    is_mismatch = (F.col("polarity") == "positive") != (F.col("label") == "pos")
    counts = matched.groupBy(F.col("first").alias("word")).agg(
        F.count("*").alias("n_pairs"), F.count_if(is_mismatch).alias("n_contrary")
    )
    counts = materialize(counts, "pair-counts")
    overall_rate = counts.agg(F.sum("n_contrary") / F.sum("n_pairs")).scalar()
    lift = F.try_divide(F.col("n_contrary") / F.col("n_pairs"), overall_rate)
    return counts.filter(F.col("n_pairs") >= min_pairs).withColumn("lift", lift)
