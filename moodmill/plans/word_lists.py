"""Reports for maintaining the sentiment lexicon."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.corpus import held_out, training, union_with_source
from moodmill.operators.curation import (
    audit_lexicon_entries,
    find_candidate_words,
    coverage_by_language,
    lexicon_accuracy,
    count_missed_hits,
    find_polarity_shifters,
)
from moodmill.operators.evaluation import OUTCOMES
from moodmill.operators.propagation import propagate_polarity
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import (
    CORPORA,
    read_english_statuses,
    read_post_messages,
    word_lists,
)
from moodmill.sources.tables import read_table, read_texts


def lexicon_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexicon-only accuracy on each corpus as a baseline for trained models."""
    lexicon = word_lists(spark, data_dir)
    test_dfs = {name: held_out(read_texts(spark, data_dir, name)) for name in CORPORA}
    results = {
        name: lexicon_accuracy(test_df, lexicon) for name, test_df in test_dfs.items()
    }
    return union_with_source("dataset", results).select(
        "dataset", *OUTCOMES, "n_ties", "accuracy"
    )


LEXICON_ACCURACY_SQL = f"""
WITH {sql.scored(f"{sql.BOTH_CORPORA} WHERE split = 'test'")}
SELECT dataset, {sql.CONFUSION_COUNTS}, count(*) FILTER (mood = 'neutral') AS n_ties, {sql.ACCURACY}
FROM (SELECT unnest(['reviews', 'labeled_posts']) AS dataset)
LEFT JOIN (SELECT *, if(mood = 'positive', 'pos', 'neg') AS predicted FROM scored) USING (dataset)
GROUP BY ALL"""


def lexicon_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each lexicon entry's polarity against the labelled posts and flag unseen entries."""
    train_df = training(read_texts(spark, data_dir, "labeled_posts"))
    return audit_lexicon_entries(read_table(spark, data_dir, "lexicon"), train_df)


ENTRY_VERDICTS_SQL = f"""
WITH {sql.scored("labeled_posts WHERE split = 'train'")},
entries AS (
    SELECT word, polarity, count(*) FILTER (label = 'pos') AS pos_df,
        count(*) FILTER (label = 'neg') AS neg_df
    FROM (SELECT DISTINCT * FROM lexicon WHERE word <> '')
    LEFT JOIN hit USING (word, polarity) LEFT JOIN tokenized USING (row_id) GROUP BY ALL),
rated AS (
    SELECT *, pos_df / (SELECT greatest(count(*), 1) FROM tokenized WHERE label = 'pos')
        - neg_df / (SELECT greatest(count(*), 1) FROM tokenized WHERE label = 'neg') AS gap
    FROM entries)
SELECT word, polarity, pos_df, neg_df,
    CASE WHEN pos_df + neg_df = 0 THEN 'unseen' WHEN gap = 0 THEN 'even'
        WHEN (gap > 0) = (polarity = 'positive') THEN 'agrees' ELSE 'disagrees' END AS verdict
FROM rated"""


def missed_lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in which each lexicon word is missed because tokens split only on spaces."""
    return count_missed_hits(
        read_post_messages(spark, data_dir), word_lists(spark, data_dir)
    )


MISSED_HITS_SQL = rf"""
WITH {sql.SCORED_POSTS},
bare AS (
    SELECT row_id, word FROM hit
    UNION
    SELECT row_id, unnest(string_split_regex(lower({sql.VALUE_AS_ASCII}), '[\x09-\x0D .,;:!?"()]'))
    FROM tokenized)
SELECT word, count(counted) AS hits, count(*) - count(counted) AS missed
FROM bare LEFT JOIN (SELECT DISTINCT row_id, word, true AS counted FROM hit) USING (row_id, word)
WHERE word <> '' AND word IN (SELECT word FROM lexicon) GROUP BY ALL"""


def lexicon_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon hit rate per language tag, which can reveal mistagged English text."""
    statuses = read_texts(spark, data_dir, "statuses")
    return coverage_by_language(statuses, word_lists(spark, data_dir))


LANGUAGE_COVERAGE_SQL = f"""
WITH {sql.scored("(SELECT DISTINCT * FROM statuses)")}
SELECT lang, count(*) AS n_statuses, {sql.SUMMED_HITS},
    avg((positive + negative > 0)::INT) AS hit_share
FROM scored GROUP BY ALL"""


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words missing from the lexicon and score them by the sentiment of their statuses."""
    entries, stop_words = (
        read_table(spark, data_dir, name) for name in ("lexicon", "stop_words")
    )
    return find_candidate_words(
        read_english_statuses(spark, data_dir), entries, stop_words
    )


CANDIDATE_WORDS_SQL = f"""
WITH {sql.SCORED_STATUSES},
words AS (
    SELECT word, count(*) FILTER (mood = 'positive') AS n_positive,
        count(*) FILTER (mood = 'negative') AS n_negative
    FROM (SELECT mood, unnest(tokens) AS word FROM scored)
    WHERE word NOT IN (SELECT word FROM lexicon UNION SELECT word FROM stop_words) GROUP BY ALL)
SELECT *, ((n_positive + 1) / (SELECT count(*) + 2 FROM scored WHERE mood = 'positive'))
    / ((n_negative + 1) / (SELECT count(*) + 2 FROM scored WHERE mood = 'negative')) AS lean
FROM words WHERE n_positive + n_negative >= 5"""


def propagate_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words outside the lexicon by propagating its polarities through co-occurrence."""
    entries, stop_words = (
        read_table(spark, data_dir, name) for name in ("lexicon", "stop_words")
    )
    return propagate_polarity(
        read_english_statuses(spark, data_dir), entries, stop_words
    )


PROPAGATED_POLARITY_SQL = f"""
WITH RECURSIVE {sql.SCORED_STATUSES},
anchors AS (
    SELECT word, max((polarity = 'positive')::DOUBLE) AS anchor
    FROM lexicon GROUP BY word HAVING count(DISTINCT polarity) = 1),
links AS MATERIALIZED (
    SELECT * FROM (SELECT status_id, unnest(tokens) AS word FROM tokenized)
    LEFT JOIN anchors USING (word)
    WHERE word NOT IN (SELECT word FROM stop_words) QUALIFY count(*) OVER (PARTITION BY word) >= 5),
steps AS (
    SELECT 0 AS step, word, count(*) AS n_statuses, 0.5::DOUBLE AS score FROM links GROUP BY word
    UNION ALL
    SELECT step + 1, word, count(*), avg(status_score)
    FROM (
        SELECT step, word, avg(coalesce(anchor, score)) OVER (PARTITION BY status_id)
            AS status_score
        FROM links JOIN steps USING (word) WHERE step < 10)
    GROUP BY step, word)
SELECT word, n_statuses, score FROM steps ANTI JOIN anchors USING (word) WHERE step = 10"""


def polarity_shifter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words, such as negations, that tend to flip the polarity of the lexicon word after."""
    train_df = training(read_texts(spark, data_dir, "labeled_posts"))
    return find_polarity_shifters(train_df, read_table(spark, data_dir, "lexicon"))


SHIFTER_WORDS_SQL = f"""
WITH posts AS (
    SELECT label, {sql.message_tokens(sql.TEXT_AS_ASCII)} AS tokens
    FROM labeled_posts WHERE split = 'train'),
entries AS (
    SELECT word AS listed, min(polarity) AS polarity
    FROM lexicon GROUP BY word HAVING count(DISTINCT lexicon.polarity) = 1),
pairs AS (
    SELECT word, (polarity = 'positive') <> (label = 'pos') AS contrary
    FROM (SELECT label, unnest(tokens) AS word, unnest(tokens[2:]) AS listed FROM posts)
    JOIN entries USING (listed))
SELECT word, count(*) AS n_pairs, count(*) FILTER (contrary) AS n_contrary,
    avg(contrary::INT) / (SELECT nullif(avg(contrary::INT), 0) FROM pairs) AS lift
FROM pairs GROUP BY word HAVING n_pairs >= 5"""
