"""Reports that extract model features from the labelled corpora."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.text import tokenize_document
from moodmill.functions.vectors import euclidean_norm
from moodmill.operators import corpus, vocabulary, word_counts
from moodmill.operators.corpus import training
from moodmill.operators.sketches import vocabulary_sizes
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import CORPORA, REVIEW_VECTOR_WIDTH, read_corpora
from moodmill.session import concurrently
from moodmill.sources.tables import read_table, read_texts
from moodmill.workspace import new_scratch_path, store


def corpus_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document and token counts per class, to check class balance before training."""
    return corpus.class_profile(read_corpora(spark, data_dir))


CLASS_PROFILE_SQL = f"""
SELECT dataset, split, label, count(*) AS n_docs, count(*) FILTER (n = 0) AS n_empty,
    sum(n)::BIGINT AS n_tokens, max(n) AS max_tokens,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset, split) AS class_share
FROM (SELECT *, len({sql.DOCUMENT_TOKENS}) AS n FROM {sql.BOTH_CORPORA})
GROUP BY dataset, split, label"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count of each corpus, to size an embedding before training."""
    return vocabulary_sizes(read_corpora(spark, data_dir), CORPORA, "both")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the labelled posts, with stop words for embeddings and without for bag-of-words."""
    posts = read_texts(spark, data_dir, "labeled_posts")
    tokenized = posts.select("doc_id", tokenize_document(F.col("text")).alias("tokens"))
    return corpus.remove_stopwords(
        tokenized, read_table(spark, data_dir, "stop_words")
    ).select(
        "doc_id",
        F.array_join("tokens", " ").alias("tokens"),
        F.array_join("content_tokens", " ").alias("content_tokens"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.size("content_tokens").cast("long").alias("n_content"),
    )


DOCUMENT_TOKENS_SQL = f"""
WITH cut AS (
    SELECT doc_id, {sql.DOCUMENT_TOKENS} AS every,
        (SELECT coalesce(list(word), []) FROM stop_words) AS stopped
    FROM labeled_posts),
kept AS (SELECT *, list_filter(every, lambda w: NOT list_contains(stopped, w)) AS content FROM cut)
SELECT doc_id, coalesce(array_to_string(every, ' '), '') AS tokens,
    coalesce(array_to_string(content, ' '), '') AS content_tokens,
    len(every) AS n_tokens, len(content) AS n_content
FROM kept"""


def class_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class document frequencies in the training reviews, flagged at 1% support."""
    train = training(read_texts(spark, data_dir, "reviews"))
    return word_counts.class_document_frequency(
        train, read_table(spark, data_dir, "stop_words")
    )


CLASS_FREQUENCIES_SQL = f"""
WITH {sql.counted(sql.REVIEWS)}
SELECT *, df >= class_size // 100 AS frequent
FROM (
    SELECT 'pos' AS label, word, pos_df AS df, n_pos AS class_size FROM counts
    UNION ALL SELECT 'neg', word, neg_df, n_neg FROM counts)
WHERE df > 0"""


def discriminative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words in both classes of the training posts, flagging class ratios of 2:1 or more."""
    counts = word_counts.word_frequencies(
        training(read_texts(spark, data_dir, "labeled_posts"))
    )
    stop_words = read_table(spark, data_dir, "stop_words")
    return word_counts.shared_words(word_counts.content_words(counts, stop_words))


SHARED_WORDS_SQL = f"""
WITH {sql.counted(sql.POSTS)}
SELECT word, pos_df, neg_df,
    CASE WHEN pos_df >= 2 * neg_df THEN 'pos' WHEN neg_df >= 2 * pos_df THEN 'neg' ELSE 'none' END
        AS leans
FROM counts WHERE pos_df > 0 AND neg_df > 0"""


def _feature_words(
    spark: SparkSession, data_dir: str, name: str, rule=word_counts.DEFAULT_RULE
) -> vocabulary.Vocabulary:
    train = training(read_texts(spark, data_dir, name))
    vocab, _ = vocabulary.select_vocabulary(
        train, read_table(spark, data_dir, "stop_words"), rule
    )
    return vocab


def select_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select, index and save the vocabulary of each corpus."""
    output = output or new_scratch_path(spark, "vocabularies")
    vocabs = concurrently(
        spark, *(partial(_feature_words, spark, data_dir, c) for c in CORPORA)
    )
    words = corpus.union_with_source(
        "dataset", {c: vocab.table for c, vocab in zip(CORPORA, vocabs)}
    )
    words = words.select("dataset", "word", "idx", "pos_df", "neg_df").hint(
        "rebalance", "dataset"
    )
    return store(words, output, ["dataset"])


VOCABULARIES_SQL = f"""
WITH {sql.naive_bayes(sql.EACH_CORPUS)}
SELECT variant AS dataset, word, idx, pos_df, neg_df FROM vocabulary"""


def select_vocabulary_with_exclusive_words(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Select the review vocabulary, allowing words that occur in only one class."""
    rule = word_counts.SelectionRule(require_both_classes=False)
    is_exclusive = (F.least("pos_df", "neg_df") == 0).alias("exclusive")
    vocab = _feature_words(spark, data_dir, "reviews", rule)
    return vocab.table.select("word", "idx", "pos_df", "neg_df", is_exclusive)


WIDER_VOCABULARY_SQL = f"""
WITH {sql.counted(sql.REVIEWS)}
SELECT word, (row_number() OVER (ORDER BY word) - 1)::INT AS idx, pos_df, neg_df,
    pos_df = 0 OR neg_df = 0 AS exclusive
FROM counts
WHERE greatest(pos_df, neg_df) >= 2 * least(pos_df, neg_df)
    AND (pos_df >= greatest(1, n_pos // 100) OR neg_df >= greatest(1, n_neg // 100))"""


def binary_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each review's binary feature vector, along with the vocabulary used to encode it."""
    output = output or new_scratch_path(spark, "features")
    vocab = _feature_words(spark, data_dir, "reviews")
    vocab.write(f"{output}/vocabulary")
    features = vocabulary.vectorize_binary(
        read_texts(spark, data_dir, "reviews"), vocab
    )
    return store(features, f"{output}/vectors").select(
        "doc_id",
        "split",
        "label",
        F.lit(vocab.size).alias("width"),
        F.array_join(F.col("present").cast("array<string>"), ",").alias("present"),
        F.size("present").alias("n_present"),
    )


FEATURE_VECTORS_SQL = f"""
WITH {sql.naive_bayes(sql.REVIEWS)}
SELECT doc_id, split, label, (SELECT count(*) FROM vocabulary)::INT AS width,
    coalesce(array_to_string(evidence.present, ','), '') AS present,
    coalesce(len(evidence.present), 0)::INT AS n_present
FROM docs LEFT JOIN evidence USING (doc_no)"""


def lookup_document_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the reviews to their embeddings and write them partitioned by validation ``state``."""
    output = output or new_scratch_path(spark, "vectors")
    reviews, vectors = (
        read_table(spark, data_dir, name) for name in ("reviews", "review_vectors")
    )
    joined = corpus.lookup_document_vectors(reviews, vectors, REVIEW_VECTOR_WIDTH)
    norm = F.when(F.col("state") == "ok", euclidean_norm(F.col("embedding"))).alias(
        "norm"
    )
    stored = store(joined, output, ["state"])
    return stored.select("doc_id", "split", "label", "state", norm)


VECTOR_STATES_SQL = """
SELECT doc_id, split, label,
    CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) <> 32 THEN 'wrong_width'
        WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 32 THEN 'not_finite'
        ELSE 'ok' END AS state,
    CASE WHEN state = 'ok'
        THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END AS norm
FROM reviews LEFT JOIN review_vectors USING (doc_id)"""
