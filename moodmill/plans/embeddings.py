"""Reports that train and apply paragraph vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.polarity import probability
from moodmill.models.logistic import fit_dense_logistic
from moodmill.models.paragraph_vectors import DEFAULT_SETTINGS, fit_paragraph_vectors
from moodmill.models.suggestions import suggest_words
from moodmill.operators import corpus
from moodmill.operators.statuses import deduplicate_statuses
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import read_english_statuses
from moodmill.sources.tables import read_table, read_texts
from moodmill.workspace import new_scratch_path


def embedding_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word in the reviews with its count, indexed by descending frequency."""
    return corpus.embedding_vocabulary(read_texts(spark, data_dir, "reviews"))


WORD_OCCURRENCES_SQL = f"""
SELECT word, count(*) AS occurrences, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS idx
FROM (SELECT unnest({sql.DOCUMENT_TOKENS}) AS word FROM reviews) GROUP BY word"""


def shuffle_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded random order of the reviews for each training epoch."""
    reviews = read_table(spark, data_dir, "reviews")
    return corpus.training_order(
        reviews, DEFAULT_SETTINGS.epochs, DEFAULT_SETTINGS.seed
    )


def paragraph_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a 100-dimensional embedding for each review."""
    output = output or new_scratch_path(spark, "embedding")
    reviews = read_texts(spark, data_dir, "reviews")
    return fit_paragraph_vectors(reviews, output).document_vectors()


def infer_status_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Embed and classify each English status with models trained on the labelled posts.

    The classifier's training vectors are inferred the same way as the status vectors, to avoid
    training-serving skew.
    """
    output = output or new_scratch_path(spark, "embedding")
    posts = read_texts(spark, data_dir, "labeled_posts")
    embedding_model = fit_paragraph_vectors(posts, output)
    train = corpus.training(posts)
    classifier = fit_dense_logistic(embedding_model.infer(train).join(train, "doc_id"))
    statuses = deduplicate_statuses(read_english_statuses(spark, data_dir), "text")
    vectors = embedding_model.infer(statuses.withColumnRenamed("status_id", "doc_id"))
    return classifier.predict(vectors).select(
        F.col("doc_id").alias("status_id"),
        "n_known",
        "embedding",
        probability(F.col("log_odds")).alias("p_pos"),
        "predicted",
    )


def similar_lexicon_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_occurrences: int = 1,
) -> DataFrame:
    """Suggest each lexicon word's five nearest non-lexicon neighbours in the review embedding."""
    output = output or new_scratch_path(spark, "embedding")
    embedding_model = fit_paragraph_vectors(
        read_texts(spark, data_dir, "reviews"), output
    )
    lexicon_df, stop_words = (
        read_table(spark, data_dir, name) for name in ("lexicon", "stop_words")
    )
    return suggest_words(
        embedding_model, lexicon_df, stop_words, min_occurrences=min_occurrences
    )
