"""Shared report inputs loaded from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.models.bernoulli import fit_bernoulli_nb
from moodmill.models.word_model import WordModel
from moodmill.operators.corpus import training, union_with_source
from moodmill.operators.lexicon import Lexicon
from moodmill.operators.statuses import filter_language
from moodmill.sources.tables import read_table, read_texts
from moodmill.sources.topics import select_topic
from moodmill.workspace import new_scratch_path

CORPORA = ("reviews", "labeled_posts")
REVIEW_VECTOR_WIDTH = 32


def word_lists(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the ``lexicon`` table for scoring."""
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def read_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages in the ``posts`` topic."""
    return select_topic(read_texts(spark, data_dir, "messages"))


def read_english_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived statuses tagged ``en``, including redelivered duplicates."""
    return filter_language(read_texts(spark, data_dir, "statuses"))


def read_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both labelled corpora, adding the source table name as ``dataset``."""
    return union_with_source(
        "dataset", {name: read_texts(spark, data_dir, name) for name in CORPORA}
    )


def naive_bayes(spark: SparkSession, data_dir: str, corpus: str) -> WordModel:
    """Fit a Bernoulli Naive Bayes model on the training split of ``corpus``."""
    train = training(read_texts(spark, data_dir, corpus))
    return fit_bernoulli_nb(train, read_table(spark, data_dir, "stop_words"))


def save_model(model: WordModel) -> str:
    """Save ``model`` to a new scratch directory and return its path."""
    path = new_scratch_path(model.vocabulary.table.sparkSession, "model")
    model.save(path)
    return path
