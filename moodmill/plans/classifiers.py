"""Reports that fit a classifier and publish its parameters or its predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.literals import double_array
from moodmill.functions.polarity import probability
from moodmill.jobs.release import ModelRegistry
from moodmill.models.bernoulli import fit_bernoulli_nb, parameter_table
from moodmill.models.gaussian import fit_gaussian_nb
from moodmill.models.logistic import (
    LogisticModel,
    fit_dense_logistic,
    fit_word_logistic,
)
from moodmill.models.word_model import WordModel
from moodmill.operators.corpus import held_out, training, usable_vectors
from moodmill.operators.evaluation import confusion_counts, confusion_matrix
from moodmill.operators.vocabulary import select_vocabulary, build_examples
from moodmill.plans import sql_parts as sql
from moodmill.plans.inputs import CORPORA, REVIEW_VECTOR_WIDTH, naive_bayes
from moodmill.session import keys_frame
from moodmill.sources.tables import read_table, read_texts
from moodmill.workspace import new_scratch_path, store


def bernoulli_nb_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save Bernoulli Naive Bayes on review word features, and return its parameters."""
    output = output or new_scratch_path(spark, "model")
    model = naive_bayes(spark, data_dir, "reviews")
    model.vocabulary.require_words()
    model.save(output)
    return parameter_table(model)


BERNOULLI_PARAMETERS_SQL = f"""
WITH {sql.naive_bayes(sql.REVIEWS)}
SELECT 'pos' AS label, word, pos_df AS df, p AS probability, n_pos / (n_pos + n_neg) AS prior
FROM vocabulary
UNION ALL SELECT 'neg', word, neg_df, q, n_neg / (n_pos + n_neg) FROM vocabulary"""


def bernoulli_nb_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the test reviews with a saved Naive Bayes model and write the predictions."""
    output = output or new_scratch_path(spark, "predictions")
    naive_bayes(spark, data_dir, "reviews").save(f"{output}/model")
    model = WordModel.load(spark, f"{output}/model")
    predictions = model.predict(held_out(read_texts(spark, data_dir, "reviews")))
    labels = predictions.select("doc_id", "label", "predicted", "log_odds")
    return store(labels, f"{output}/predictions")


BERNOULLI_PREDICTIONS_SQL = f"""
WITH {sql.naive_bayes(sql.REVIEWS)}
SELECT doc_id, label, predicted, log_odds FROM predictions WHERE split = 'test'"""


def _word_odds_ratios(
    spark: SparkSession, data_dir: str, output: str | None, penalize_intercept: bool
) -> DataFrame:
    train = training(read_texts(spark, data_dir, "reviews"))
    vocabulary, sizes = select_vocabulary(
        train, read_table(spark, data_dir, "stop_words")
    )
    sizes.require_both()
    examples = build_examples(train, vocabulary.require_words(), sizes)
    (model,) = fit_word_logistic(
        examples, vocabulary, sizes, penalize_intercept=penalize_intercept
    )
    model.save(output or new_scratch_path(spark, "model"))
    intercept = keys_frame(spark, "word", [""]).withColumn("weight", F.lit(model.bias))
    weights = model.vocabulary.table.select("word", "weight").union(intercept)
    return weights.select("word", F.exp("weight").alias("odds_ratio"))


def logistic_word_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each word's odds ratio for a ``pos`` review. The empty string is the intercept."""
    return _word_odds_ratios(spark, data_dir, output, penalize_intercept=False)


def logistic_weights_penalized_bias(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the word odds ratios with the intercept also regularized, as in LIBLINEAR."""
    return _word_odds_ratios(spark, data_dir, output, penalize_intercept=True)


def _dense_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, vectors = (
        read_table(spark, data_dir, name) for name in ("reviews", "review_vectors")
    )
    return usable_vectors(reviews, vectors, REVIEW_VECTOR_WIDTH)


def gaussian_nb_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save Gaussian Naive Bayes on review embeddings, and return its parameters."""
    output = output or new_scratch_path(spark, "model")
    model = fit_gaussian_nb(training(_dense_reviews(spark, data_dir)))
    model.save(spark, output)
    return model.parameter_table(spark)


GAUSSIAN_FIT_SQL = """
coordinates AS (
    SELECT doc_id, split, label, unnest(range(32))::INT AS dim, unnest(embedding)::DOUBLE AS x
    FROM reviews JOIN review_vectors USING (doc_id)
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda v: isfinite(v))) = 32),
spreads AS (SELECT var_pop(x) AS spread FROM coordinates WHERE split = 'train' GROUP BY dim),
parameters AS (
    SELECT label, dim, count(*) AS n_docs,
        count(*) / sum(count(*)) OVER (PARTITION BY dim) AS prior, avg(x) AS mean,
        var_pop(x) + 1e-9 * (SELECT max(spread) FROM spreads) AS variance
    FROM coordinates WHERE split = 'train' GROUP BY label, dim)"""
GAUSSIAN_PARAMETERS_SQL = f"WITH {GAUSSIAN_FIT_SQL} SELECT * FROM parameters"


def gaussian_nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix and accuracy of Gaussian Naive Bayes on the test reviews."""
    reviews = _dense_reviews(spark, data_dir)
    predictions = fit_gaussian_nb(training(reviews)).predict(held_out(reviews))
    return confusion_matrix(confusion_counts(predictions))


GAUSSIAN_CONFUSION_SQL = f"""
WITH {GAUSSIAN_FIT_SQL},
likelihoods AS (
    SELECT doc_id, coordinates.label, parameters.label AS predicted,
        ln(max(prior)) - fsum(ln(variance) + (x - mean) ** 2 / variance) / 2 AS joint
    FROM coordinates JOIN parameters USING (dim) WHERE split = 'test' GROUP BY ALL),
predictions AS (
    SELECT * FROM likelihoods
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY joint DESC, predicted) = 1)
SELECT actual, count(*) FILTER (predicted = 'pos') AS predicted_pos,
    count(*) FILTER (predicted = 'neg') AS predicted_neg,
    (SELECT {sql.ACCURACY} FROM predictions) AS accuracy
FROM (SELECT unnest(['pos', 'neg']) AS actual) LEFT JOIN predictions ON actual = label
GROUP BY actual"""


def logistic_dense_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict ``pos`` probabilities from test review embeddings with a saved logistic model."""
    output = output or new_scratch_path(spark, "model")
    reviews = _dense_reviews(spark, data_dir)
    fit_dense_logistic(training(reviews)).save(spark, output)
    predictions = LogisticModel.load(spark, output).predict(held_out(reviews))
    p_pos = probability(F.col("log_odds")).alias("p_pos")
    return predictions.select("doc_id", "label", p_pos, "predicted")


def logistic_dense_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each embedding dimension's odds ratio for a ``pos`` review, per unit increase.

    Dimension -1 is the intercept, which is regularized like the other weights.
    """
    model = fit_dense_logistic(
        training(_dense_reviews(spark, data_dir)), penalize_intercept=True
    )
    model.save(spark, output or new_scratch_path(spark, "model"))
    weight = double_array([model.intercept, *model.weights])[F.col("dim") + 1]
    return keys_frame(spark, "dim", range(-1, len(model.weights))).withColumns(
        {"odds_ratio": F.exp(weight), "n_docs": F.lit(model.n_docs).cast("long")}
    )


def train_and_promote_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Release post classifiers fitted on the reviews, on the posts and on both, in that order."""
    registry = ModelRegistry(spark, output or new_scratch_path(spark, "registry"))
    reviews, posts = (read_texts(spark, data_dir, name) for name in CORPORA)
    stop_words = read_table(spark, data_dir, "stop_words")
    for name, docs in {
        "reviews": reviews,
        "posts": posts,
        "both": reviews.union(posts),
    }.items():
        fit = partial(fit_bernoulli_nb, training(docs), stop_words)
        registry.release(name, fit, held_out(posts))
    return registry.history().drop("name")
