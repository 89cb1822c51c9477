"""Test feature selection, Naive Bayes and logistic regression against manual and NumPy results."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F
from moodmill.jobs.archive import score_archive
from moodmill.models.bernoulli import fit_bernoulli_nb
from moodmill.models.stages import DocumentTokenizer, FeatureWordSelector
from moodmill.models.word_model import WordModel
from moodmill.operators import word_counts
from moodmill.operators.corpus import held_out, training
from moodmill.operators.vocabulary import english_stop_words
from moodmill.operators.word_counts import ClassSizes, SelectionRule
from moodmill.plans import classifiers, evaluation, unlabeled
from moodmill.sources.tables import read_table
from tests import plain
from tests.handmade import (
    SAMPLE_REVIEWS,
    at,
    read_english_statuses,
    make_df,
    read_rows,
    collect_sorted_rows,
)

DENSE_SCHEMA = "label string, embedding array<float>"


def make_reviews_df(spark, docs):
    return make_df(
        spark, "reviews", [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    )


def p_pos(predictions_df):
    return plain.sigmoid(np.array([row.log_odds for row in predictions_df.collect()]))


@pytest.fixture
def films(spark):
    return make_reviews_df(spark, SAMPLE_REVIEWS)


@pytest.fixture
def stop_words(spark):
    return english_stop_words(spark)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_min_support_rounds_down_without_float_error():
    rule = SelectionRule()
    assert [rule.min_documents(ClassSizes(n, n)).pos for n in (99, 199, 200)] == [
        1,
        1,
        2,
    ]
    assert SelectionRule(support=0.29).min_documents(ClassSizes(100, 200)) == (29, 58)


def test_vocabulary_selects_frequent_discriminative_words(
    films, stop_words, any_table_size
):
    train_df = training(films)
    class_freq_df = word_counts.class_document_frequency(train_df, stop_words)
    frequent_df = word_counts.filter_min_support(class_freq_df)
    shared_df = word_counts.shared_words(word_counts.word_frequencies(train_df))
    discriminative_df = word_counts.filter_discriminative(shared_df).join(
        frequent_df, "word", "left_semi"
    )
    vocabulary_df = fit_bernoulli_nb(train_df, stop_words).vocabulary.table
    assert collect_sorted_rows(
        vocabulary_df.select("idx", "word", "pos_df", "neg_df")
    ) == [
        (0, "dull", 1, 3),
        (1, "film", 2, 1),
        (2, "great", 3, 1),
    ]
    assert collect_sorted_rows(discriminative_df.select("word")) == collect_sorted_rows(
        vocabulary_df.select("word")
    )


def test_reloaded_naive_bayes_matches_hand_computed_values(
    spark, films, stop_words, any_table_size, tmp_path
):
    fit_bernoulli_nb(training(films), stop_words).save(f"{tmp_path}/model")
    predictions_df = WordModel.load(spark, f"{tmp_path}/model").predict(held_out(films))
    expected = [0.902527, 0.672948, 0.204583, 0.204583, 0.860585]
    assert p_pos(predictions_df.orderBy("doc_id")) == pytest.approx(expected, abs=1e-6)


def test_naive_bayes_predicts_negative_on_exact_tie(spark, stop_words):
    texts = {
        "pos": ["aaa ccc", "aaa ccc", "aaa bbb ddd"],
        "neg": ["bbb ddd", "bbb ddd", "ddd ccc aaa"],
    }
    train_df = make_reviews_df(
        spark, [("train", label, text) for label in texts for text in texts[label]]
    )
    tied_df = make_df(
        spark, "text string", [(None,), ("aaa ddd",), ("ddd ccc bbb aaa",)]
    )
    predictions_df = fit_bernoulli_nb(train_df, stop_words).predict(tied_df)
    assert (
        collect_sorted_rows(predictions_df.select("log_odds", "predicted"))
        == [(0.0, "neg")] * 3
    )


def test_selector_fits_vocabulary_too_large_to_inline(films, oversized):
    numeric_label_df = training(films).withColumn(
        "label", (F.col("label") == "pos").cast("double")
    )
    tokens_df = DocumentTokenizer(inputCol="text", outputCol="tokens").transform(
        numeric_label_df
    )
    model = FeatureWordSelector(inputCol="tokens", outputCol="features").fit(tokens_df)
    assert model.vocabulary == ["dull", "film", "great"]


def test_dense_weights_with_penalized_intercept(spark, sample_dir):
    vectors = {
        row["doc_id"]: row["embedding"]
        for row in read_rows(sample_dir, "review_vectors")
    }
    docs = plain.filter_by_split(read_rows(sample_dir, "reviews"), "train")
    rows = [np.array(vectors.get(doc["doc_id"]) or [], float) for doc in docs]
    valid_indices = [
        i for i, row in enumerate(rows) if len(row) == 32 and np.isfinite(row).all()
    ]
    x = np.array([rows[i] for i in valid_indices])
    is_pos = plain.get_binary_labels(docs)[valid_indices]
    weights, bias = plain.fit_logistic_regression(x, is_pos, penalize_intercept=True)
    assert collect_sorted_rows(
        classifiers.logistic_dense_weights(spark, sample_dir)
    ) == [
        (dim, pytest.approx(np.exp(weight), rel=1e-4), len(valid_indices))
        for dim, weight in enumerate([bias, *weights], -1)
    ]


def test_custom_stages_in_saved_mllib_pipeline(films, tmp_path):
    stages = [
        DocumentTokenizer(inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="content", caseSensitive=True),
        FeatureWordSelector(inputCol="content", outputCol="features", ratio=3),
        NaiveBayes(modelType="bernoulli"),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/recipe")
    numeric_label_df = films.withColumn(
        "label", (F.col("label") == "pos").cast("double")
    )
    model = Pipeline.load(f"{tmp_path}/recipe").fit(training(numeric_label_df))
    assert model.stages[2].vocabulary == ["dull", "great"]
    predictions = (
        model.transform(held_out(numeric_label_df)).orderBy("doc_id").collect()
    )
    assert [row.prediction for row in predictions] == [1, 1, 0, 0, 1]


def test_rescoring_archive_overwrites_only_affected_partitions(
    spark, films, stop_words, tmp_path
):
    fit_bernoulli_nb(training(films), stop_words).save(f"{tmp_path}/model")

    def score_posts(*posts):
        rows = [(i, at(second), 1, text, "en", None, None) for i, second, text in posts]
        statuses_df = make_df(spark, "statuses", rows)
        scored_df = score_archive(statuses_df, f"{tmp_path}/model", f"{tmp_path}/out")
        return collect_sorted_rows(scored_df.select("status_id", "predicted", "day"))

    score_posts((1, -1, "great"), (2, 0, "great"), (3, 0, "great"))
    assert score_posts((2, 0, "dull"), (2, 0, "dull")) == [
        (1, "pos", date(1969, 12, 31)),
        (2, "neg", date(1970, 1, 1)),
    ]


@pytest.mark.parametrize(
    "report, penalize_intercept",
    [
        (classifiers.logistic_word_weights, False),
        (classifiers.logistic_weights_penalized_bias, True),
    ],
)
def test_word_weights_match_reference_optimum(
    spark, data_dir, report, penalize_intercept
):
    corpus = plain.VectorizedCorpus(data_dir, "reviews")
    weights, bias = plain.fit_logistic_regression(
        corpus.train, corpus.train_pos, 1, penalize_intercept
    )
    expected = dict(zip([*corpus.words, ""], np.exp([*weights, bias])))
    assert dict(collect_sorted_rows(report(spark, data_dir))) == pytest.approx(
        expected, rel=1e-4
    )


def test_dense_predictions_match_reference_optimum(spark, data_dir):
    vectors = {
        row["doc_id"]: row["embedding"] for row in read_rows(data_dir, "review_vectors")
    }
    docs = [
        {**doc, "x": np.array(vectors.get(doc["doc_id"]) or [], float)}
        for doc in read_rows(data_dir, "reviews")
    ]
    valid_docs = [
        doc for doc in docs if len(doc["x"]) == 32 and np.isfinite(doc["x"]).all()
    ]
    train = plain.filter_by_split(valid_docs, "train")
    weights, bias = plain.fit_logistic_regression(
        np.array([d["x"] for d in train]), plain.get_binary_labels(train)
    )
    expected = [
        (
            doc["doc_id"],
            doc["label"],
            pytest.approx(p, abs=1e-5),
            "pos" if p > 0.5 else "neg",
        )
        for doc in plain.filter_by_split(valid_docs, "test")
        for p in [plain.sigmoid(doc["x"] @ weights + bias)]
    ]
    assert collect_sorted_rows(
        classifiers.logistic_dense_predictions(spark, data_dir)
    ) == sorted(expected)


def test_penalty_sweep(spark, data_dir):
    corpus = plain.VectorizedCorpus(data_dir, "labeled_posts")
    expected = []
    for penalty in evaluation.PENALTY_GRID:
        weights, bias = plain.fit_logistic_regression(
            corpus.train, corpus.train_pos, penalty
        )
        splits = [(corpus.train, corpus.train_pos), (corpus.test, corpus.test_pos)]
        losses = [
            np.logaddexp(0, (1 - 2 * y) * (x @ weights + bias)).mean()
            for x, y in splits
        ]
        expected.append(pytest.approx((penalty, *losses), abs=1e-6))
    assert (
        collect_sorted_rows(evaluation.logistic_penalty_sweep(spark, data_dir))
        == expected
    )


def check_self_training(spark, data_dir):
    corpus = plain.VectorizedCorpus(data_dir, "labeled_posts")
    unlabeled_x = plain.build_presence_matrix(
        read_english_statuses(data_dir), corpus.words
    )
    pseudo_x = unlabeled_x[:0]
    pseudo_labels = np.zeros(0, bool)
    expected = []
    for iteration in range(4):
        train = np.vstack([corpus.train, pseudo_x]), np.concatenate(
            [corpus.train_pos, pseudo_labels]
        )
        is_correct = (
            plain.bernoulli_log_odds(*train, corpus.test) > 0
        ) == corpus.test_pos
        expected.append(
            (iteration, sum(pseudo_labels), sum(~pseudo_labels), is_correct.mean())
        )
        p = plain.sigmoid(plain.bernoulli_log_odds(*train, unlabeled_x))
        is_confident = np.maximum(p, 1 - p) >= 0.9
        pseudo_x = unlabeled_x[is_confident]
        pseudo_labels = p[is_confident] > 0.5
    assert (
        collect_sorted_rows(unlabeled.self_train_naive_bayes(spark, data_dir))
        == expected
    )


def test_self_training(spark, data_dir):
    check_self_training(spark, data_dir)


def test_self_training_with_oversized_vocabulary(spark, awkward_dir, oversized):
    check_self_training(spark, awkward_dir)
