"""Tests for classifier releases, using a synthetic corpus where one word determines the label."""

from functools import partial

import pytest

from moodmill.errors import MissingClassError
from moodmill.jobs.release import ModelRegistry
from moodmill.models.bernoulli import fit_bernoulli_nb
from moodmill.models.word_model import WordModel
from moodmill.plans.classifiers import train_and_promote_classifier
from tests.handmade import make_df, collect_sorted_rows, write_tables

# Four corrected predictions and no regressions just pass the promotion threshold: 4 > 1.96 * 2.
TEST_DOCS = [("test", "pos", "fab")] * 4 + [("test", "neg", "meh")] * 2
UNINFORMATIVE_TRAIN_DOCS = [("train", "pos", ""), ("train", "neg", "")]
INFORMATIVE_TRAIN_DOCS = (
    [("train", "pos", "fab")] * 6
    + [("train", "neg", "fab")]
    + [("train", "neg", "")] * 5
)


def with_doc_ids(docs):
    return [(doc_id, *doc) for doc_id, doc in enumerate(docs)]


def test_promotion_requires_significant_improvement_and_is_idempotent(spark, tmp_path):
    tables = {
        "reviews": with_doc_ids(UNINFORMATIVE_TRAIN_DOCS),
        "labeled_posts": with_doc_ids(INFORMATIVE_TRAIN_DOCS + TEST_DOCS),
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    for _ in range(2):
        assert collect_sorted_rows(
            train_and_promote_classifier(spark, data_dir, f"{tmp_path}/registry")
        ) == [
            (1, 2, None, None, True, False),
            (2, 6, 4, 0, True, True),
            (3, 6, 0, 0, False, False),
        ]
    serving_model = WordModel.load(
        spark, ModelRegistry(spark, f"{tmp_path}/registry").serving_path()
    )
    assert (serving_model.sizes, serving_model.vocabulary.inline_words) == (
        (6, 6),
        ["fab"],
    )
    assert WordModel.load(spark, f"{tmp_path}/registry/versions/3/model").sizes == (
        7,
        7,
    )


def test_failed_or_marginally_better_release_keeps_serving_version(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))

    def release(name, train_docs):
        train_df = make_df(spark, "reviews", with_doc_ids(train_docs))
        stop_words = make_df(spark, "stop_words", [])
        test_df = make_df(spark, "reviews", with_doc_ids(TEST_DOCS[1:]))
        return registry.release(
            name, partial(fit_bernoulli_nb, train_df, stop_words), test_df
        )

    assert registry.serving_path() is None
    release("first", UNINFORMATIVE_TRAIN_DOCS)
    with pytest.raises(MissingClassError):
        release("broken", UNINFORMATIVE_TRAIN_DOCS[:1])
    assert release("second", INFORMATIVE_TRAIN_DOCS) == (2, "second", 5, 3, 0, False)
    assert registry.serving_version() == 1
