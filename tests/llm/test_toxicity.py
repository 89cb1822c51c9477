"""Tests for the toxicity classifier chain: held-out accuracy and what each classifier learns."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.llm.queries import read_input
from moodmill.llm.sparse_logistic import Feature, fit_sparse_logistic, sigmoid
from moodmill.llm.toxicity import ChainSettings, ToxicityChain, fit_toxicity_chain
from tests.handmade import make_df, collect_sorted_rows
from tests.llm.handmade import EDGE_CASE_TEXTS, prose, table

LABELS_SCHEMA = "doc_id long, rude long, hostile long"


def make_synthetic_corpus(n_docs):
    """Generate a corpus in which every fifth document is rude, containing two invented insults."""
    rng = random.Random(1)
    insults = [
        " ".join(f"{rng.randrange(8)}Grümp!" for _ in range(2)) for _ in range(n_docs)
    ]
    return [
        (i, f"{prose(i, 60, 800)} {insults[i] * (i % 5 == 0)}") for i in range(n_docs)
    ]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 4 > 0
    chain = fit_toxicity_chain(docs_df, labels_df.filter(is_train), ["toxic"])
    predictions_df = chain.score(docs_df).join(labels_df.filter(~is_train), "doc_id")
    positive_rates = dict(
        collect_sorted_rows(
            predictions_df.groupBy("toxic").agg(F.avg(F.round("p_toxic")))
        )
    )
    # Some clean documents are mislabeled as toxic, so no model reaches perfect recall.
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_downstream_classifier_uses_upstream_predictions(spark, tmp_path):
    docs_df = table(spark, "documents", make_synthetic_corpus(700))
    # Four hostile examples are too few to learn the insults, but enough to correlate with "rude".
    labels = [
        (i, int(i % 5 == 0), int(i % 5 == 0) if i < 20 else None) for i in range(500)
    ]
    chain = fit_toxicity_chain(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), ["rude", "hostile"]
    )
    assert chain.chain_weights[1][1] > 2
    chain.save(spark, f"{tmp_path}/chain.json")
    scores_df = ToxicityChain.load(spark, f"{tmp_path}/chain.json").score(
        docs_df.filter("doc_id >= 500")
    )
    for doc_id, rude, hostile in collect_sorted_rows(scores_df):
        assert (doc_id % 5 == 0) == (rude > 0.5) == (hostile > 0.5)

    long_text = prose(0, 500_000, 800)
    edge_cases = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (None, "w1"), (0, None)]
    rude = [(20, "1GRÜMP,2grümp"), (None, f"{long_text} 3grümp 4grümp")]
    filtered_df = chain.drop(table(spark, "documents", edge_cases + rude), "rude")
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        table(spark, "documents", edge_cases)
    )


def test_overfit_classifier_gets_low_chain_weight(spark):
    rng = random.Random(2)
    docs_df = table(spark, "documents", [(i, prose(i, 60, 4_000)) for i in range(200)])
    random_labels = [rng.randrange(2) for _ in range(200)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(i, label, label) for i, label in enumerate(random_labels)],
    )
    chain = fit_toxicity_chain(
        docs_df, labels_df, ["rude", "hostile"], ChainSettings(penalty=0.5)
    )
    assert (
        np.mean(
            [
                round(rude) == random_labels[i]
                for i, rude, _ in collect_sorted_rows(chain.score(docs_df))
            ]
        )
        > 0.9
    )
    assert chain.chain_weights[1][1] < 1


@pytest.mark.parametrize("label, rejected", [(None, False), (0, False), (1, True)])
def test_handles_category_with_fewer_than_two_classes(spark, label, rejected):
    docs_df = table(spark, "documents", [(1, "some words"), (2, None), (2, None)])
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(1, label, None), (1, label, None), (None, 1, None)]
    )
    assert (
        fit_toxicity_chain(docs_df, labels_df, ["rude"]).drop(docs_df, "rude").isEmpty()
        == rejected
    )


@pytest.mark.parametrize("bound", [{"max_rows": 1}, {"max_bytes": 400}])
def test_training_sample_respects_size_limits(spark, bound):
    docs_df = table(spark, "documents", make_synthetic_corpus(100))
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, int(i % 5 == 0), None) for i in range(100)]
    )
    assert (
        fit_toxicity_chain(
            docs_df, labels_df, ["rude"], ChainSettings(**bound)
        ).vocabulary
        == []
    )


def test_solver_satisfies_optimality_conditions():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 12)) * (rng.random((400, 12)) < 0.3)
    labels = (rng.random(400) < sigmoid(3 * x[:, 0] - 2 * x[:, 1])).astype(float)
    features = [
        Feature(np.flatnonzero(column), column[column != 0], 6.0) for column in x.T
    ]
    weights = fit_sparse_logistic(features, labels)
    gradients = (labels - sigmoid(x @ weights)) @ x
    assert weights[0] > 1 and weights[1] < -0.5 and (weights == 0).sum() > 5
    assert np.allclose(
        gradients[weights != 0], 6 * np.sign(weights[weights != 0]), atol=0.2
    )
    assert (abs(gradients[weights == 0]) < 6.2).all()
