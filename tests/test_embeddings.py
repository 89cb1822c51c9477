"""Tests for paragraph vectors: training order, embedding quality and word similarity search."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from moodmill.functions.matrices import pack_exactly, unpack_exactly
from moodmill.models.suggestions import SUGGESTIONS_PER_WORD
from moodmill.operators import neighbours
from moodmill.operators.corpus import shuffle_documents, training_order
from moodmill.plans import embeddings
from moodmill.sources.tables import read_table
from tests import plain
from tests.handmade import at, make_df, read_rows, collect_sorted_rows, write_tables


def make_class_text(rng, label):
    """Generate synthetic text in which about half the words are class-specific, the rest shared."""
    return " ".join(
        f"{rng.choice([label, 'any'])}{rng.randrange(300)}" for _ in range(60)
    )


@pytest.fixture(scope="module")
def topical_docs():
    rng = random.Random(6)
    labels = rng.choices(["pos", "neg"], k=600)
    texts = [
        "",
        "a b",
        "echo " * 3_000,
        *(make_class_text(rng, label) for label in labels[3:]),
    ]
    return list(zip(range(-300, 300), ["train"] * 450 + ["test"] * 150, labels, texts))


def collect_embedding_matrix(vectors_df):
    return np.array(
        [
            row[1]
            for row in collect_sorted_rows(vectors_df.select("doc_id", "embedding"))
        ]
    )


def test_epoch_shuffles_are_independent_and_deterministic(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "reviews"), key=lambda doc: doc["doc_id"])
    order = collect_sorted_rows(embeddings.shuffle_training_order(spark, sample_dir))
    positions = np.array([position for *_, position in order]).reshape(5, len(docs))
    assert (np.sort(positions) == np.arange(len(docs))).all()
    covariates = [
        range(len(docs)),
        plain.get_binary_labels(docs),
        [doc["split"] == "test" for doc in docs],
    ]
    correlations = np.corrcoef([*positions, *covariates])[:5] - np.eye(5, 8)
    assert np.abs(correlations).max() <= 5 / np.sqrt(len(docs))
    repartitioned_df = read_table(spark, sample_dir, "reviews").repartition(3)
    assert collect_sorted_rows(training_order(repartitioned_df, 5)) == order


def test_shards_follow_training_order(spark, topical_docs):
    docs_df = make_df(spark, "reviews", topical_docs)
    second_epoch_df = training_order(docs_df, epochs=2).filter("epoch = 1")
    sharded_df = shuffle_documents(docs_df, epoch=1, n_shards=4).join(
        second_epoch_df, "doc_id"
    )
    assert [
        row[1] for row in collect_sorted_rows(sharded_df.select("sort_key", "position"))
    ] == list(range(600))


def compute_holdout_accuracy(x, docs):
    """Fit logistic regression on the training vectors and return its accuracy on the test split."""
    is_test = np.array([doc["split"] == "test" for doc in docs])
    is_pos = plain.get_binary_labels(docs)
    weights, bias = plain.fit_logistic_regression(x[~is_test], is_pos[~is_test])
    return np.mean((x[is_test] @ weights + bias > 0) == is_pos[is_test])


def test_unseen_statuses_are_classified_by_inferred_vectors(
    spark, topical_docs, tmp_path
):
    rng = random.Random(7)
    labels = rng.choices(["pos", "neg"], k=200)
    texts = [*(make_class_text(rng, label) for label in labels), None, "unheard of"]
    statuses = [(i, at(0), 1, text, "en", None, None) for i, text in enumerate(texts)]
    excluded_statuses = [statuses[0], (-1, at(0), 1, "pos1", "fr", None, None)]
    data_dir = write_tables(
        tmp_path, labeled_posts=topical_docs, statuses=statuses + excluded_statuses
    )
    inferred = collect_sorted_rows(embeddings.infer_status_vectors(spark, data_dir))
    ids, n_known, vectors, _, predicted = zip(*inferred)
    assert ids == tuple(range(202)) and n_known == (60,) * 200 + (0, 0)
    assert np.isfinite(vectors).sum() == 202 * 100
    assert np.mean(np.array(predicted[:200]) == labels) > 0.9


def test_suggestions_match_lexicon_word_polarity(spark, topical_docs, tmp_path):
    lexicon = [
        (f"{p[:3]}{n}", p)
        for p in ("positive", "negative")
        for n in [*range(20), 0, 999]
    ]
    data_dir = write_tables(tmp_path, reviews=topical_docs, lexicon=lexicon)
    rows = embeddings.similar_lexicon_words(spark, data_dir).collect()
    assert sorted(row.word for row in rows if not row.place) == ["neg999", "pos999"]
    suggestions = [row for row in rows if row.place]
    assert len(suggestions) == 40 * SUGGESTIONS_PER_WORD
    assert not {row.similar_word for row in suggestions} & {word for word, _ in lexicon}
    polar_suggestions = [
        row for row in suggestions if not row.similar_word.startswith("any")
    ]
    assert (
        np.mean([row.similar_word[:3] == row.polarity[:3] for row in polar_suggestions])
        > 0.9
    )


@pytest.mark.parametrize("n_candidates", [3, 90])
def test_nearest_words_match_brute_force_search(spark, monkeypatch, n_candidates):
    monkeypatch.setattr(neighbours, "PAGE_BYTES", 4 * 56)
    monkeypatch.setattr(neighbours, "QUERIES_PER_PRODUCT", 3)
    vectors = np.random.default_rng(8).standard_normal(
        (9 + n_candidates, 6), np.float32
    )
    queries, candidates = np.split(vectors.astype(float), [9])
    candidates[0] = 0

    def make_vectors_df(prefix, matrix):
        rows = [
            (f"{prefix}{idx:02d}", vector) for idx, vector in enumerate(matrix.tolist())
        ]
        return make_df(spark, "word string, embedding array<float>", rows).repartition(
            3
        )

    norm_products = np.outer(
        *(np.linalg.norm(matrix, axis=1) for matrix in (queries, candidates))
    )
    similarities = queries @ candidates.T / np.maximum(norm_products, 1e-30)
    assert collect_sorted_rows(
        neighbours.nearest_words(
            make_vectors_df("q", queries), make_vectors_df("c", candidates), 5
        )
    ) == [
        (f"q{q:02d}", rank, f"c{c:02d}", pytest.approx(row[c]))
        for q, row in enumerate(similarities)
        for rank, c in enumerate(np.argsort(-row)[:5], 1)
    ]


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_summed_deltas_are_packed_losslessly():
    bounds = 2 ** np.arange(31)[:, None]
    deltas = np.random.default_rng(12).integers(1 - bounds, bounds, (31, 13))
    packed = pa.concat_arrays(
        [pack_exactly(deltas.astype(np.int32)), pack_exactly(deltas << 9)]
    )
    assert (
        unpack_exactly(packed, 13) * 2**16 == np.vstack([deltas, deltas << 9])
    ).all()
