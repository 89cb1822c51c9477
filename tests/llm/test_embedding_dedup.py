"""Test near-duplicate embedding clustering against a brute-force reference."""

import math

import numpy as np
import pytest

from moodmill.llm.embedding_dedup import cluster_embeddings
from moodmill.llm.permutation_index import IndexSettings
from tests.handmade import collect_sorted_rows
from tests.llm.handmade import table
from tests.llm.plain import reference_connected_components


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * np.vecdot(orthogonal, vectors)[:, None]
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_groups_and_true_links(spark, vectors, labels, settings=IndexSettings()):
    vectors = vectors.astype(np.float32).astype(float)
    df = table(spark, "embeddings", zip(range(len(vectors)), vectors.tolist(), labels))
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    return collect_sorted_rows(cluster_embeddings(df, settings=settings)), adjacency


@pytest.mark.parametrize("width", [3, 64, 384])
def test_high_recall_and_no_false_positives_near_threshold(spark, width):
    rng = np.random.default_rng(width)
    base = normalize_vectors(rng.standard_normal((400, width)))
    vectors = np.vstack(
        [
            base,
            7 * make_vectors_at_cosine(rng, base, 0.9801),
            make_vectors_at_cosine(rng, base, 0.9799),
        ]
    )
    actual, adjacency = get_groups_and_true_links(
        spark, vectors, [i % 4 for i in range(1_200)]
    )
    n_links = np.array([row[1] for row in actual])
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.97 * adjacency.sum()


def test_large_duplicate_cluster_has_exact_link_counts_across_tiles(
    spark, any_table_size
):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((100, 64)))
    near_dups = make_vectors_at_cosine(rng, base[[0] * 150], 0.998)
    chain = [base[1:2]]
    while len(chain) < 3:
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.985))
    vectors = np.vstack(
        [near_dups, base, near_dups[[0] * 60], near_dups[:20], *chain[1:]]
    )
    labels = [0] * len(vectors)
    actual, adjacency = get_groups_and_true_links(
        spark, vectors, labels, IndexSettings(block_rows=32)
    )
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert actual == [
        (i, row.sum(), groups[i], groups[i] == i) for i, row in enumerate(adjacency)
    ]


def test_invalid_and_incompatible_vectors_remain_singletons(spark):
    valid = [1.0, 2.0, 3.0]
    subnormal = [1e-40, 2e-40, 3e-40]
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        *((vector, 1) for vector in 2 * invalid),
        (valid, None),
        (valid, None),
        (valid, 2),
    ]
    singleton_rows = [
        (10 + i, *row) for i, row in enumerate([*singletons, ([*valid, 0.0], 1)])
    ]
    similar_rows = [(None, valid, 1), (-5, subnormal, 1), (2, valid, 1), (2, valid, 1)]
    assert collect_sorted_rows(
        cluster_embeddings(table(spark, "embeddings", similar_rows + singleton_rows))
    ) == [
        (None, 0, None, True),
        (-5, 2, -5, True),
        *[(2, 2, -5, False)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows),
    ]
