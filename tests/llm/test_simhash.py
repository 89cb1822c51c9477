"""Tests for SimHash fingerprints, similarity edges and connected components against brute force."""

import random
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from moodmill.llm import components, pivot_tables, queries
from moodmill.llm.components import connected_components
from moodmill.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.handmade import make_df, read_rows, collect_sorted_rows
from tests.llm.handmade import EDGE_CASE_TEXTS, prose, table
from tests.llm.plain import reference_connected_components


def reference_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_groups(fingerprints, max_distance=2):
    ids = np.array(list(fingerprints))
    all_fingerprints = np.array(list(fingerprints.values()), np.uint64)
    edges = [
        (doc_id, neighbor_id)
        for doc_id, bits in zip(fingerprints, all_fingerprints)
        for neighbor_id in ids[
            np.bitwise_count(all_fingerprints ^ bits) <= max_distance
        ].tolist()
    ]
    return reference_connected_components(fingerprints, edges)


def signed(bits):
    return bits - (bits >> 63 << 64)


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = read_rows(data_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    groups = reference_groups(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert collect_sorted_rows(queries.simhash_duplicates(spark, data_dir)) == sorted(
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_handles_edge_case_and_very_long_texts(spark, width):
    long_text = prose(1, 400_000)
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "four words tie votes", long_text, f"{long_text} more"],
            -3,
        )
    )
    fingerprints = {doc_id: reference_fingerprint(text, width) for doc_id, text in docs}
    groups = reference_groups(fingerprints)
    assert collect_sorted_rows(
        cluster_by_simhash(table(spark, "documents", docs), width)
    ) == [
        (doc_id, signed(bits), groups[doc_id]) for doc_id, bits in fingerprints.items()
    ]


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_splitting_oversized_cells_preserves_connectivity(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(pivot_tables, "MAX_CELL_ROWS", 16)
    rng = random.Random(2)
    center = rng.getrandbits(64)
    flips = [
        rng.sample(range(rng.choice([24, 64])), rng.randint(3, 6)) for _ in range(900)
    ]
    distinct = {center ^ sum(1 << bit for bit in bits) for bits in flips}
    fingerprints = dict(
        enumerate([*distinct, *(rng.getrandbits(64) for _ in range(100))])
    )
    rows = [(node, signed(bits)) for node, bits in fingerprints.items()]
    rows = make_df(spark, "node long, fingerprint long", rows)
    cell_sizes_df = (
        pivot_tables.partition_into_cells(rows, max_distance).groupBy("cell").count()
    )
    assert cell_sizes_df.groupBy().max("count").first()[0] <= 16
    roots = dict(
        collect_sorted_rows(
            connected_components(pivot_tables.link_fingerprints(rows, max_distance))
        )
    )
    expected = reference_groups(fingerprints, max_distance)
    assert {node: roots.get(node, node) for node in fingerprints} == expected


def test_pivot_table_prunes_distant_pairs_and_keeps_close_pairs():
    rng = np.random.default_rng(3)
    pivots = np.concatenate(pivot_tables.pivot_families(pivot_tables.ALL_BITS, 2))
    anchors, distant = np.frombuffer(rng.bytes(32_000), np.int64).reshape(2, -1, 1)
    close = anchors ^ np.bitwise_xor(*(1 << rng.integers(64, size=(2, *anchors.shape))))

    def compute_lower_bounds(left, right):
        return abs(
            pivot_tables.hamming_distance(left, pivots)
            - pivot_tables.hamming_distance(right, pivots)
        ).max(1)

    assert (
        compute_lower_bounds(anchors, close).max()
        == 2
        < compute_lower_bounds(anchors, distant).min()
    )


def test_connected_components_when_edges_exceed_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 250)
    rng = random.Random(4)
    edges = [
        *pairwise(range(-100, 100)),
        *((5_000, leaf) for leaf in range(1_000, 1_200)),
    ]
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    components_df = connected_components(
        make_df(spark, "node long, root long", edges + edges[:50])
    )
    assert dict(collect_sorted_rows(components_df)) == reference_connected_components(
        connected_nodes, edges
    )


def test_deduplication_keeps_one_document_per_group(spark, any_table_size):
    text, other_text = prose(5, 3_000), prose(6, 50)
    docs = [
        (7, text),
        (3, f"{text} end"),
        (9, text.upper()),
        (4, other_text),
        (4, other_text),
    ]
    docs = table(spark, "documents", [*docs, (None, text), (10, None), (11, " ")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (3,),
        (4,),
        (10,),
    ]
