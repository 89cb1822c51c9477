"""Tests for the pipeline on synthetic data and for every query on empty tables."""

import pytest

import corpus_pipeline
from moodmill.llm import queries
from moodmill.llm.chat import audit_formatting, format_conversations
from moodmill.llm.tokenizing import resolve_tokenizer_path
from moodmill.workspace import materialize
from tests.handmade import collect_sorted_rows
from tests.llm.handmade import prose, table, write_tables
from tests.test_scaling import simulate_executor_loss

CLEAN = range(100)
TOXIC = range(100, 130)
COPIES = range(130, 134)
LEAKED = range(134, 136)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus that uses invented insults as placeholders for toxic words."""
    benchmark_text = prose(-1_000, 30)
    texts = [prose(0, 5_000), None, *(prose(i, 80) for i in CLEAN[2:])]
    texts += [f"grump{i % 3} {prose(i, 80)} grump{i % 2}" for i in TOXIC]
    texts += [texts[0], f"{texts[0]} more", texts[5].upper(), ""]
    texts += [f"{prose(i, 80)} {benchmark_text}" for i in LEAKED]
    labels = [(i, 1, int(i in TOXIC)) for i in range(20, 120)]
    docs = list(enumerate(texts))
    data_dir = tmp_path_factory.mktemp("planted")
    return docs, write_tables(
        data_dir, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
    )


def test_each_stage_drops_expected_documents_and_survives_executor_loss(spark, planted):
    rows, data_dir = planted
    docs_df, expected_ids = table(spark, "documents", rows), {
        doc_id for doc_id, _ in rows
    }
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, COPIES, LEAKED, []]
    ):
        result_df = stage(spark, docs_df, data_dir)
        simulate_executor_loss(spark)
        assert name == "packing" or result_df.columns == docs_df.columns
        docs_df, expected_ids = materialize(result_df, name), expected_ids - set(
            dropped_ids
        )
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids


def test_end_to_end_run_packs_only_clean_documents(spark, planted):
    packed_df = corpus_pipeline.run(spark, planted[1])
    assert collect_sorted_rows(packed_df.filter("piece = 0").select("doc_id")) == list(
        zip(CLEAN)
    )


def formatted_conversations(spark, data_dir):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    turns_df = queries.read_input(spark, data_dir, "conversations")
    return audit_formatting(format_conversations(turns_df, path), path)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.document_toxicity,
        queries.packed_documents,
        queries.embedding_duplicates,
        queries.document_licenses,
        queries.page_texts,
        queries.simhash_duplicates,
        formatted_conversations,
        queries.language_model_scores,
        queries.benchmark_contamination,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, benchmark=[(1, "...")])).collect() == []
