"""Test benchmark search over the positional index against SQL and brute-force references."""

import pytest

from moodmill.llm import decontamination, phrase_search, queries
from moodmill.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    search_benchmark,
)
from moodmill.llm.postings import PositionalIndex
from tests.handmade import collect_sorted_rows
from tests.llm.handmade import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    prose,
    table,
    write_tables,
)


def reference_passages(words, item, width, slop):
    """Match every n-gram by brute force and merge overlapping spans of the same match type."""
    spans = set()
    for ngram in (
        item[i : i + width] for i in range(max(len(item) - width + 1, bool(item)))
    ):
        for start in (
            position for position, word in enumerate(words) if word == ngram[0]
        ):
            remaining, end = list(ngram), start
            while remaining and end < min(len(words), start + len(ngram) + slop):
                remaining = remaining[words[end] == remaining[0] :]
                end = end + 1
            if not remaining:
                spans.add((end - start == len(ngram), start, end))
    merged = []
    for is_exact, start, end in sorted(spans):
        if merged and merged[-1][0] == is_exact and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([is_exact, start, end])
    return merged


def test_contamination_matches_sql_on_sample_corpus(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_equals_sql(result, sample_dir, queries.CONTAMINATION_SQL)
    assert not result.filter("contaminated").isEmpty()


def test_contamination_matches_sql_on_edge_cases(spark, tmp_path):
    item = prose(1, 25).split()
    texts = [
        ", ".join(item[3:13]).upper(),
        " ".join(item[:9]),
        " ".join(item[9:18] + item + item),
    ]
    texts += [*EDGE_CASE_TEXTS, f"{prose(2, 3_000)} {' '.join(item[-10:])}"]
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[5:])),
        (9, "one"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    data_dir = write_tables(
        tmp_path, documents=list(enumerate(texts)), benchmark=2 * items
    )
    result = queries.benchmark_contamination(spark, data_dir)
    assert_equals_sql(result, data_dir, queries.CONTAMINATION_SQL)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matches_across_segments(
    spark, tmp_path, monkeypatch, slop
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 1_200)
    monkeypatch.setattr(phrase_search, "CANDIDATES_PER_STEP", 100)
    docs = [(i, prose(i, i % 40, 5)) for i in range(80)]
    items = [(i, prose(-i - 100, i, 5)) for i in range(9)]
    PositionalIndex.build(
        table(spark, "documents", docs), f"{tmp_path}/index", segment_bytes=3_000
    )
    index = PositionalIndex.load(spark, f"{tmp_path}/index")
    matches = search_benchmark(index, table(spark, "benchmark", items), 4, slop)
    assert collect_sorted_rows(matches.drop("segment", "ordinal")) == [
        (doc_id, str(item_id), *passage)
        for doc_id, text in docs
        for item_id, item in items
        for passage in reference_passages(text.split(), item.split(), 4, slop)
    ]


def test_large_benchmark_is_split_on_executors_and_searched_once(
    spark, tmp_path, monkeypatch
):
    texts = [(i, prose(i, 12)) for i in range(20)]
    index = PositionalIndex.build(table(spark, "documents", texts), f"{tmp_path}/index")
    items = table(spark, "benchmark", [*texts, (20, "?!" * 400)])
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 700)
    monkeypatch.setattr(
        type(items), "toLocalIterator", lambda _: pytest.fail("Items fetched.")
    )
    matches = search_benchmark(index, items)
    assert collect_sorted_rows(matches.drop("segment", "ordinal")) == [
        (i, str(i), True, 0, 12) for i, _ in texts
    ]
    assert len({path.rpartition("/")[0] for path in matches.inputFiles()}) == 1


def test_handles_null_ids_duplicate_ids_and_long_text(spark, tmp_path, any_table_size):
    long_text = "leak " * 400_000 + "leaked phrase"
    docs = [
        (None, "leaked phrase"),
        (1, "a leaked phrase"),
        (1, "clean"),
        (2, long_text),
        (3, None),
    ]
    docs = table(spark, "documents", docs)
    items = table(
        spark, "benchmark", [(5, "Leaked phrase!"), (None, "a leaked"), (6, None)]
    )
    index = PositionalIndex.build(docs, f"{tmp_path}/index")
    assert collect_sorted_rows(
        contamination_report(index, search_benchmark(index, items))
    ) == [
        (None, 2, 2, ["5"]),
        (1, 1, 0, []),
        (1, 3, 3, ["5"]),
        (2, 400_002, 2, ["5"]),
        (3, 0, 0, []),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items).select("doc_id")) == [
        (None,),
        (3,),
    ]
