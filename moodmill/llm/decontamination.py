"""Detect benchmark contamination in training documents using a positional index."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm.batches import ROW_BYTES, text_batches
from moodmill.llm.documents import drop_documents
from moodmill.llm.phrase_search import (
    PASSAGE_SCHEMA,
    WINDOWS_SCHEMA,
    Windows,
    build_windows,
    find_passages,
)
from moodmill.llm.postings import PositionalIndex
from moodmill.session import empty_frame
from moodmill.workspace import materialize, new_scratch_path

WINDOW_WORDS = 10
# Characters of benchmark text that a task matches against an index segment at a time.
BLOCK_CHARACTERS = 2_000_000


def _build_window_blocks(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Materialize the windows of all benchmark items, with one row per size-bounded ``block``."""
    items = benchmark.select(F.col("item_id").cast("string"), F.make_valid_utf8("text"))
    items = items.toDF("item_id", "text").filter(F.length("text") > 0)
    block_size = BLOCK_CHARACTERS
    n_bytes = items.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + ROW_BYTES))
    ).first()[0]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_batches(batches, block_size):
            yield build_windows(block, window_words)

    blocks = items.repartition(n_bytes // block_size + 1).mapInArrow(
        build_blocks, WINDOWS_SCHEMA
    )
    return materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), "windows"
    )


def search_benchmark(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find passages in indexed documents that match windows of ``(item_id, text)`` items.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. It matches where its words appear in order with at most ``slop`` other words in
    between. Overlapping matches for the same item are merged into one passage, from word ``start``
    up to ``end`` of the document. Contiguous phrase matches are flagged ``exact`` and reported
    separately from proximity matches. An item with no words matches nothing.

    The only index data shuffled is the postings for terms in the benchmark. Every segment is paired
    with every block of windows, and all blocks are searched in one pass.
    """
    blocks = _build_window_blocks(benchmark, window_words)
    block_ids = [row.block for row in blocks.select("block").collect()]
    if not block_ids:
        return empty_frame(benchmark.sparkSession, PASSAGE_SCHEMA)
    pairs = index.segments().withColumn(
        "block", F.explode(F.lit(block_ids).cast("array<long>"))
    )
    postings = index.postings_of(
        blocks.select("block", F.explode("terms").alias("term"))
    )
    postings = postings.unionByName(pairs, allowMissingColumns=True)
    windows = pairs.select("segment", "block").join(blocks, "block")
    windows = windows.withColumnsRenamed(
        {"segment": "to_segment", "block": "from_block"}
    )

    def search_segment(segment_rows: pa.Table, block: pa.Table) -> pa.Table:
        return find_passages(Windows.of_block(block), slop, segment_rows)

    groups = postings.groupBy("segment", "block").cogroup(
        windows.groupBy("to_segment", "from_block")
    )
    return materialize(groups.applyInArrow(search_segment, PASSAGE_SCHEMA), "passages")


def contamination_report(index: PositionalIndex, passages: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted ``item_ids`` for every indexed row.

    A word covered by several passages is counted once. A null text has zero words. Duplicate rows
    and rows with a null id are each reported separately. An item with a null id counts towards
    ``n_hit`` but is omitted from ``item_ids``.
    """
    keys = ["segment", "ordinal"]
    preceding = (
        Window.partitionBy(keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.col("end") - F.greatest("start", F.max("end").over(preceding))
    hits = (
        passages.withColumn("new_words", F.greatest(new_words, F.lit(0)))
        .groupBy(keys)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, keys, "left")
        .select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop all rows whose ``doc_id`` has a benchmark match. Rows with a null id are kept."""
    index = PositionalIndex.build(docs, new_scratch_path(docs.sparkSession, "index"))
    passages = search_benchmark(index, benchmark, window_words, slop)
    return drop_documents(docs, passages.select("doc_id").distinct())
