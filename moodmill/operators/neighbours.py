"""Exact k-nearest-neighbour word search by cosine similarity, without a cross join."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.matrices import lists_to_matrix
from moodmill.operators.ordering import number_rows, top_per_group
from moodmill.session import empty_frame
from moodmill.workspace import materialize

# Queries are broadcast in pages of this size. Each page requires one scan of the candidates.
PAGE_BYTES = 48 * 1024 * 1024
QUERIES_PER_PRODUCT = 64
TOP_K_SCHEMA = "query_no long, similar_word string, similarity double"


def _normalize_rows(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = lists_to_matrix(embeddings).astype(float)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _top_k_per_batch(
    batches: Iterator[pa.RecordBatch], page: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's ``k`` most similar candidates for every query in ``page``."""
    query_ids, queries = page.value
    for batch in batches:
        candidates = _normalize_rows(batch["embedding"])
        batch_k = min(k, len(batch))
        for start in range(0, len(queries), QUERIES_PER_PRODUCT):
            query_slice = slice(start, start + QUERIES_PER_PRODUCT)
            similarities = queries[query_slice] @ candidates.T
            top_indices = similarities.argpartition(-batch_k)[:, -batch_k:]
            yield pa.record_batch(
                {
                    "query_no": np.repeat(query_ids[query_slice], batch_k),
                    "similar_word": batch["word"].take(top_indices.ravel()),
                    "similarity": np.take_along_axis(
                        similarities, top_indices, axis=1
                    ).ravel(),
                }
            )


def nearest_words(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest words as ``place``, ``similar_word`` and ``similarity``.

    Both inputs need an ``embedding`` column, and ``candidates`` also needs ``word``. Each page of
    queries is scored map-side by matrix multiplication, and only each batch's top ``k`` are ranked.
    """
    spark = queries.sparkSession
    id_cols = [name for name in queries.columns if name != "embedding"]
    indexed = number_rows(queries, id_cols, "query_no")
    vectors = candidates.select("word", "embedding")
    n_queries, n_dims = indexed.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("embedding")))
    ).first()
    page_size = PAGE_BYTES // (8 * (n_dims + 1))
    order = [F.desc("similarity"), "similar_word"]
    top_k = empty_frame(spark, f"{TOP_K_SCHEMA}, place int")
    for start in range(0, n_queries, page_size):
        in_page = F.col("query_no").between(start, start + page_size - 1)
        page_table = indexed.filter(in_page).select("query_no", "embedding").toArrow()
        page = spark.sparkContext.broadcast(
            (
                page_table["query_no"].to_numpy(),
                _normalize_rows(page_table["embedding"]),
            )
        )
        batch_top_k = vectors.mapInArrow(
            partial(_top_k_per_batch, page=page, k=k), TOP_K_SCHEMA
        )
        top_k = top_k.union(
            materialize(top_per_group(batch_top_k, ["query_no"], order, k), "nearest")
        )
        page.destroy()
    return indexed.join(top_k, "query_no").select(
        *id_cols, "place", "similar_word", "similarity"
    )
