"""Labelled corpora: one row per document, with ``doc_id``, ``split``, ``label`` and ``text``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.text import split_document, is_document_token, tokenize_document
from moodmill.functions.vectors import vector_status
from moodmill.operators.lookup import match_words
from moodmill.operators.ordering import number_rows, running_sums

# Hashes are uniformly distributed, so their high bits split a shuffled order into balanced blocks.
ORDER_BLOCK_BITS = 14


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, keeping duplicates and recording each input's name in ``source_col``."""
    tagged = [df.withColumn(source_col, F.lit(name)) for name, df in dfs.items()]
    return reduce(DataFrame.unionByName, tagged)


def labeled_union(pos: DataFrame, neg: DataFrame) -> DataFrame:
    """Union the positive and negative documents, adding a ``label`` column."""
    return union_with_source("label", {"pos": pos, "neg": neg})


def corpus_union(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test documents, adding a ``split`` column."""
    return union_with_source("split", {"train": train, "test": test})


def training(corpus: DataFrame) -> DataFrame:
    """Return the training split."""
    return corpus.filter(F.col("split") == "train")


def held_out(corpus: DataFrame) -> DataFrame:
    """Return the test split."""
    return corpus.filter(F.col("split") == "test")


def tag_documents(docs: DataFrame) -> DataFrame:
    """Add a ``tag`` such as ``TRAIN_POS_0``, from the split, the label and ``line_no``."""
    return docs.withColumn(
        "tag", F.upper(F.concat_ws("_", "split", "label", "line_no"))
    )


def remove_stopwords(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``content_tokens``: ``tokens`` without stop words, preserving order and duplicates."""
    matched = match_words(docs, F.col("tokens"), stop_words, "stopped")
    content_tokens = F.filter(
        "tokens", lambda token: ~F.array_contains("stopped", token)
    )
    return matched.withColumn("content_tokens", content_tokens).drop("stopped")


def class_profile(docs: DataFrame) -> DataFrame:
    """Compute document counts, token counts and class share per ``dataset``, split and label."""
    lengths = docs.withColumn(
        "length", F.size(tokenize_document(F.col("text"))).cast("long")
    )
    class_stats = lengths.groupBy("dataset", "split", "label").agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.col("length") == 0).alias("n_empty"),
        F.sum("length").alias("n_tokens"),
        F.max("length").alias("max_tokens"),
    )
    split_size = F.sum("n_docs").over(Window.partitionBy("dataset", "split"))
    return class_stats.withColumn("class_share", F.col("n_docs") / split_size)


def explode_words(docs: DataFrame, *columns: str) -> DataFrame:
    """Return one ``word`` row per token with ``columns``, keeping stop words and duplicates."""
    words = docs.select(
        *columns, F.explode(split_document(F.col("text"))).alias("word")
    )
    return words.filter(is_document_token(F.col("word")))


def word_occurrences(docs: DataFrame, min_count: int = 1) -> DataFrame:
    """Count the occurrences of each ``word``, dropping words below ``min_count``."""
    counts = explode_words(docs).groupBy("word").agg(F.count("*").alias("occurrences"))
    return counts.filter(F.col("occurrences") >= min_count)


def embedding_vocabulary(docs: DataFrame, min_count: int = 1) -> DataFrame:
    """Return each word with its token ``share`` and an ``idx`` in descending frequency order."""
    words = number_rows(
        word_occurrences(docs, min_count), [F.desc("occurrences"), "word"], "idx"
    )
    share = F.col("occurrences") / words.agg(F.sum("occurrences")).scalar()
    return words.select("word", "occurrences", share.alias("share"), "idx")


def _sort_key(epoch: Column, seed: int) -> Column:
    """Return a document's sort key for an epoch. Unlike ``rand``, it is partition-independent."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def shuffle_documents(
    docs: DataFrame, epoch: int, n_shards: int, seed: int = 0
) -> DataFrame:
    """Add a ``sort_key`` for ``epoch``, and a random ``shard`` unless that column exists."""
    keyed = docs.withColumn("sort_key", _sort_key(F.lit(epoch), seed))
    if "shard" in docs.columns:
        return keyed
    return keyed.withColumn("shard", F.pmod("sort_key", F.lit(n_shards)).cast("int"))


def training_order(docs: DataFrame, epochs: int, seed: int = 0) -> DataFrame:
    """Return each document's ``position`` per epoch. Shards process documents in this order."""
    epoch = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch")
    keyed = docs.select("doc_id", epoch).withColumn(
        "sort_key", _sort_key(F.col("epoch"), seed)
    )
    block = F.shiftright("sort_key", 64 - ORDER_BLOCK_BITS)
    ranked = running_sums(
        keyed, block, ["sort_key", "doc_id"], {"rank": F.lit(1)}, by=["epoch"]
    )
    return ranked.select("epoch", "doc_id", (F.col("rank") - 1).alias("position"))


def lookup_document_vectors(
    docs: DataFrame, vectors: DataFrame, vector_size: int
) -> DataFrame:
    """Left join documents to their ``embedding`` and add its validation ``state``."""
    joined = docs.select("doc_id", "split", "label").join(vectors, "doc_id", "left")
    return joined.withColumn("state", vector_status(F.col("embedding"), vector_size))


def usable_vectors(docs: DataFrame, vectors: DataFrame, vector_size: int) -> DataFrame:
    """Return the documents whose ``embedding`` has exactly ``vector_size`` finite values."""
    valid_vectors = vectors.filter(
        vector_status(F.col("embedding"), vector_size) == "ok"
    )
    return docs.select("doc_id", "split", "label").join(valid_vectors, "doc_id")
