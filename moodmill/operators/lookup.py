"""Token lookups against a word table, with the strategy chosen by table size.

A small table is inlined in the query plan, so texts are matched map-side without a shuffle. A
larger table uses a broadcast join if it fits, and otherwise a salted join to handle skew from
very common words.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.literals import elements_in
from moodmill.session import shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# With more literals than this, planning a micro-batch would take seconds.
MAX_INLINE_WORDS = 50_000
# MAX_INLINE_WORDS words up to this length always fit in MAX_BROADCAST_BYTES, so need no size check.
SHORT_WORD_BYTES = 1_024
# In-memory size of a word table row, excluding the word itself.
WORD_ROW_BYTES = 64
STREAM_SALT_BUCKETS = 32


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters do not recompute it.

    The optimizer pushes a filter through a projection by inlining the projected expression at
    every reference. It cannot push the filter through a generator.
    """
    return rows.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def collect_if_small(words: DataFrame) -> pa.Table | None:
    """Collect ``word`` and fixed-size columns, or return None if over the row or byte limit."""
    short_word = F.when(F.octet_length("word") <= SHORT_WORD_BYTES, F.col("word"))
    collected = (
        words.withColumn("word", short_word).limit(MAX_INLINE_WORDS + 1).toArrow()
    )
    if collected.num_rows > MAX_INLINE_WORDS:
        return None
    if not collected["word"].null_count:
        return collected
    return words.toArrow() if can_broadcast(estimate_word_table_bytes(words)) else None


def collect_list_if_small(words: DataFrame) -> pa.Table | None:
    """Call ``collect_if_small``, deduplicating and retrying only if the list is too large."""
    collected = collect_if_small(words)
    return collect_if_small(words.distinct()) if collected is None else collected


def can_broadcast(table_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return table_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """Add a broadcast hint to a materialized table if its row count times ``row_bytes`` fits."""
    return F.broadcast(table) if can_broadcast(table.count() * row_bytes) else table


def estimate_word_table_bytes(words: DataFrame) -> int:
    """Estimate the in-memory size of a table with ``word`` and a few numeric columns."""
    return words.agg(
        F.zeroifnull(F.sum(F.octet_length("word") + WORD_ROW_BYTES))
    ).first()[0]


def _salts_by_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return up to one hot key per shuffle partition, with ``_salts`` proportional to row count."""
    n_partitions = shuffle_partitions(rows.sparkSession)
    counts = rows.groupBy(*on).agg(F.count("*").alias("_rows"))
    hot_keys = counts.orderBy(F.desc("_rows"), *on).limit(n_partitions).toArrow()
    row_fraction = F.col("_rows") / max(sum(hot_keys["_rows"].to_pylist()), 1)
    n_salts = F.ceil(row_fraction * n_partitions).cast("int").alias("_salts")
    return F.broadcast(rows.sparkSession.createDataFrame(hot_keys).select(*on, n_salts))


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a much smaller table, salting hot keys to spread them across tasks.

    More frequent keys get more salt buckets, and only hot keys are replicated in ``table``. A
    stream cannot be counted up front, so each of its keys gets up to ``STREAM_SALT_BUCKETS``
    buckets. The salt is derived from the partition ID, so exact duplicates are spread out too.
    """
    if rows.isStreaming:
        n_salts = F.lit(min(STREAM_SALT_BUCKETS, shuffle_partitions(rows.sparkSession)))
        sides = [df.withColumn("_salts", n_salts) for df in (rows, table)]
    else:
        hot_keys = _salts_by_key(rows, on)
        sides = [
            df.join(hot_keys, list(on), "left").fillna(1, "_salts")
            for df in (rows, table)
        ]
    salted = (
        sides[0]
        .withColumn("_salt", F.pmod(F.spark_partition_id(), "_salts"))
        .drop("_salts")
    )
    replicas = sides[1].withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted.join(replicas.drop("_salts").hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    table_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``table_bytes`` is within the threshold, otherwise a salted join."""
    if can_broadcast(table_bytes):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def join_matches(
    rows: DataFrame,
    elements: Column,
    words: DataFrame,
    key: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Add a sorted array ``name`` with the ``value`` of each word whose ``key`` is in ``elements``.

    Rows are keyed by a hash of their elements, so they need no unique ID and identical texts
    share one result. The size of each result is bounded by the length of its text.
    """
    hashed = rows.withColumn("_elements", elements)
    hashed = hashed.withColumn("_digest", F.sha2(F.to_json("_elements"), 256))
    lookup_keys = hashed.select(F.unhex("_digest").alias("_short"), "_elements")
    lookup_keys = lookup_keys.select("_short", F.explode("_elements").alias(key))
    lookup_df = words.select(key, value.alias(name))
    joined = lookup_join(
        lookup_keys, lookup_df, [key], estimate_word_table_bytes(words)
    )
    matches = joined.groupBy("_short").agg(
        F.sort_array(F.collect_set(name)).alias(name)
    )
    # Re-encoding the join key forces a separate shuffle on each side, which AQE needs in order to
    # split partitions skewed by a heavily duplicated text.
    matches = matches.select(F.lower(F.hex("_short")).alias("_digest"), name)
    matched = hashed.join(matches.hint("merge"), "_digest", "left")
    return matched.select(*rows.columns, F.coalesce(name, F.array()).alias(name))


def inline_matches(
    rows: DataFrame, tokens: Column, words: set[str], name: str
) -> DataFrame:
    """Add an array ``name`` of the distinct ``tokens`` found in a small set of ``words``."""
    matches = F.coalesce(F.array_distinct(elements_in(name, words)), F.array())
    return with_column_no_pushdown(rows.withColumn(name, tokens), name, matches)


def match_words(
    rows: DataFrame, tokens: Column, words: DataFrame, name: str
) -> DataFrame:
    """Add an array ``name`` of distinct ``tokens`` found in the ``word`` column of ``words``."""
    words = words.select("word").dropna()
    collected = collect_list_if_small(words)
    if collected is None:
        return join_matches(rows, tokens, words.distinct(), "word", F.col("word"), name)
    return inline_matches(rows, tokens, set(collected["word"].to_pylist()), name)
