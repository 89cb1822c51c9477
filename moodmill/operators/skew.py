"""Joins between two large tables when one has a skewed join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of hot keys to broadcast. Any other key has at most 1 / BUSIEST_KEYS of the rows.
BUSIEST_KEYS = 10_000


def join_skewed(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join skewed ``rows`` to a narrow lookup table with one row per ``key``.

    The table's ``count`` column holds each key's frequency in ``rows`` and is not returned. Values
    for hot keys are broadcast, so their rows can be spread across all partitions. The table is
    scanned twice and is never replicated.
    """
    values = F.struct(*(name for name in table.columns if name not in (key, "count")))
    hot_keys = table.orderBy(F.desc("count"), key).limit(BUSIEST_KEYS)
    hot_joined = rows.join(
        F.broadcast(hot_keys.select(key, values.alias("_busy"))), key, "left"
    )
    needs_lookup = F.col("_busy").isNull() & F.col(key).isNotNull()
    shuffle_key = F.when(needs_lookup, F.xxhash64(key)).otherwise(
        F.xxhash64(*rows.columns)
    )
    lookup_df = table.select(
        key, F.xxhash64(key).alias("_route"), values.alias("_other")
    )
    joined = hot_joined.withColumn("_route", shuffle_key).join(
        lookup_df, [key, "_route"], "left"
    )
    return joined.withColumn("_found", F.coalesce("_busy", "_other")).select(
        *rows.columns, "_found.*"
    )


def with_key_counts(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Build a lookup table for ``join_skewed``: one row per key in ``rows``, with its ``count``."""
    return rows.groupBy(key).count().join(table, key, "left")
