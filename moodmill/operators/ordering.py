"""Ranking and cumulative aggregates that avoid shuffling a whole group into one partition.

Ordered rows are split into blocks. Each block is processed independently, then combined with an
aggregate of the preceding blocks, which needs only one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.workspace import materialize

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so this is safe for skewed groups.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def running_sums(
    df: DataFrame,
    block: Column,
    order: SortOrder,
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum per ``by`` group for each entry in ``sums``, including the current row.

    ``block`` must be non-decreasing when sorted by ``order``. ``df`` is scanned twice.
    """
    df = df.withColumn("_block", block)
    keys = [*by, "_block"]
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = df.groupBy(keys).agg(
        *(
            F.sum(F.sum(expr)).over(preceding).alias(f"_{name}")
            for name, expr in sums.items()
        )
    )
    window = (
        Window.partitionBy(keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sums.items()}
    )
    totals = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}
    return (
        partials.join(offsets, keys)
        .withColumns(totals)
        .select(partials.columns)
        .drop("_block")
    )


def preceding_max(
    df: DataFrame,
    by: Sequence[str],
    block: Column,
    order: SortOrder,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add ``name``, the max of ``value_col`` over a group's preceding rows (null for the first).

    ``block`` must be non-decreasing when sorted by ``order``. ``df`` is scanned twice.
    """
    df = df.withColumn("_block", block)
    keys = [*by, "_block"]
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_max = df.groupBy(keys).agg(
        F.max(F.max(value_col)).over(preceding).alias("_carried")
    )
    window = (
        Window.partitionBy(keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials = df.withColumn(name, F.max(value_col).over(window)).join(prefix_max, keys)
    return partials.withColumn(name, F.greatest(name, "_carried")).drop(
        "_block", "_carried"
    )


def number_rows(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a global 0-based row number sorted by ``order``, even if the sort keys are skewed.

    Each range partition is a block. Partition bounds are sampled and could change on
    recomputation, so the sorted rows are materialized before counting. If ``order`` is empty,
    rows are numbered in input order without a shuffle.
    """
    position_cols = {
        "_block": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    ordered = materialize(
        (df.orderBy(*order) if order else df).withColumns(position_cols), "ordered"
    )
    preceding = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    n_preceding = F.coalesce(F.sum(F.count("*")).over(preceding), F.lit(0))
    offsets = ordered.groupBy("_block").agg(
        (n_preceding - F.min("_serial")).alias("_shift")
    )
    row_number = F.col("_serial") + F.col("_shift")
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return ordered.join(F.broadcast(offsets), "_block").select(
        *df.columns, row_number.alias(name)
    )
