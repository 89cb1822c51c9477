"""Connected components of an edge list, computed by repeated graph contraction.

Each task contracts its partition's edges into stars around randomly chosen roots. A node assigned
different roots in different partitions connects those roots, and this smaller graph is the input
to the next round. The number of rounds is logarithmic in the number of edges.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import numbers
from moodmill.operators.skew import join_skewed, with_key_counts
from moodmill.workspace import materialize

LINKS_PER_TASK = 500_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components joined by the ``(left, right)`` edges, using vectorized union-find.

    ``roots`` maps each row to the lowest row index in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _emit_star_edges(
    seed: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node in a partition with the root of its local component.

    The root is the smallest node, or a random one if ``seed`` is given.
    """
    edge_batches = list(batches)
    if not edge_batches:
        return
    endpoints = np.stack(numbers(pa.concat_batches(edge_batches), "node", "root"))
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    if seed is not None:
        order = np.random.default_rng(seed).permutation(len(nodes))
        nodes = nodes[order]
        endpoints = np.argsort(order)[endpoints]
    roots = merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return the ``component_id`` of each ``node`` in an edge list of ``(node, root)`` ids.

    The component id is the smallest reachable node id. Duplicate edges and self-loops are ignored.
    """
    schema = "node long, root long"
    edges = materialize(edges.select("node", "root").filter("node != root"), "links")
    n_partitions = math.ceil(edges.count() / LINKS_PER_TASK)
    if n_partitions <= 1:
        star_edges = edges.coalesce(1).mapInArrow(
            partial(_emit_star_edges, None), schema
        )
        return materialize(
            star_edges.withColumnRenamed("root", "component_id"), "components"
        )

    partitioned = edges.repartition(
        n_partitions, F.xxhash64(F.lit(depth), "node", "root")
    )
    star_edges = partitioned.mapInArrow(partial(_emit_star_edges, depth), schema)
    # A node has at most one root per partition, regardless of its degree.
    nodes = star_edges.groupBy("node").agg(F.collect_set("root").alias("roots"))
    nodes = materialize(nodes.withColumn("hub", F.array_min("roots")), "roots")
    contracted = nodes.select(
        F.col("hub").alias("node"), F.explode("roots").alias("root")
    )
    hub_roots = connected_components(contracted.distinct(), depth + 1).toDF(
        "hub", "top"
    )

    hubs = (
        nodes.groupBy("hub")
        .agg(F.min("node").alias("smallest"))
        .join(hub_roots, "hub", "left")
    )
    hubs = materialize(hubs.withColumn("top", F.coalesce("top", "hub")), "hubs")
    component_ids = hubs.groupBy("top").agg(
        F.min("smallest").alias("component_id"), F.count("*").alias("count")
    )
    hub_components = join_skewed(hubs, component_ids, "top").select(
        "hub", "component_id"
    )
    members = nodes.select("node", "hub")
    node_components = join_skewed(
        members, with_key_counts(hub_components, members, "hub"), "hub"
    )
    return materialize(node_components.drop("hub"), "components")
