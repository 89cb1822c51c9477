"""Near-duplicate detection for embeddings, using cosine similarity within each label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.components import connected_components
from moodmill.llm.permutation_index import IndexSettings, add_permutations, link_vectors
from moodmill.operators.skew import join_skewed
from moodmill.workspace import materialize

MIN_COSINE = 0.98


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``. Two
    rows are linked if they share a ``label`` and the index finds that their ``embedding``s have a
    cosine similarity of at least ``min_cosine``. The component id is the smallest id in the
    component, and that row is flagged ``kept``. Identical vectors are always linked and are
    deduplicated before indexing.

    A row has no links if its id or label is null, or if its vector is null, is zero or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other and get identical results. Other columns are ignored.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & _is_finite_nonzero(F.col("embedding"))
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    rows = rows.withColumn("digest", F.when(is_valid, digest))

    unique_vectors = (
        rows.filter(F.isnotnull("digest"))
        .groupBy(
            "digest",
            F.xxhash64("label", F.size("embedding")).alias("scope"),
            "embedding",
        )
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("count"))
    )
    unique_vectors = materialize(
        add_permutations(unique_vectors, settings), "permutations"
    )
    links = materialize(
        link_vectors(unique_vectors, min_cosine, settings), "tile-links"
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    assignments = (
        unique_vectors.join(link_counts, "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "digest",
            "count",
            (F.zeroifnull("n_links") + F.col("count") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_skewed(rows.select("vec_id", "digest"), assignments, "digest").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
