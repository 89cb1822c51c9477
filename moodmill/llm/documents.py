"""Helpers for selecting the input columns of text operators and filtering documents by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.operators.lookup import broadcast_if_small
from moodmill.workspace import materialize

# Estimated size of one id in a broadcast table.
ID_BYTES = 24


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def materialize_ids(df: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and broadcast it if small enough, so joins avoid shuffling text."""
    return broadcast_if_small(materialize(df.select("doc_id"), "ids"), ID_BYTES)


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id is in ``excluded``. Rows with a null id are kept."""
    ids = materialize_ids(excluded)
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
