"""Corpus preparation pipeline: toxicity filtering, deduplication, decontamination and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
filter stages preserve the schema of ``docs``, and empty input produces empty output. See the
underlying operators for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from moodmill.llm.decontamination import drop_contaminated
from moodmill.llm.queries import fit_on_labels, read_corpus, read_input, sequence_layout
from moodmill.llm.simhash import drop_near_duplicates
from moodmill.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled subset of ``docs`` and drop toxic documents."""
    return fit_on_labels(docs, sf_dir).drop(docs, "toxic")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document segment."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
