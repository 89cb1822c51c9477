"""Schemas and readers for the input tables. Each table is a Parquet file or directory."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.filesystem import Location

SCHEMAS = {
    "statuses": (
        "status_id long, ts timestamp, user_id long, text string, lang string, "
        "lon double, lat double"
    ),
    "feed_lines": "line_id long, received_at timestamp, payload string",
    "messages": (
        "msg_offset long, shard_id long, topic string, ts timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "reviews": "doc_id long, split string, label string, text string",
    "labeled_posts": "doc_id long, split string, label string, text string",
    "review_vectors": "doc_id long, embedding array<float>",
    "lexicon": "word string, polarity string",
    "stop_words": "word string",
    "track_terms": "term string",
    "watch_boxes": (
        "box_id long, box_name string, west double, south double, east double, north double"
    ),
}
# Limit micro-batch size on a backlog, so that a stop or failure waits for only one batch.
BATCH_BYTES_PER_CORE = 32 * 1024 * 1024
# Spark's minimum file split size under the default configuration.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_path(spark, table_path(data_dir, name), name)


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table read from ``path`` by ID if its splits would leave most cores idle.

    Tokenizing or parsing text costs far more than shuffling it. A table with a few megabytes per
    core already has enough splits and is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = Location(df.sparkSession, path).file_sizes()
    cumulative_splits = accumulate(
        math.ceil(size / MIN_SPLIT_BYTES) for size in file_sizes
    )
    if any(2 * splits > cores for splits in cumulative_splits):
        return df
    return df.repartition(cores, df.columns[0])


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text tokenization or parsing, repartitioning it if needed."""
    return repartition_for_parsing(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bounded: bool = True,
    **options: str,
) -> DataFrame:
    """Read a file or directory as a stream. The ``format`` option defaults to Parquet.

    Each micro-batch reads the oldest ``files_per_batch`` files. If that is unset, it reads up to
    ``BATCH_BYTES_PER_CORE`` per core, or all available files when ``bounded`` is false.
    """
    source = Location(spark, path)
    source.require_present()
    if source.is_file():
        # The file source requires a directory or glob, so match the single file with a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    elif bounded:
        cores = spark.sparkContext.defaultParallelism
        options["maxBytesPerTrigger"] = str(BATCH_BYTES_PER_CORE * cores)
    return spark.readStream.format("parquet").load(path, schema=schema, **options)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = True
) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` as a stream."""
    return stream_files(
        spark, table_path(data_dir, name), SCHEMAS[name], bounded=bounded
    )
