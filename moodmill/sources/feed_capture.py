"""Readers for raw feed captures, stored as a ``feed_lines`` table or as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.feed import STATUS_COLUMNS, holds_status, parse_feed
from moodmill.sources.tables import SCHEMAS, stream_files

CAPTURE_FORMATS = ("parquet", "text")


def _to_feed_lines(lines: DataFrame) -> DataFrame:
    """Convert text lines to the ``feed_lines`` schema, with a null line ID and arrival time."""
    null_col = F.lit(None)
    return lines.select(
        null_col.cast("long").alias("line_id"),
        null_col.cast("timestamp").alias("received_at"),
        "payload",
    )


def stream_feed_lines(
    spark: SparkSession, path: str, capture_format: str = "parquet"
) -> DataFrame:
    """Read a feed capture as a stream of ``line_id``, ``received_at`` and ``payload``."""
    if capture_format not in CAPTURE_FORMATS:
        raise ValueError(
            f"A capture is {' or '.join(CAPTURE_FORMATS)}, not {capture_format!r}."
        )
    if capture_format == "parquet":
        return stream_files(spark, path, SCHEMAS["feed_lines"])
    return _to_feed_lines(
        stream_files(spark, path, "payload string", format="text", lineSep="\n")
    )


def read_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Read statuses from JSON Lines files into the ``statuses`` table schema."""
    lines = spark.read.schema("payload string").text(path, lineSep="\n")
    return parse_feed(lines).filter(holds_status()).select(*STATUS_COLUMNS)
