"""Jobs that ingest and parse raw feed captures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.instants import utc_day
from moodmill.operators.feed import STATUS_COLUMNS, holds_status, parse_feed
from moodmill.operators.geo import WORLD, Box
from moodmill.operators.statuses import ENGLISH
from moodmill.sources.feed_capture import stream_feed_lines
from moodmill.sources.topics import DEFAULT_TOPIC, open_log
from moodmill.streaming.ingest import ingest_statuses
from moodmill.streaming.runner import AVAILABLE_NOW, RunOptions
from moodmill.workspace import store


def ingest_feed(
    spark: SparkSession,
    source: str,
    sink: str,
    output: str,
    languages: Sequence[str] = ENGLISH,
    box: Box = WORLD,
    topic: str = DEFAULT_TOPIC,
    options: RunOptions = AVAILABLE_NOW,
    capture_format: str = "parquet",
    shard: int = 0,
) -> None:
    """Stream feed lines from ``source`` and publish matching status texts to the log at ``sink``.

    ``output`` stores the checkpoint and quarantined lines. Rerun with the same path to resume.
    """
    lines = stream_feed_lines(spark, source, capture_format)
    log = open_log(sink)
    has_line_ids = capture_format == "parquet"
    ingest_statuses(
        lines, log, output, languages, box, topic, options, shard, has_line_ids
    )


def split_capture(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write feed lines to a typed status table and a quarantine table, and return both.

    ``table=statuses`` is partitioned by the UTC date of ``ts``, and ``table=quarantine`` by arrival
    date. A single write populates both, so each line is parsed once and routed to exactly one
    table.
    """
    is_status = holds_status()
    observation = Observation()
    routed = parse_feed(
        lines.observe(observation, F.count("*").alias("n_lines"))
    ).select(
        "line_id",
        "received_at",
        "kind",
        *(F.when(is_status, F.col(name)).alias(name) for name in STATUS_COLUMNS),
        F.when(~is_status, F.col("payload")).alias("payload"),
        F.when(is_status, "statuses").otherwise("quarantine").alias("table"),
        utc_day(F.when(is_status, F.col("ts")).otherwise(F.col("received_at"))).alias(
            "day"
        ),
    )
    written = store(routed, output, ["table", "day"])
    n_written = written.count()
    n_read = observation.get["n_lines"]
    if n_written != n_read:
        raise RuntimeError(f"{n_read} lines were read, but {output} holds {n_written}.")
    return (
        written.filter(F.col("table") == "statuses").select("line_id", *STATUS_COLUMNS),
        written.filter(F.col("table") == "quarantine").select(*lines.columns, "kind"),
    )
