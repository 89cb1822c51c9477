"""Jobs that merge feed captures into the status archive and score it with a classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.instants import utc_day
from moodmill.models.word_model import WordModel
from moodmill.operators.feed import STATUS_COLUMNS, holds_status, parse_feed
from moodmill.operators.statuses import deduplicate_statuses
from moodmill.sources.stored import DailyTable, KeyedTable
from moodmill.sources.tables import SCHEMAS
from moodmill.workspace import cached


class StatusArchive:
    """A table with one row per status. Merges are atomic and write only changed rows.

    Rows from the feed record their source line, and deletes leave tombstones, so merging captures
    is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['statuses']}, deleted boolean, capture long, line_id long"
        self._table = KeyedTable(spark, path, schema, ["status_id"])

    def start_from(self, statuses: DataFrame) -> None:
        """Initialize the archive with deduplicated ``statuses``. No-op if it already exists."""
        if self._table.is_new():
            deduplicated = deduplicate_statuses(statuses, *STATUS_COLUMNS[1:])
            self._table.upsert(deduplicated.withColumn("deleted", F.lit(False)))

    def merge(self, lines: DataFrame, capture: int = 0) -> None:
        """Upsert feed lines, keeping the highest ``line_id`` per status. Deletes are permanent.

        A capture can be merged incrementally. If a later capture restarts its line IDs, pass a
        higher ``capture`` number, which takes precedence over ``line_id``.
        """
        rank = F.struct("deleted", F.zeroifnull("capture").alias("capture"), "line_id")
        existing = self._table.read().filter(F.col("line_id").isNotNull())
        existing = existing.select("status_id", rank.alias("stored_rank"))
        incoming = _get_latest_changes(lines).withColumn(
            "capture", F.lit(capture).cast("long")
        )
        joined = incoming.join(existing, "status_id", "left")
        is_newer = F.col("stored_rank").isNull() | (rank > F.col("stored_rank"))
        with cached(joined.filter(is_newer).drop("stored_rank")) as changes:
            if changes.count():
                self._table.upsert(changes)

    def compact(self) -> None:
        """Compact merge deltas into the base table, so reads no longer have to join the two."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return non-deleted statuses, with ``origin`` set to ``feed`` for rows from feed lines."""
        origin = (
            F.when(F.col("line_id").isNull(), "archive")
            .otherwise("feed")
            .alias("origin")
        )
        return (
            self._table.read().filter(~F.col("deleted")).select(*STATUS_COLUMNS, origin)
        )


def _get_latest_changes(lines: DataFrame) -> DataFrame:
    """Return the latest change for each status in a capture, with deletes taking precedence."""
    is_deleted = F.col("deleted_id").isNotNull()
    fields = [
        F.when(~is_deleted, F.col(name)).alias(name) for name in STATUS_COLUMNS[1:]
    ]
    change = F.struct(is_deleted.alias("deleted"), "line_id", *fields)
    return (
        parse_feed(lines)
        .filter(holds_status() | is_deleted)
        .select(
            F.coalesce("deleted_id", "status_id").alias("status_id"),
            change.alias("change"),
        )
        .groupBy("status_id")
        .agg(F.max("change").alias("change"))
        .select("status_id", "change.*")
    )


def prediction_table(spark: SparkSession, output: str) -> DailyTable:
    """Return the table of predictions written by ``score_archive``."""
    schema = "status_id long, ts timestamp, predicted string, log_odds double, day date"
    return DailyTable(spark, output, schema)


def score_archive(statuses: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score distinct statuses with a saved model and overwrite their days in ``output``."""
    spark = statuses.sparkSession
    predictions = WordModel.load(spark, model_path).predict(statuses)
    deduplicated = deduplicate_statuses(predictions, "ts", "predicted", "log_odds")
    table = prediction_table(spark, output)
    by_day = deduplicated.withColumn("day", utc_day(F.col("ts")))
    # Range partitioning writes few files for small days and spreads large days across tasks.
    table.replace_days(by_day.repartitionByRange("day", "status_id"))
    return table.read()
