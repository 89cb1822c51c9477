"""Parquet tables that jobs write incrementally, per batch or per run.

Each write commits a new subdirectory with a single rename. As a result, interrupted writes are
never visible, replayed batches are detected by their directory, and files from earlier runs are
never modified. Each table supports one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.errors import OutOfOrderError
from moodmill.session import empty_frame
from moodmill.sources.filesystem import Location, published

# Compact a keyed table into a snapshot after this many upserts to limit read amplification.
UPSERTS_PER_SNAPSHOT = 30
# Larger tables defer compaction until upserts reach a quarter of their size or MAX_PENDING_UPSERTS.
SMALL_TABLE_ROWS = 10_000_000
MAX_PENDING_UPSERTS = 1_000
BATCH_TAG = "-batch-"


class _StoredTable:
    """Base class for Parquet tables with Hive-style ``column=value`` partition directories."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _values(self, column: str, subdir: str = "") -> list[str]:
        """List the partition values of ``column`` under ``subdir``."""
        names = Location(self.spark, f"{self.path}/{subdir}").names()
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        ]

    def _scan(self, partitions: Sequence[str], partition_schema: str) -> DataFrame:
        """Read the given partition directories, including the partition column."""
        schema = f"{self.schema}, {partition_schema}"
        if not partitions:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{partition}" for partition in partitions))

    def _refuse_if_rewound(self, has_later_batch: bool) -> None:
        """Raise if the table already contains a later batch.

        A stream only replays its last batch, so an earlier one implies a different checkpoint.
        """
        if has_later_batch:
            raise OutOfOrderError(f"{self.path} is ahead of the stream's checkpoint.")

    def _add(
        self, rows: DataFrame, partition: str, partition_by: Sequence[str] = ()
    ) -> None:
        with published(self.spark, f"{self.path}/{partition}") as staging_path:
            rows.write.partitionBy(*partition_by).parquet(staging_path)


class BatchLog(_StoredTable):
    """An append-only table partitioned by ``batch_id``, readable by any Parquet reader."""

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        next_batch_dir = Location(self.spark, f"{self.path}/batch_id={batch_id + 1}")
        self._refuse_if_rewound(next_batch_dir.exists())
        partition = f"batch_id={batch_id}"
        if not Location(self.spark, f"{self.path}/{partition}").exists():
            self._add(rows, partition)
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch. A negative ``batch_id`` returns an empty DataFrame."""
        partitions = [f"batch_id={batch_id}"] if batch_id >= 0 else []
        return self._scan(partitions, "batch_id long").drop("batch_id")

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        partitions = ["batch_id=*"] if self._values("batch_id") else []
        return self._scan(partitions, "batch_id long")


class DailyTable(_StoredTable):
    """A table partitioned by ``day``, where each run replaces the partitions it has rows for.

    Superseded partitions remain on disk, so runs are stored in a hidden subdirectory. This makes a
    direct read fail instead of double-counting a day. External readers should use ``day_folders``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, f"{path.rstrip('/')}/_runs", schema)

    def replace_days(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new run that supersedes earlier data for the same days."""
        run = max(map(int, self._values("run")), default=-1) + 1
        self._add(rows, f"run={run}", ["day"])

    def day_folders(self) -> list[str]:
        """Return each day's partition path from the latest run with rows for that day."""
        return [f"{self.path}/{partition}" for partition in self._current_folders()]

    def read(self) -> DataFrame:
        """Read the current rows for all days."""
        return self._scan(self._current_folders(), "run long").drop("run")

    def _current_folders(self) -> list[str]:
        runs = sorted(map(int, self._values("run")))
        latest_run_by_day = {
            day: run for run in runs for day in self._values("day", f"run={run}")
        }
        return [
            f"run={run}/day={day}" for day, run in sorted(latest_run_by_day.items())
        ]


class KeyedTable(_StoredTable):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    Reads return each key's most recently upserted row or, if ``newest_by`` is set, the row with the
    greatest values in those columns. Upserts are stored in ``version=<number>`` directories, with a
    ``-batch-<id>`` suffix for streaming writes. A ``snapshot=<version>`` directory contains the
    full table as of that version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self._own_folders: list[str] = []

    def is_new(self) -> bool:
        """Return whether the table has no committed versions yet."""
        return not self._values("version")

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return the stored rows.

        Streaming callers pass ``batch_id`` to make batch replays idempotent.
        """
        versions = self._values("version")
        version_by_batch = {
            int(v.partition(BATCH_TAG)[2]): v for v in versions if BATCH_TAG in v
        }
        self._refuse_if_rewound(
            batch_id is not None and batch_id < max(version_by_batch, default=0)
        )
        if batch_id in version_by_batch:
            version = version_by_batch[batch_id]
            # A stateful stream commits its state only when the batch is fully evaluated.
            rows.write.format("noop").mode("append").save()
        else:
            seq_num = int(versions[-1].partition(BATCH_TAG)[0]) + 1 if versions else 0
            version = f"{seq_num:010d}" + (
                "" if batch_id is None else f"{BATCH_TAG}{batch_id}"
            )
            self._add_own(rows, f"version={version}")
            if (seq_num + 1) % UPSERTS_PER_SNAPSHOT == 0 and self._is_worth_rewriting():
                self.compact()
        return self._read_versions([version]).drop("version")

    def read(self) -> DataFrame:
        """Read the current rows. Later upserts are not visible in the returned DataFrame."""
        base_df, delta_versions = self._layers()
        if not delta_versions:
            return base_df.drop("version")
        updates_df = self._read_versions(delta_versions)
        if self.newest_by:
            return self._winners(base_df.unionByName(updates_df))
        unchanged_df = base_df.drop("version").join(updates_df, self.keys, "left_anti")
        return unchanged_df.unionByName(self._winners(updates_df))

    def compact(self) -> None:
        """Compact all upserts into a single snapshot that can be read without a merge.

        Also deletes directories written by this instance that predate the previous snapshot.
        Delaying cleanup by one snapshot lets in-flight reads finish.
        """
        latest_version, prev_snapshot = (
            max(self._values(column), default="") for column in ("version", "snapshot")
        )
        if latest_version > prev_snapshot:
            self._add_own(self.read(), f"snapshot={latest_version}")
            while self._own_folders[0].partition("=")[2] < prev_snapshot:
                Location(self.spark, f"{self.path}/{self._own_folders.pop(0)}").remove()

    def _layers(self) -> tuple[DataFrame, list[str]]:
        """Return the latest snapshot (or the first upsert if none) and all later versions."""
        versions = self._values("version")
        snapshots = self._values("snapshot")
        if not snapshots:
            return self._read_versions(versions[:1]), versions[1:]
        base_df = self._scan([f"snapshot={snapshots[-1]}"], "snapshot string")
        delta_versions = [version for version in versions if version > snapshots[-1]]
        return base_df.withColumnRenamed("snapshot", "version"), delta_versions

    def _is_worth_rewriting(self) -> bool:
        base_df, delta_versions = self._layers()
        max_base_rows = max(
            SMALL_TABLE_ROWS, 4 * self._read_versions(delta_versions).count()
        )
        return (
            len(delta_versions) >= MAX_PENDING_UPSERTS
            or base_df.count() <= max_base_rows
        )

    def _read_versions(self, versions: Sequence[str]) -> DataFrame:
        return self._scan(
            [f"version={version}" for version in versions], "version string"
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in rows.columns if name not in (*self.keys, "version")
        ]
        latest_row = F.max_by(
            F.struct(*value_cols), F.struct(*self.newest_by, "version")
        )
        return (
            rows.groupBy(self.keys)
            .agg(latest_row.alias("row"))
            .select(*self.keys, "row.*")
        )

    def _add_own(self, rows: DataFrame, partition: str) -> None:
        self._add(rows, partition)
        self._own_folders.append(partition)
