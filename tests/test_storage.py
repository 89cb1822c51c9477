"""Tests for working directories and the tables that jobs persist."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moodmill.errors import OutOfOrderError
from moodmill.session import temporary_settings
from moodmill.sources import stored
from moodmill.sources.filesystem import published
from moodmill.sources.stored import BatchLog, DailyTable, KeyedTable
from moodmill.sources.topics import (
    FolderLog,
    KafkaLog,
    encode_messages,
    from_kafka_records,
    open_log,
    to_kafka_records,
)
from moodmill.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    get_checkpoint_root,
    store,
)
from tests.handmade import at, make_df, collect_sorted_rows

KEY_VALUE_SCHEMA = "key long, value long"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_is_removed_after_use(spark):
    with scratch_folder(spark, "test") as scratch_dir:
        assert store(spark.range(3), f"{scratch_dir}/numbers").count() == 3
    assert not Path(scratch_dir).exists()


def test_existing_output_is_never_overwritten(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(PySparkException):
        store(spark.range(3), str(tmp_path))
    with pytest.raises(FileExistsError), published(spark, str(tmp_path)):
        pass
    assert (tmp_path / "precious").read_text() == "keep"


def test_temporary_settings_are_restored(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "moodmill.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("moodmill.test", None) is None


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    for batch_id, value in [(0, 1), (0, 2), (10, 3)]:
        log.append(make_df(spark, KEY_VALUE_SCHEMA, [(7, value)]), batch_id)
    assert collect_sorted_rows(log.read()) == [(7, 1, 0), (7, 3, 10)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(log.read())


def test_replayed_upsert_is_a_noop(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, 10), (2, 20)]), batch_id=1)
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(2, 21)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, 10), (2, 20)]), batch_id=1)
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(3, 30)]), batch_id=11)
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 21), (3, 30)]


def test_out_of_order_batch_after_checkpoint_loss_is_rejected(spark, tmp_path):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, 10)])
    table = KeyedTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["key"])
    for write in (
        table.upsert,
        BatchLog(spark, f"{tmp_path}/log", KEY_VALUE_SCHEMA).append,
    ):
        write(df, 0)
        write(df, 1)
        with pytest.raises(OutOfOrderError, match="ahead of the stream's checkpoint"):
            write(df, 0)


def test_failed_upsert_is_not_visible_to_readers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, 10)]), 0)
    value = F.when(F.col("id") == 3, F.raise_error("disk full")).otherwise(F.col("id"))
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            spark.range(4).select(F.col("id").alias("key"), value.alias("value")), 1
        )
    assert collect_sorted_rows(table.read()) == [(1, 10)]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, 11)]), 1)
    assert collect_sorted_rows(table.read()) == [(1, 11)]


@pytest.mark.parametrize("newest_by", [[], ["value"]])
def test_snapshots_preserve_rows_and_versions_from_other_runs(
    spark, tmp_path, monkeypatch, newest_by
):
    monkeypatch.setattr(stored, "UPSERTS_PER_SNAPSHOT", 3)
    earlier_run, table = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], newest_by)
        for _ in "12"
    )
    earlier_run.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(9, 0)]))
    expected = {9: 0}
    for batch_id in range(13):
        key, value = batch_id % 2, batch_id * 5 % 7
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(key, value)]), batch_id)
        expected[key] = max(value, expected.get(key, 0)) if newest_by else value
        assert dict(collect_sorted_rows(table.read())) == expected
    versions = sorted(version_dir.name for version_dir in tmp_path.glob("version=*"))
    assert versions[:2] == ["version=0000000000", "version=0000000008-batch-7"]


def test_large_table_is_not_rewritten_for_small_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "UPSERTS_PER_SNAPSHOT", 1)
    monkeypatch.setattr(stored, "SMALL_TABLE_ROWS", 10)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    n_snapshots = []
    for n_rows in (100, 20, 5):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(key, n_rows) for key in range(n_rows)])
        )
        n_snapshots.append(len(list(tmp_path.glob("snapshot=*"))))
    assert n_snapshots == [0, 0, 1]


def test_rerun_overwrites_only_affected_day_partitions(spark, tmp_path):
    schema = "value long, day date"
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    table = DailyTable(spark, str(tmp_path), schema)
    table.replace_days(
        spark.createDataFrame([(1, monday), (2, tuesday), (3, tuesday)], schema)
    )
    table.replace_days(spark.createDataFrame([(4, tuesday)], schema))
    assert collect_sorted_rows(table.read()) == [(1, monday), (4, tuesday)]
    assert collect_sorted_rows(spark.read.parquet(*table.day_folders())) == [(1,), (4,)]
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_open_log_selects_backend_from_uri():
    assert open_log("kafka://one:9092,two:9092") == KafkaLog("one:9092,two:9092")
    assert open_log("/data/log") == FolderLog("/data/log")


def test_kafka_batches_are_bounded_and_options_are_passed_to_connector():
    assert KafkaLog("one:9092").source_options("posts", cores=4) == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "2000000",
    }
    log = open_log(
        "kafka://one:9092?startingOffsets=latest&maxOffsetsPerTrigger=9&kafka.acks=all"
    )
    assert log.options.items() <= log.source_options("posts", cores=4).items()
    assert (
        log.options["maxOffsetsPerTrigger"] == "9"
        and log.sink_options()["kafka.acks"] == "all"
    )


def test_messages_round_trip_through_kafka_records(spark):
    sent = to_kafka_records(
        encode_messages(make_df(spark, "text string", [("café",)])), "batch"
    )
    broker_columns = {
        "offset": F.lit(5),
        "partition": F.lit(2),
        "timestamp": F.lit(at(1)),
    }
    received = from_kafka_records(sent.withColumns(broker_columns))
    assert collect_sorted_rows(received) == [
        (5, 2, "posts", at(1), None, "café".encode())
    ]
