"""Streaming results are consistent across batch boundaries, failures, replays and restarts."""

import json
import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodmill.jobs.catch_up import catch_up
from moodmill.jobs.counting import backfill_history, export_chart_series
from moodmill.jobs.feed import ingest_feed
from moodmill.models.bernoulli import fit_bernoulli_nb
from moodmill.operators.corpus import training
from moodmill.operators.lexicon import Lexicon
from moodmill.operators.series import batch_history_totals
from moodmill.plans import inputs
from moodmill.sources import tables
from moodmill.sources.filesystem import Location
from moodmill.sources.stored import BatchLog
from moodmill.sources.tables import SCHEMAS, read_table, stream_files, table_path
from moodmill.sources.topics import FolderLog
from moodmill.streaming import (
    authors,
    classifier,
    counts,
    ingest,
    lateness,
    retractions,
)
from moodmill.streaming.runner import RunOptions, run_stream
from tests.handmade import make_arrow_table, at, make_df, collect_sorted_rows


class FileStreamSource:
    """A directory of Parquet files for an input table, streamed one file per micro-batch."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = Path(folder)
        self.schema = SCHEMAS[name]
        self.folder.mkdir()

    def deliver(self, rows):
        table = make_arrow_table(self.schema, rows) if isinstance(rows, list) else rows
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        # Files are consumed in the order of their modification times, so these must differ.
        time.sleep(0.02)
        return self

    def stream(self):
        return stream_files(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


@pytest.fixture(scope="module")
def lexicon(spark, awkward_dir):
    return inputs.word_lists(spark, awkward_dir)


@pytest.fixture(scope="module")
def jobs(spark, awkward_dir, lexicon):
    """Map job names to functions that take a stream and output directory and return DataFrames."""
    model_path = inputs.save_model(
        inputs.naive_bayes(spark, awkward_dir, "labeled_posts")
    )
    terms, stop_words = (
        read_table(spark, awkward_dir, t) for t in ("track_terms", "stop_words")
    )

    def run_feed_ingestion(lines, output_dir):
        ingest.ingest_statuses(lines, FolderLog(f"{output_dir}/log"), output_dir)
        quarantined_df = ingest.quarantine(spark, output_dir).read().drop("batch_id")
        return FolderLog(f"{output_dir}/log").read_messages(spark), quarantined_df

    def run_keyword_ingestion(statuses, output_dir):
        ingest.ingest_keywords(
            statuses, terms, FolderLog(f"{output_dir}/log"), output_dir
        )
        return [FolderLog(f"{output_dir}/log").read_messages(spark)]

    def run_count_history(messages, output_dir):
        history = counts.write_count_history(messages, lexicon, output_dir)
        return [batch_history_totals(history).drop("n_batches")]

    def run_predictions(messages, output_dir):
        windows = classifier.stream_predictions(messages, model_path, output_dir)
        return windows, classifier.unreadable_messages(spark, output_dir).read().drop(
            "batch_id"
        )

    def run_naive_bayes(docs, output_dir):
        return [
            classifier.stream_naive_bayes(
                training(docs), stop_words, output_dir
            ).vocabulary.table
        ]

    def with_lexicon(job):
        return lambda stream, output_dir: [job(stream, lexicon, output_dir)]

    return {
        "feed": run_feed_ingestion,
        "keywords": run_keyword_ingestion,
        "by_arrival": run_count_history,
        "predictions": run_predictions,
        "naive_bayes": run_naive_bayes,
        "windows": with_lexicon(counts.stream_polarity),
        "running_totals": with_lexicon(counts.stream_running_totals),
        "sliding": with_lexicon(counts.stream_sliding_windows),
        "distinct": with_lexicon(counts.stream_distinct_statuses),
        "late": with_lexicon(lateness.stream_late_messages),
        "moods": with_lexicon(authors.stream_latest_moods),
        "sessions": with_lexicon(authors.stream_sessions),
        "retractions": with_lexicon(retractions.stream_retractions),
    }


@pytest.mark.parametrize(
    "job, name",
    [
        ("feed", "feed_lines"),
        ("keywords", "statuses"),
        ("by_arrival", "messages"),
        ("predictions", "messages"),
        ("naive_bayes", "labeled_posts"),
        ("windows", "messages"),
        ("running_totals", "messages"),
        ("sliding", "messages"),
        ("distinct", "statuses"),
        ("late", "messages"),
        ("moods", "statuses"),
        ("sessions", "statuses"),
        ("retractions", "feed_lines"),
    ],
)
def test_incremental_runs_with_crash_match_single_batch(
    spark, awkward_dir, jobs, tmp_path, job, name
):
    table = pq.read_table(table_path(awkward_dir, name))
    table = table.sort_by("msg_offset") if name == "messages" else table
    full_source = FileStreamSource(spark, tmp_path / "whole", name).deliver(table)
    expected = [
        collect_sorted_rows(result)
        for result in jobs[job](full_source.stream(), f"{tmp_path}/at-once")
    ]
    assert all(expected)

    source = FileStreamSource(spark, tmp_path / "cut", name)
    output_dir = f"{tmp_path}/in-steps"
    jobs[job](source.deliver(table[:150]).stream(), output_dir)
    original_rename = Location.rename

    def crash_after_writing(location, target):
        original_rename(location, target)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename", crash_after_writing)
        with pytest.raises(StreamingQueryException, match="power cut"):
            jobs[job](source.deliver(table[150:400]).stream(), output_dir)
    results = jobs[job](source.deliver(table[400:]).stream(), output_dir)
    assert [collect_sorted_rows(result) for result in results] == expected


def message(offset, second, text):
    return (offset, 0, "posts", at(second), None, text.encode())


def status(status_id, second, text):
    return (status_id, at(second), 1, text, "en", None, None)


def test_each_batch_is_previewed_and_recorded_separately(
    spark, lexicon, tmp_path, capsys
):
    source = FileStreamSource(spark, tmp_path / "in", "messages")
    source.deliver([message(0, 0, "good great")]).deliver([]).deliver(
        [message(1, 0, "good bad")]
    )
    history = counts.write_count_history(source.stream(), lexicon, f"{tmp_path}/out")
    assert collect_sorted_rows(history.select("batch_id", "polarity", "hits")) == [
        (0, "negative", 0),
        (0, "positive", 2),
        (2, "negative", 1),
        (2, "positive", 1),
    ]
    assert collect_sorted_rows(batch_history_totals(history)) == [
        ("negative", 2, 1, 2),
        ("positive", 2, 3, 2),
    ]
    chart = export_chart_series(spark, f"{tmp_path}/out", f"{tmp_path}/chart")
    assert collect_sorted_rows(chart) == [
        (0, 0, 2, 0, 2),
        (1, 1, 0, 0, 2),
        (2, 2, 1, 1, 2),
    ]
    stderr = " ".join(capsys.readouterr().err.split())
    assert "Batch 0 polarity n_messages hits positive 1 2" in stderr


@pytest.mark.parametrize("limit, n_statuses", [(None, 2), ("1 minute", 1)])
def test_watermark_drops_late_statuses(spark, lexicon, tmp_path, limit, n_statuses):
    source = FileStreamSource(spark, tmp_path / "in", "statuses")
    # Spark's watermark starts at the epoch, so the first status must be after it to be on time.
    for row in [
        status(1, 1, "good"),
        status(2, 600, ""),
        status(3, 601, ""),
        status(4, 2, ""),
    ]:
        source.deliver([row])
    output_dir = f"{tmp_path}/out"
    windows = counts.stream_distinct_statuses(
        source.stream(), lexicon, output_dir, lateness=limit
    )
    assert collect_sorted_rows(windows) == [
        (at(0), n_statuses, 1, 0),
        (at(600), 2, 0, 0),
    ]


def test_late_status_merges_two_sessions(spark, lexicon, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "statuses")

    def update_sessions(*rows):
        stream = source.deliver(list(rows)).stream()
        sessions_df = authors.stream_sessions(stream, lexicon, f"{tmp_path}/out")
        return collect_sorted_rows(
            sessions_df.select("first_ts", "last_ts", "n_statuses")
        )

    statuses = [
        status(1, 5, "good"),
        status(2, 1_205, "bad"),
        status(3, 1_805.000001, ""),
    ]
    assert len(update_sessions(*statuses)) == 3
    assert update_sessions(status(4, 605, "")) == [
        (at(5), at(1_205), 3),
        (statuses[2][1], statuses[2][1], 1),
    ]


def test_rejects_offset_regression(spark, lexicon, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "messages")
    source.deliver([message(5, 0, "")]).deliver([message(4, 0, "")])
    with pytest.raises(StreamingQueryException, match="goes back in shard 0"):
        lateness.stream_late_messages(source.stream(), lexicon, f"{tmp_path}/out")


def test_incremental_training_adds_and_removes_vocabulary_words(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "labeled_posts")
    all_rows = []
    no_stop_words = make_df(spark, "stop_words", [])

    def update_vocabulary(*docs):
        rows = [(0, "train", label, text) for label, text in docs]
        all_rows.extend(rows)
        stream = source.deliver(rows).stream()
        model = classifier.stream_naive_bayes(stream, no_stop_words, f"{tmp_path}/out")
        if model is not None:
            batch_model = fit_bernoulli_nb(
                make_df(spark, "labeled_posts", all_rows), no_stop_words
            )
            assert (model.bias, model.sizes) == (batch_model.bias, batch_model.sizes)
        return model and model.vocabulary.inline_words

    assert update_vocabulary(("pos", "early steady"), ("pos", "early steady")) is None
    assert update_vocabulary(("neg", "early steady")) == ["early", "steady"]
    assert update_vocabulary() == ["early", "steady"]
    assert update_vocabulary(("neg", "early")) == ["steady"]
    assert update_vocabulary(*[("pos", ""), ("neg", "")] * 300) == []
    assert update_vocabulary(("pos", "steady")) == ["steady"]


def test_timed_run_completes_in_flight_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "messages").deliver(
        [message(0, 0, "")]
    )
    batch_counts = []

    def process_slowly(batch_df, batch_id):
        time.sleep(2)
        batch_counts.append(batch_df.count())

    run_stream(
        source.stream(),
        str(tmp_path),
        process_slowly,
        RunOptions(follow=True, duration=1),
    )
    assert batch_counts == [1] and not spark.streams.active
    run_stream(source.stream(), str(tmp_path), process_slowly, RunOptions())
    assert batch_counts == [1]


def test_publish_failure_stops_ingestion(spark, awkward_dir, tmp_path, monkeypatch):
    def fail_write(log, messages, batch_name):
        raise OSError("log is full")

    monkeypatch.setattr(FolderLog, "write_messages", fail_write)
    with pytest.raises(StreamingQueryException, match="log is full"):
        ingest_feed(
            spark,
            table_path(awkward_dir, "feed_lines"),
            f"{tmp_path}/log",
            str(tmp_path),
        )


def test_producers_and_consumer_run_independently(spark, lexicon, tmp_path):
    log = FolderLog(f"{tmp_path}/log")

    def produce(producer, filename, text):
        record = {
            "id": 1,
            "ts": "1970-01-01T00:01Z",
            "text": text,
            "lang": "en",
            "lon": 0,
            "lat": 0,
        }
        (tmp_path / producer).mkdir(exist_ok=True)
        (tmp_path / producer / filename).write_text(json.dumps(record) + "\n\n")
        source_dir = f"{tmp_path}/{producer}"
        ingest_feed(
            spark, source_dir, log.path, f"{source_dir}-state", capture_format="text"
        )

    def count_hits():
        history = counts.stream_polarity(
            log.read_message_stream(spark), lexicon, f"{tmp_path}/out"
        )
        return dict(collect_sorted_rows(history.groupBy("polarity").sum("hits")))

    produce("north", "1.jsonl", "good")
    assert count_hits() == {"positive": 1, "negative": 0}
    produce("north", "2.jsonl", "great love")
    produce("south", "1.jsonl", "bad")
    assert count_hits() == {"positive": 3, "negative": 1}
    assert collect_sorted_rows(log.read_messages(spark).select("ts")) == [(at(60),)] * 3


def test_producer_with_new_checkpoint_is_not_treated_as_replay(
    spark, awkward_dir, tmp_path
):
    log = FolderLog(f"{tmp_path}/log")
    state_dir = tmp_path / "state"
    message_counts = []
    for run_name in ("first", "second"):
        ingest_feed(
            spark, table_path(awkward_dir, "feed_lines"), log.path, str(state_dir)
        )
        state_dir.rename(tmp_path / run_name)
        message_counts.append(log.read_messages(spark).count())
    assert message_counts[1] == 2 * message_counts[0] > 0


def make_feed_line(status_id, second, text, lang="en"):
    fields = {"id": status_id, "ts": at(second).isoformat(), "text": text, "lang": lang}
    return json.dumps({**fields, "lon": 0, "lat": 0})


def test_short_duration_run_commits_at_least_one_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "messages")
    commit_counts = []
    for offset in range(3):
        source.deliver([message(offset, 0, "")])
    for _ in range(3):
        options = RunOptions(duration=0.01)
        run_stream(
            source.stream(), str(tmp_path), lambda *args: time.sleep(1.5), options
        )
        commit_counts.append(len(list(tmp_path.glob("checkpoint/commits/[0-9]"))))
    assert commit_counts[0] < 3 and all(
        n > run_index for run_index, n in enumerate(commit_counts)
    )


def test_file_backlog_is_batched_by_byte_limit(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path / "in", "messages")
    batches = []
    for offset in range(5):
        source.deliver([message(offset, 0, "")])
    max_batch_bytes = 2.5 * (source.folder / "0.parquet").stat().st_size
    bytes_per_core = int(max_batch_bytes / spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", bytes_per_core)
    stream = (
        FolderLog(str(source.folder)).read_message_stream(spark).select("msg_offset")
    )
    run_stream(
        stream,
        str(tmp_path),
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
        RunOptions(),
    )
    assert batches == [[(0,), (1,)], [(2,), (3,)], [(4,)]]


def test_preview_shows_batch_totals_across_windows(spark, lexicon, tmp_path, capsys):
    source = FileStreamSource(spark, tmp_path / "in", "messages")
    source.deliver([message(n, 10 * n, "good great bad") for n in range(8)])
    counts.stream_polarity(source.stream(), lexicon, f"{tmp_path}/out")
    stderr = " ".join(capsys.readouterr().err.split())
    assert "Batch 0 n_messages polarity hits 8 positive 16 8 negative 8" in stderr
    assert "and 6 more rows" in stderr


def test_stream_resumes_from_backfilled_history(spark, lexicon, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "messages")
    output_dir = f"{tmp_path}/out"
    revised_lexicon = Lexicon(
        make_df(spark, "lexicon", [("good", "positive"), ("bad", "negative")])
    )
    source.deliver(
        [message(0, 0, "mixed"), message(1, 1, "mixed"), message(2, 50, "bad")]
    )
    counts.stream_polarity(source.stream(), lexicon, output_dir)
    # The backfill counts this message before the stream has consumed it.
    source.deliver([message(3, 51, "bad")])
    backfill_history(
        FolderLog(str(source.folder)).read_messages(spark), revised_lexicon, output_dir
    )
    source.deliver([message(4, 2, "good")])
    resumed_df = counts.stream_polarity(source.stream(), revised_lexicon, output_dir)
    assert collect_sorted_rows(resumed_df) == [
        (at(0), "negative", 3, 0, 2),
        (at(0), "positive", 3, 1, 2),
        (at(50), "negative", 2, 2, 1),
        (at(50), "positive", 2, 0, 0),
    ]
    recomputed_df = counts.stream_polarity(
        source.stream(), revised_lexicon, f"{tmp_path}/fresh"
    )
    assert collect_sorted_rows(resumed_df.drop("hits_before")) == collect_sorted_rows(
        recomputed_df.drop("hits_before")
    )


@pytest.mark.parametrize("capture_format", ["parquet", "text"])
def test_detects_late_messages_in_ingested_log(
    spark, lexicon, tmp_path, capture_format
):
    source = FileStreamSource(spark, tmp_path / "in", "feed_lines")
    log = FolderLog(f"{tmp_path}/log")
    for line_id, second in enumerate([1_000, 0]):
        line = make_feed_line(line_id, second, "good")
        if capture_format == "text":
            (source.folder / f"{line_id}.jsonl").write_text(line)
        else:
            source.deliver([(line_id, at(second), line)])
        options = {"capture_format": capture_format, "shard": 3}
        ingest_feed(spark, str(source.folder), log.path, f"{tmp_path}/state", **options)
    late_df = lateness.stream_late_messages(
        log.read_message_stream(spark), lexicon, f"{tmp_path}/out"
    )
    assert collect_sorted_rows(late_df) == [(3, 1, at(0), 1_000_000_000, 1, 0)]


def test_rejects_message_with_null_offset(spark, lexicon, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "messages").deliver(
        [message(None, 0, "")]
    )
    with pytest.raises(StreamingQueryException, match="without a shard or an offset"):
        lateness.stream_late_messages(source.stream(), lexicon, f"{tmp_path}/out")


def test_detects_whether_files_arrive_in_offset_order(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "messages")
    results = []
    for offsets in ([3, 1], [4, 9], [5]):
        source.deliver([message(offset, 0, "") for offset in offsets])
        results.append(
            lateness.arrives_in_offset_order(spark.read.parquet(str(source.folder)))
        )
    assert results == [True, True, False]


def test_late_message_detection_does_not_shuffle_payloads(
    spark, lexicon, tmp_path, monkeypatch, capsys
):
    original_append = BatchLog.append
    monkeypatch.setattr(
        BatchLog,
        "append",
        lambda log, df, batch_id: df.explain("formatted")
        or original_append(log, df, batch_id),
    )
    source = FileStreamSource(spark, tmp_path / "in", "messages").deliver(
        [message(0, 0, "good")]
    )
    lateness.stream_late_messages(source.stream(), lexicon, f"{tmp_path}/out")
    exchange_inputs = re.findall(r"Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "msg_value" in columns for columns in exchange_inputs
    )


def test_deletes_and_redelivered_statuses_update_stored_counts(
    spark, lexicon, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", "feed_lines")

    def update_windows(lines):
        stream = source.deliver(
            [(line_id, at(0), line) for line_id, line in lines.items()]
        ).stream()
        return collect_sorted_rows(
            retractions.stream_retractions(stream, lexicon, f"{tmp_path}/out")
        )

    first_batch = {
        1: make_feed_line(1, 0, "good bad"),
        5: make_feed_line(2, 10, "good"),
        6: '{"delete":{"id":3}}',
    }
    assert update_windows(first_batch) == [(at(0), 1, 0, 1, 1), (at(10), 1, 0, 1, 0)]
    second_batch = {
        7: '{"delete":{"id":1}}',
        4: make_feed_line(2, 30, "bad"),
        8: make_feed_line(3, 20, "good"),
    }
    retracted_counts = (0, 1, 0, 0)
    assert update_windows(second_batch) == [
        (at(0), *retracted_counts),
        (at(10), 1, 0, 1, 0),
        (at(20), *retracted_counts),
    ]
    third_batch = {
        9: make_feed_line(2, 10, "good", "fr"),
        10: '{"delete":{"id":1}}',
        11: make_feed_line(3, 0, ""),
    }
    assert update_windows(third_batch) == [(at(0), 0, 2, 0, 0)]


def test_catch_up_drains_backlog_across_restarts_and_crashes(
    spark, lexicon, tmp_path, capsys
):
    source = FileStreamSource(spark, tmp_path / "in", "messages")
    source.deliver([message(offset, 0, "good") for offset in (70_000, 2, 9, 4, -5, 10)])
    source.deliver(
        [(0, 1, "posts", None, None, b"bad"), (5, 0, "other", None, None, b"bad")]
    )

    def run_catch_up(duration):
        source_dir = str(source.folder)
        output_dir = f"{tmp_path}/out"
        return collect_sorted_rows(
            catch_up(
                spark, source_dir, lexicon, output_dir, 2, "posts", {0: 2}, duration
            )
        )

    first_batch = [(0, 0, 2, 4, 2, 2, 0), (0, 1, 0, 0, 1, 0, 1)]
    assert run_catch_up(duration=0) == first_batch
    stderr = " ".join(capsys.readouterr().err.split())
    assert "3 positive 2 3 negative 1 Backlog left: 3 messages" in stderr
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "rename", lambda *paths: 1 / 0)
        run_catch_up(duration=None)
    assert run_catch_up(None) == [
        *first_batch,
        (1, 0, 9, 10, 2, 2, 0),
        (2, 0, 70_000, 70_000, 1, 1, 0),
    ]
