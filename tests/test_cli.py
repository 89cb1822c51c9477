"""End-to-end tests that run the jobs through the CLI."""

import pytest

from moodmill import cli
from moodmill.jobs.archive import StatusArchive
from moodmill.plans import feed, live, messages
from moodmill.sources.tables import table_path
from moodmill.streaming.counts import count_history
from tests.comparison import assert_matches_sql
from tests.handmade import read_rows, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *args, output):
        cli.main([job, *map(str, args), "--output", f"{tmp_path}/{output}"], spark)
        return f"{tmp_path}/{output}"

    return run_job


@pytest.fixture
def word_lists(awkward_dir, tmp_path):
    for entry in read_rows(awkward_dir, "lexicon"):
        with open(tmp_path / entry["polarity"], "ab") as file:
            file.write(f"{entry['word']}\n".encode())
    return ["--positive", tmp_path / "positive", "--negative", tmp_path / "negative"]


def test_count_then_chart(spark, run, awkward_dir, word_lists):
    counts_dir = run(
        "count", table_path(awkward_dir, "messages"), *word_lists, output="counted"
    )
    chart_df = spark.read.parquet(run("chart", counts_dir, output="chart"))
    assert_matches_sql(chart_df, awkward_dir, messages.CHART_SERIES_SQL)


def test_arrival_and_backfill_totals_match_after_ingest(
    spark, run, awkward_dir, word_lists, tmp_path
):
    log_dir = tmp_path / "log"
    topic_args = ["--topic", "german"]
    filter_args = ["--languages", "de", "--box", -1, -90, 90, 90]
    run(
        "ingest",
        table_path(awkward_dir, "feed_lines"),
        log_dir,
        *filter_args,
        *topic_args,
        output="producer",
    )
    arrival_dir = run(
        "count", log_dir, *word_lists, *topic_args, "--by-arrival", output="by-arrival"
    )
    backfill_dir = run(
        "backfill", log_dir, *word_lists, *topic_args, output="backfilled"
    )
    history_dfs = (
        spark.read.parquet(f"{arrival_dir}/batches"),
        count_history(spark, backfill_dir).read(),
    )
    totals = [
        collect_sorted_rows(df.groupBy("polarity").sum("n_messages", "hits"))
        for df in history_dfs
    ]
    assert totals[0] and totals[0] == totals[1]


def test_merge_is_idempotent(spark, run, awkward_dir):
    feed_path, statuses_path = (
        table_path(awkward_dir, name) for name in ("feed_lines", "statuses")
    )
    for _ in range(2):
        output_dir = run(
            "merge",
            feed_path,
            "--start-from",
            statuses_path,
            "--compact",
            output="archive",
        )
    assert_matches_sql(
        StatusArchive(spark, output_dir).read(), awkward_dir, feed.MERGED_ARCHIVE_SQL
    )


def test_runs_report_by_name(spark, run, awkward_dir):
    output_dir = run("report", "polarity_totals", awkward_dir, output="totals")
    assert_matches_sql(
        spark.read.parquet(output_dir), awkward_dir, messages.TOPIC_TOTALS_SQL
    )


@pytest.mark.parametrize(
    "name, sql",
    [
        ("stream_running_totals", live.RUNNING_TOTALS_SQL),
        ("backfill_polarity_history", messages.CORRECTED_HISTORY_SQL),
    ],
    ids=["stream", "backfill"],
)
def test_report_resumes_from_persisted_state(
    spark, run, awkward_dir, tmp_path, name, sql
):
    versions = []
    for attempt in ("first", "second"):
        output_dir = run(
            "report", name, awkward_dir, "--keep", tmp_path / "kept", output=attempt
        )
        versions.append(sorted(tmp_path.glob("kept/*/version=*")))
    assert versions[0] and versions[0] == versions[1]
    assert_matches_sql(spark.read.parquet(output_dir), awkward_dir, sql)


def test_catch_up_from_starting_offsets(spark, awkward_dir, tmp_path):
    (tmp_path / "words.txt").write_text("good\n")
    lexicon_args = [
        "--positive",
        f"{tmp_path}/words.txt",
        "--negative",
        f"{tmp_path}/words.txt",
    ]
    job_args = [
        "--rate-limit",
        "10000",
        "--start",
        "0",
        "100",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(
        ["catch-up", table_path(awkward_dir, "messages"), *lexicon_args, *job_args],
        spark,
    )
    posts = [
        row for row in read_rows(awkward_dir, "messages") if row["topic"] == "posts"
    ]
    expected_count = sum(
        row["shard_id"] != 0 or row["msg_offset"] >= 100 for row in posts
    )
    ledger_df = spark.read.parquet(f"{tmp_path}/out/ledger")
    assert collect_sorted_rows(ledger_df.groupBy("batch_id").sum("n_messages")) == [
        (0, expected_count)
    ]
