"""Tests for parsing the raw feed and merging it into the archive. Malformed lines are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moodmill.jobs.archive import StatusArchive
from moodmill.jobs.feed import split_capture
from moodmill.operators.feed import line_outcome, parse_feed
from moodmill.operators.geo import Box
from moodmill.operators.outages import outage_report
from moodmill.sources.feed_capture import read_statuses
from tests.handmade import at, make_df, collect_sorted_rows


def status(**overrides):
    fields = dict(id=1, ts="1970-01-01T00:00:00Z", text="hi", lang="en", lon=2, lat=4.5)
    return json.dumps({**fields, **overrides})


def capture(spark, payloads, received=0):
    return make_df(
        spark,
        "feed_lines",
        [(i, at(received), line) for i, line in enumerate(payloads)],
    )


def collect_outcomes(spark, payloads, *filters):
    outcomes_df = parse_feed(capture(spark, payloads)).select(
        "payload", line_outcome(*filters)
    )
    return dict(collect_sorted_rows(outcomes_df))


def test_every_line_has_an_outcome(spark):
    expected = {
        status(): "published",
        f" {status(text='')}\r": "published",
        status(lon=180, lat=-90): "published",
        status(delete={"id": 1}): "published",
        status(lang="EN"): "other_language",
        status(lang=None, client={"lang": "en"}): "other_language",
        status(lon="2"): "unlocated",
        status(lon="NaN"): "unlocated",
        status(lat=[1]): "unlocated",
        status(lat=90.001): "outside_box",
        status(lon=1e300): "outside_box",
        "": "blank",
        " \t\x0b\x0c\r": "blank",
        '{"delete":{"id":1}}': "notice",
        '{"limit":null}': "notice",
        status(id="1", error=503): "notice",
        '{"client":{"delete":1}}': "malformed",
        '{"error":1} and more': "malformed",
        "\xa0": "malformed",
        status(id=1.0): "malformed",
        status(id=2**63): "malformed",
        status(text=5): "malformed",
        status(ts="1970-01-01T00:00:00"): "malformed",
        status(lon=float("nan")): "malformed",
        status(lang="\\").replace("\\\\", "\\x"): "malformed",
        status().replace('"', "'"): "malformed",
        status()[:-1]: "malformed",
        status()[:-1] + ",}": "malformed",
        status() + status(): "malformed",
        f"{status()},{status()}": "malformed",
        f"{status()},{status()}]": "malformed",
        f"[{status()}]": "malformed",
        "null": "malformed",
    }
    assert collect_outcomes(spark, expected) == expected


def test_languages_and_bounding_box_are_configurable(spark):
    expected = {
        status(lang="fr"): "published",
        status(): "other_language",
        status(lang="de", lon=-1): "outside_box",
    }
    assert collect_outcomes(spark, expected, ["de", "fr"], Box(0, 0, 2, 5)) == expected


def test_statuses_are_read_from_json_lines(spark, tmp_path):
    (tmp_path / "feed.jsonl").write_text(
        f"{status(text='a😀\nb', user_id=True)}\n\n{{\n"
    )
    statuses = read_statuses(spark, str(tmp_path))
    assert collect_sorted_rows(statuses) == [(1, at(0), None, "a😀\nb", "en", 2.0, 4.5)]


def test_split_capture_partitions_by_day_and_quarantines_invalid_lines(spark, tmp_path):
    payloads = [status(), status(ts="1970-01-01T00:30:00+01:00"), " ", status()[:9]]
    statuses, quarantine = split_capture(capture(spark, payloads), f"{tmp_path}/split")
    assert collect_sorted_rows(statuses.select("line_id")) == [(0,), (1,)]
    assert collect_sorted_rows(quarantine) == [
        (2, at(0), " ", "blank"),
        (3, at(0), payloads[3], "malformed"),
    ]
    days = sorted(day.name for day in (tmp_path / "split/table=statuses").iterdir())
    assert days == ["day=1969-12-31", "day=1970-01-01"]


@pytest.fixture
def new_archive(spark, tmp_path_factory):
    def create_archive():
        archive_dir = tmp_path_factory.mktemp("archive")
        archive = StatusArchive(spark, str(archive_dir))
        initial_rows = [(i, at(0), 9, "old", "en", 1.0, 1.0) for i in (1, 1, 2, 3)]
        archive.start_from(make_df(spark, "statuses", initial_rows))
        return archive, archive_dir

    return create_archive


def texts(archive):
    return collect_sorted_rows(archive.read().select("status_id", "text", "origin"))


def test_merge_is_order_independent_and_idempotent(spark, new_archive):
    earlier = capture(
        spark, ['{"delete":{"id":2}}', status(text="first"), status(id=4)]
    )
    later = capture(
        spark, [status(text="second"), status(id=2, text="back")], received=60
    )
    for captures in ([(earlier, 0), (later, 1)], [(later, 1), (earlier, 0)]):
        archive, archive_dir = new_archive()
        for lines, capture_number in captures:
            archive.merge(lines, capture_number)
        paths_before = sorted(Path(archive_dir).rglob("*"))
        archive.merge(earlier)
        assert sorted(Path(archive_dir).rglob("*")) == paths_before
        assert texts(archive) == [
            (1, "second", "feed"),
            (3, "old", "archive"),
            (4, "hi", "feed"),
        ]


def test_failed_merge_leaves_archive_readable_and_can_be_retried(spark, new_archive):
    archive, _ = new_archive()
    before = texts(archive)
    lines = capture(spark, [status(), status(id=4)]).repartition(2)
    failing_payload = F.when(F.col("line_id") == 1, F.raise_error("lost")).otherwise(
        F.col("payload")
    )
    with pytest.raises(PySparkException):
        archive.merge(lines.withColumn("payload", failing_payload))
    assert texts(archive) == before
    archive.merge(lines)
    assert texts(archive) == [(1, "hi", "feed"), *before[1:], (4, "hi", "feed")]


def test_merging_in_batches_matches_single_merge(spark, new_archive):
    # The second line was received before the first.
    lines = [(1, at(9), status(text="first")), (2, at(5), status(text="second"))]
    for batches in ([lines], [lines[:1], lines], [lines[1:], lines[:1]]):
        archive, _ = new_archive()
        for batch in batches:
            archive.merge(make_df(spark, "feed_lines", batch))
        assert texts(archive)[0] == (1, "second", "feed")


def test_outage_report_detects_gaps_and_delayed_statuses(spark):
    def make_status_at(seconds):
        return status(ts=at(seconds).isoformat(), lang="fr")

    arrivals = [
        (-1, ""),
        (9, "{"),
        (19.5, make_status_at(19.5)),
        (25, make_status_at(19)),
        (61, ""),
    ]
    arrivals += [
        (61, make_status_at(-500)),
        (70, make_status_at(-500)),
        (200, make_status_at(201)),
    ]
    lines = make_df(
        spark, "feed_lines", [(-i, at(s), line) for i, (s, line) in enumerate(arrivals)]
    )
    assert collect_sorted_rows(outage_report(lines)) == [
        (at(9), at(19.5), 0, 3, at(70)),
        (at(25), at(61), 3, 2, at(70)),
        (at(70), at(200), 12, 0, None),
    ]
