"""Tests for lexicon scoring and the count history and chart series derived from it."""

from pathlib import Path

import pytest

from moodmill.jobs.counting import backfill_history, export_chart_series
from moodmill.operators.lexicon import (
    Lexicon,
    polarity_totals,
    score_lexicon,
    unambiguous_entries,
)
from moodmill.operators.series import find_spikes
from tests.handmade import at, make_df, collect_sorted_rows

POSITIVE_WORDS = ["good", "great", "love", "good", "mixed", "Top-Notch", ""]
NEGATIVE_WORDS = ["bad", "hate", "mixed"]
# Each case is (second, text, expected hits, expected hits with keep_empty=True).
CASES = [
    (0, "Good good GREAT day", (2, 0), (2, 0)),
    (4, "bad, very bad", (0, 1), (0, 1)),
    (9, "love  hate", (1, 1), (2, 2)),
    (10, "go😀od 😀 mixed", (2, 1), (3, 2)),
    (15, "good\nbad", (0, 0), (0, 0)),
    (30, "Top-Notch", (0, 0), (0, 0)),
    (31, "", (0, 0), (1, 1)),
    (32, None, (0, 0), (0, 0)),
]


@pytest.fixture
def lines(spark):
    entries = [(word, "positive") for word in POSITIVE_WORDS] + [
        (word, "negative") for word in NEGATIVE_WORDS
    ]
    return make_df(spark, "lexicon", entries)


def make_messages_df(spark, cases):
    return make_df(
        spark,
        "ts timestamp, msg_value string",
        [(at(s), text) for s, text, *_ in cases],
    )


def list_files(directory):
    return sorted(Path(directory).rglob("*"))


@pytest.mark.parametrize("keep_empty", [False, True])
def test_counts_lexicon_hits_per_message(spark, lines, any_table_size, keep_empty):
    scored_df = score_lexicon(
        make_messages_df(spark, CASES), Lexicon(lines, keep_empty), "msg_value"
    )
    expected = [(at(second), *hits[keep_empty]) for second, _, *hits in CASES]
    assert (
        collect_sorted_rows(scored_df.select("ts", "positive", "negative")) == expected
    )


def test_totals_are_zero_for_empty_input(spark, lines):
    scored_df = score_lexicon(make_messages_df(spark, []), Lexicon(lines), "msg_value")
    assert collect_sorted_rows(polarity_totals(scored_df)) == [
        (0, "negative", 0),
        (0, "positive", 0),
    ]


def test_chart_series_zero_fills_empty_windows(spark, lines, tmp_path):
    backfill_history(make_messages_df(spark, CASES), Lexicon(lines), str(tmp_path))
    assert collect_sorted_rows(
        export_chart_series(spark, str(tmp_path), f"{tmp_path}/chart")
    ) == [
        (0, at(0), 3, 2, 3),
        (1, at(10), 2, 1, 3),
        (2, at(20), 0, 0, 3),
        (3, at(30), 0, 0, 3),
    ]


def test_backfill_retains_original_counts_and_is_idempotent(spark, lines, tmp_path):
    messages_df = make_messages_df(spark, CASES)
    output_dir = str(tmp_path)
    backfill_history(messages_df, Lexicon(lines), output_dir)
    revised_lexicon = Lexicon(unambiguous_entries(lines))
    corrected_df = backfill_history(messages_df, revised_lexicon, output_dir)
    assert collect_sorted_rows(corrected_df.filter("hits_before IS NOT NULL")) == [
        (at(10), "negative", 2, 0, 1),
        (at(10), "positive", 2, 1, 2),
    ]
    files_before = list_files(output_dir)
    assert collect_sorted_rows(
        backfill_history(messages_df, revised_lexicon, output_dir)
    ) == collect_sorted_rows(corrected_df)
    assert list_files(output_dir) == files_before


def test_backfill_adds_missing_windows(spark, lines, tmp_path):
    lexicon = Lexicon(lines)
    backfill_history(make_messages_df(spark, CASES[:3]), lexicon, f"{tmp_path}/grown")
    incremental_df = backfill_history(
        make_messages_df(spark, CASES), lexicon, f"{tmp_path}/grown"
    )
    full_load_df = backfill_history(
        make_messages_df(spark, CASES), lexicon, f"{tmp_path}/at-once"
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(full_load_df)


def test_spike_must_exceed_three_times_baseline(spark, lines):
    baseline_messages = [(0, "mixed")] * 50
    spike_messages = [(1_800, "mixed")] * 5 + [(1_859, "good")]
    spikes_df = find_spikes(
        make_messages_df(spark, baseline_messages + spike_messages), Lexicon(lines)
    )
    assert collect_sorted_rows(spikes_df) == [(at(1_800), "positive", 6, 50 / 30)]
