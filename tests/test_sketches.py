"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from moodmill.operators.feed import holds_status, parse_feed
from moodmill.plans.features import approx_vocabulary_size
from moodmill.plans.feed import approx_feed_delay_quantiles
from moodmill.plans.messages import approx_frequent_tokens
from moodmill.plans.statuses import approx_distinct_authors
from moodmill.sources.tables import read_table
from tests import plain
from tests.handmade import (
    read_english_statuses,
    read_rows,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def truncate_to_hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def read_lexicon_entries(data_dir):
    return {(row["word"], row["polarity"]) for row in read_rows(data_dir, "lexicon")}


def test_distinct_authors(spark, data_dir):
    entries = read_lexicon_entries(data_dir)
    authors = defaultdict(set)
    for status in read_english_statuses(data_dir):
        authors[
            truncate_to_hour(status["ts"]), plain.mood(status["text"], entries)
        ].add(status["user_id"])
    estimates = collect_sorted_rows(approx_distinct_authors(spark, data_dir))
    cumulative_authors = defaultdict(set)
    assert [row[:2] for row in estimates] == sorted(authors)
    for hour, mood, hourly_count, cumulative_count in estimates:
        cumulative_authors[mood] |= authors[hour, mood]
        assert hourly_count == pytest.approx(len(authors[hour, mood]), rel=0.02)
        assert cumulative_count == pytest.approx(
            len(cumulative_authors[mood]), rel=0.02
        )


def test_vocabulary_sizes(spark, data_dir):
    tokens = {
        name: [
            t
            for doc in read_rows(data_dir, name)
            for t in plain.document_tokens(doc["text"])
        ]
        for name in ("reviews", "labeled_posts")
    }
    tokens["both"] = tokens["reviews"] + tokens["labeled_posts"]
    assert collect_sorted_rows(approx_vocabulary_size(spark, data_dir)) == [
        (name, len(corpus_tokens), pytest.approx(len(set(corpus_tokens)), rel=0.02))
        for name, corpus_tokens in sorted(tokens.items())
    ]


def test_vocabulary_sizes_without_tokens(spark, tmp_path):
    data_dir = write_tables(tmp_path, reviews=[(1, "test", "pos", "a b")])
    sizes = collect_sorted_rows(approx_vocabulary_size(spark, data_dir))
    assert sizes == [("both", 0, 0), ("labeled_posts", 0, 0), ("reviews", 0, 0)]


def test_delay_quantiles(spark, data_dir):
    parsed_df = parse_feed(read_table(spark, data_dir, "feed_lines")).filter(
        holds_status()
    )
    delays_by_hour = defaultdict(list)
    for received_at, ts in collect_sorted_rows(parsed_df.select("received_at", "ts")):
        delays_by_hour[truncate_to_hour(received_at)].append(
            (received_at - ts) // timedelta(microseconds=1)
        )
    estimates = collect_sorted_rows(approx_feed_delay_quantiles(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(delays_by_hour)
    for hour, n, *quantiles, max_delay in estimates:
        delays = sorted(delays_by_hour[hour])
        assert (n, max_delay) == (len(delays), delays[-1])
        for q, delay in zip([0.5, 0.95, 0.99], quantiles):
            rank_tolerance = 0.001 * n + 1
            assert delay in delays
            lowest_rank = bisect_left(delays, delay) + 1
            highest_rank = bisect_right(delays, delay)
            assert (
                lowest_rank - rank_tolerance <= q * n <= highest_rank + rank_tolerance
            )


def check_frequent_tokens(spark, data_dir):
    entries = read_lexicon_entries(data_dir)
    message_counts = Counter()
    token_counts = Counter()
    stop_words = {row["word"] for row in read_rows(data_dir, "stop_words")}
    for message in read_rows(data_dir, "messages"):
        if message["topic"] == "posts":
            mood = plain.mood(message["msg_value"], entries)
            message_counts[mood] += 1
            tokens = set(plain.message_tokens(message["msg_value"])) - stop_words
            token_counts.update((mood, token) for token in tokens)
    estimates = collect_sorted_rows(approx_frequent_tokens(spark, data_dir))
    assert {row[:2] for row in estimates} >= {
        k for k, n in token_counts.items() if 100 * n >= message_counts[k[0]]
    }
    for mood, token, n_messages, estimate in estimates:
        assert n_messages == message_counts[mood]
        assert token_counts[mood, token] >= 0.008 * n_messages
        assert 0 <= token_counts[mood, token] - estimate <= 0.002 * n_messages


def test_frequent_tokens(spark, data_dir):
    check_frequent_tokens(spark, data_dir)


def test_token_at_global_frequency_threshold_is_reported(spark, tmp_path):
    texts = [b"edge"] * 200 + [b"rare%d" % i for i in range(19_800)]
    random.Random(4).shuffle(texts)
    rows = [(offset, 0, "posts", None, None, text) for offset, text in enumerate(texts)]
    check_frequent_tokens(spark, write_tables(tmp_path, messages=rows))
