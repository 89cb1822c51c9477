"""Tests for the column expression helpers."""

import math
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmill.functions.instants import (
    floor_divide,
    parse_zoned_timestamp,
    period_start,
    utc_day,
)
from moodmill.functions.literals import elements_in
from moodmill.functions.polarity import log_loss, probability
from moodmill.functions.text import ascii_text, tokenize_document, tokenize_message
from moodmill.functions.vectors import binary_vector
from tests import plain
from tests.handmade import at, make_df

EDGE_CASE_CHARACTERS = "aB É\t\n\x0b\x0c\r\x1c\x85\xa0İ\N{KELVIN SIGN}😀\0'"
EDGE_CASE_TEXT = st.text(st.sampled_from(EDGE_CASE_CHARACTERS)) | st.text()
EDGE_CASE_BYTES = st.lists(
    st.sampled_from(b"aB \t\x80\xc3\xe2\xed\xa0\xf0\x9f\xff")
).map(bytes)
few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def evaluate(spark, func, data_type, values, *args):
    """Apply ``func`` to a column of ``values``, passing any extra ``args``, and return a list."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(func(df.x, *args).alias("y")).toArrow()["y"].to_pylist()


@few_examples
@given(
    st.lists(
        EDGE_CASE_BYTES | st.binary() | EDGE_CASE_TEXT.map(str.encode), min_size=20
    )
)
@example([b"", "go😀od 😀 GOOD".encode(), b"\xf0\x9f a", b"good\nbad, bad"])
def test_only_non_ascii_bytes_are_stripped_from_messages(spark, values):
    expected = [
        bytes(byte for byte in value if byte < 128).decode() for value in values
    ]
    assert evaluate(spark, ascii_text, "binary", values) == expected
    tokens = evaluate(spark, tokenize_message, "binary", [*values, None])
    assert tokens == [*map(plain.message_tokens, values), []]


@few_examples
@given(st.lists(EDGE_CASE_TEXT, min_size=20))
def test_documents_are_tokenized_and_lowercased_as_bytes(spark, texts):
    tokens = evaluate(spark, tokenize_document, "string", texts)
    assert tokens == [plain.document_tokens(text) for text in texts]


def test_token_length_is_in_bytes_and_only_ascii_is_lowercased(spark):
    tokens = evaluate(spark, tokenize_document, "string", ["ÉA ab The", "", None])
    assert tokens == [["Éa", "the"], [], []]


@few_examples
@given(st.sets(EDGE_CASE_TEXT))
@example({"it's", "a\\b", "${spark.master}", "--", "`", ""})
def test_elements_in_handles_arbitrary_string_literals(spark, words):
    df = spark.createDataFrame([([*sorted(words), "not listed"],)], "x array<string>")
    assert df.select(elements_in("x", words)).first()[0] == sorted(words)


def test_parse_zoned_timestamp(spark):
    expected = {
        "1970-01-01T00:00:01.5Z": at(1.5),
        "1970-01-01T05:30:00+05:30": at(0),
        "1970-01-01T00:00:00-0100": at(3_600),
        "1970-01-01T02:00:00,25+02": at(0.25),
        "1970-01-01T00:01Z": at(60),
        "19700101T000102Z": at(62),
        "1970-01-01T00:00:00.000001999Z": at(0.000001),
        "1970-01-01T00:00:00": None,
        "1970-01-01": None,
        "1970-02-30T00:00:00Z": None,
        "1970-01-01T00:00:00Z\n": None,
        "1970-01-01T00:00:00 UTC": None,
        "now": None,
    }
    assert evaluate(spark, parse_zoned_timestamp, "string", expected) == list(
        expected.values()
    )


def test_periods_are_epoch_aligned_before_and_after_1970(spark):
    timestamps = [at(-0.000001), at(0), at(3_599.999999), at(86_399)]
    hours = evaluate(spark, period_start, "timestamp", timestamps, 3_600)
    assert hours == [at(-3_600), at(0), at(0), at(82_800)]
    days = evaluate(spark, utc_day, "timestamp", timestamps)
    assert days == [date(1969, 12, 31)] + [date(1970, 1, 1)] * 3


def test_floor_division_is_exact_beyond_double_precision(spark):
    numbers = [2**62 + 6, -(2**62) - 6, -1, 0]
    assert evaluate(spark, floor_divide, "long", numbers, 7) == [
        n // 7 for n in numbers
    ]


def test_probability_and_log_loss_are_finite_for_extreme_log_odds(spark):
    log_odds = [-5_000.0, 0.0, 5_000.0]
    assert evaluate(spark, probability, "double", log_odds) == [0, 0.5, 1]
    losses = evaluate(spark, log_loss, "double", log_odds, F.lit("pos"))
    assert losses == pytest.approx([5_000, math.log(2), 0])


def test_binary_vectors(spark):
    indices = spark.createDataFrame([([0, 2],), ([],)], "x array<int>")
    vectors = indices.select(binary_vector(indices.x, 3)).collect()
    assert [list(row[0].toArray()) for row in vectors] == [[1, 0, 1], [0, 0, 0]]
