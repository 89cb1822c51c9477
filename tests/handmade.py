"""Small input tables for tests. All text, including malformed text, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodmill.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

# A corpus small enough to verify by hand. Its feature words are "dull", "film" and "great".
SAMPLE_REVIEWS = [
    ("train", "pos", "great film great cast"),
    ("train", "pos", "the great plot"),
    ("train", "pos", "GREAT fun but dull"),
    ("train", "pos", "superb film"),
    ("train", "neg", "dull film"),
    ("train", "neg", "the dull plot is awful"),
    ("train", "neg", "dull but great"),
    ("test", "pos", "great film"),
    ("test", "pos", "superb"),
    ("test", "pos", "dull start"),
    ("test", "neg", "dull dull"),
    ("test", "neg", "not great"),
]

POSITIVE_WORDS = [
    "good",
    "great",
    "love",
    "it's",
    "${home}",
    "back\\slash",
    "mixed",
    "tab\tword",
]
NEGATIVE_WORDS = ["bad", "hate", "dull", "50%", '"no"', "mixed", "cr\r"]
OTHER_TOKENS = [
    *["the", "and", "film", "plot", "day", "GOOD", "Bad", "good!", "a", "is", ""],
    *[
        "#one",
        "#Two",
        "#3_x",
        "#",
        "#no!",
        "éa",
        "Éa",
        "ÉA",
        "go😀od",
        "😀",
        "\uffee",
        "x\xa0y",
    ],
]
SEPARATORS = [" "] * 12 + ["  ", "\t", "\r", "\x0b", "\x0c", "\x1c", "\u2028"]
COORDINATES = [0, -0.5, 0.5, 1, 8, 48.85, -90, 90, 180, -180, 200, math.inf, math.nan]


def at(seconds):
    """Return the UTC datetime ``seconds`` after the Unix epoch."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples and a DDL schema string like those in ``SCHEMAS``."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table(
        {n: pa.array(c, ARROW_TYPES[t]) for (n, t), c in zip(fields, columns)}
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def collect_sorted_rows(df):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_rows(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_english_statuses(data_dir):
    """Read the English statuses in ``data_dir`` as dictionaries, deduplicated by ID."""
    by_id = {status["status_id"]: status for status in read_rows(data_dir, "statuses")}
    return [status for status in by_id.values() if status["lang"] == "en"]


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def _random_text(rng, bias_words=None, breaks=SEPARATORS):
    pool = (
        POSITIVE_WORDS
        + NEGATIVE_WORDS
        + OTHER_TOKENS
        + 3 * (bias_words or rng.choice([POSITIVE_WORDS, NEGATIVE_WORDS]))
    )
    parts = [rng.choice(choices) for choices in [breaks, pool] * rng.randrange(9)]
    return "".join(parts[1:])


def _random_post(rng):
    return (
        None if rng.random() < 0.04 else _random_text(rng, breaks=[*SEPARATORS, "\n"])
    )


def _random_timestamp(rng):
    """Return a time near the epoch, often on a window boundary or in a burst, never 01:00-02:00."""
    seconds = rng.choice(
        [rng.uniform(-7_200, 3_599), 600 * rng.randrange(-12, 6), 7_260, 7_270]
    )
    return at(seconds)


def _random_statuses(rng):
    rows = [
        (
            status_id,
            _random_timestamp(rng),
            rng.choice([-7, rng.randrange(40)]),
            _random_post(rng),
            rng.choice(["en"] * 9 + ["EN", "fr", None]),
            *(rng.choice([*COORDINATES, None]) for _ in range(2)),
        )
        for status_id in range(-200, 200)
    ]
    hot_key_row = (999, at(0), -7, "good day #one", "en", 0.0, 0.0)
    rows += rng.choices(rows, k=40) + [hot_key_row] * 220
    return rng.sample(rows, len(rows))


def _random_feed_lines(rng):
    tz = timezone(timedelta(hours=-3, minutes=-30))
    edge_cases = [
        "",
        " \t",
        "null",
        "[]",
        "7",
        '{"id":1',
        '{"limit":{}}',
        '{"error":null}',
        "{}",
    ]
    coordinates = [0, 2.35, -90, 90, 180.5, "1", True, None]

    def make_payload():
        status = {
            "client": {"id": 1, "lang": "en"},
            "id": rng.choice([rng.randrange(150, 300)] * 9 + ["12", 1.5, None]),
            "ts": rng.choice(
                [_random_timestamp(rng).astimezone(tz).isoformat()] * 9
                + ["1970-01-01", 5]
            ),
            "user_id": rng.choice([1, 2, "3", 4.5, None]),
            "text": rng.choice([_random_post(rng)] * 9 + [5, ["good"]]),
            "lang": rng.choice(["en"] * 6 + ["de", 1, None]),
            "lon": rng.choice(coordinates),
            "lat": rng.choice(coordinates),
        }
        line = json.dumps(status, ensure_ascii=rng.random() < 0.5)
        delete_notice = json.dumps(
            {"delete": {"id": rng.choice([rng.randrange(100, 320), "160"])}}
        )
        malformed = [line[:-1], line + "}", f"[{line}]"]
        return rng.choice(
            [line] * 9 + [*malformed, delete_notice, rng.choice(edge_cases)]
        )

    return [
        (line_id, _random_timestamp(rng), make_payload())
        for line_id in rng.sample(range(-50, 900), 500)
    ]


def _random_messages(rng):
    def make_value():
        text = _random_post(rng)
        invalid_utf8 = rng.choice([b""] * 9 + [b"\xff", b"\xe2\x82"])
        return (
            None
            if text is None
            else text.encode()[:2] + invalid_utf8 + text.encode()[2:]
        )

    return [
        (
            offset,
            rng.choice([0, 0, 1, -2]),
            rng.choice(["posts"] * 9 + ["Posts"]),
            rng.choice([_random_timestamp(rng)] * 20 + [None]),
            None,
            make_value(),
        )
        for offset in rng.sample(range(-300_000, 300_000), 500)
    ]


def _random_corpus(rng, size):
    labels = [rng.choice(["pos", "pos", "neg"]) for _ in range(size)]
    texts = [
        _random_text(rng, POSITIVE_WORDS if label == "pos" else NEGATIVE_WORDS)
        for label in labels
    ]
    splits = rng.choices(["train", "test"], [3, 1], k=size)
    return list(zip(rng.sample(range(-size, size), size), splits, labels, texts))


def _random_vectors(rng, reviews):
    def make_vector(label):
        valid = [
            0.0,
            5.0,
            *(rng.gauss(0.3 * (label == "pos"), 1 + dim / 9) for dim in range(30)),
        ]
        invalid = [
            [*valid[:-1], bad_value] for bad_value in (None, math.nan, -math.inf)
        ]
        return rng.choice([valid] * 30 + [None, [], valid[1:], [*valid, 1.0], *invalid])

    orphan_row = (10**9, make_vector("pos"))
    return [(doc_id, make_vector(label)) for doc_id, _, label, _ in reviews[9:]] + [
        orphan_row
    ]


def make_edge_case_tables():
    """Generate all input tables with nulls, duplicates, ties, negative IDs and boundary values."""
    rng = random.Random(5)
    reviews = _random_corpus(rng, 420)
    boxes = [
        (-180, -90, 180, 90),
        (-math.inf, -math.inf, math.inf, math.inf),
        (0, 0, 0, 0),
    ]
    boxes += [tuple(rng.choices(COORDINATES, k=4)) for _ in range(28)]
    unmatchable = ["", "Top-Notch", "café", "good ", "very good", "unused"]
    return {
        "statuses": _random_statuses(rng),
        "feed_lines": _random_feed_lines(rng),
        "messages": _random_messages(rng),
        "reviews": reviews,
        "labeled_posts": _random_corpus(rng, 600),
        "review_vectors": _random_vectors(rng, reviews),
        "lexicon": [
            (word, "positive") for word in [*POSITIVE_WORDS, "good", *unmatchable]
        ]
        + [(word, "negative") for word in [*NEGATIVE_WORDS, "", "day"]],
        "stop_words": [("the",), ("the",), ("AND",), ("is",), ("hate",), ("",)],
        "track_terms": [
            ("film",),
            ("Film",),
            ("#ONE",),
            ("",),
            ("good",),
            ("Éa",),
            ("nobody",),
        ],
        "watch_boxes": [
            (i - 3, rng.choice(["home", None]), *box) for i, box in enumerate(boxes)
        ],
    }
