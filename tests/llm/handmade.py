"""Small test inputs for the training-data operators. All text is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from moodmill.sources.tables import table_path
from tests.handmade import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label long",
    "conversations": "conv_id long, turn long, role string, text string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS ",
    "É é ß İ ΟΔΟΣ é ́x",
    "no\xa0break line\x1cunit\x85next \x00nul",
    "😀 it's 50% <|endoftext|> a_b-c",
    "again " * 40,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """count node root cell fingerprint component_id digest payload original words bigrams
dice license piece start length offset sequence_id row rank fold labels section part
segment""".split()


def prose(seed, n_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def table(spark, name, rows):
    """Build a three-partition DataFrame from tuples, adding columns with conflicting names."""
    rows = make_df(spark, SCHEMAS[name], list(rows)).repartition(3)
    return rows.withColumns(
        {column: F.lit("extra") for column in CONFLICTING_COLUMN_NAMES}
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def assert_equals_sql(df, data_dir, sql):
    """Assert that ``df`` has the same schema and rows as the SQL result, ignoring row order."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        expected = connection.sql(sql).to_arrow_table()
        actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )
