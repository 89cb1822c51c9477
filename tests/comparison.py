"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from moodmill.sources.tables import SCHEMAS, table_path


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table):
    """Return the schema as (name, type) pairs and the sorted rows, with timestamps as integers."""
    types, columns = [], []
    for column in table.columns:
        is_timestamp = pa.types.is_timestamp(column.type)
        types.append("timestamp" if is_timestamp else str(column.type))
        columns.append(column.cast("int64") if is_timestamp else column)

    def sort_key(row):
        return [
            repr(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    rows = zip(*(column.to_pylist() for column in columns))
    return list(zip(table.column_names, types)), sorted(rows, key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or repr(
            left
        ) == repr(right)
    return left == right


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same schema and rows as the SQL result, ignoring row order."""
    schema, rows = _normalize_table(df.toArrow())
    expected_schema, expected_rows = _normalize_table(run_sql(data_dir, sql))
    assert schema == expected_schema, f"{schema} != {expected_schema}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows, expected {len(expected_rows)}"
    for row, expected in zip(rows, expected_rows):
        assert all(map(_values_equal, row, expected)), f"{row} != {expected}"
