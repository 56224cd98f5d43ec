"""Order-insensitive row comparison, with a tolerance for floating-point values only."""

import math
from datetime import UTC, datetime

import duckdb

from punctua.sources.recording import TABLE_SCHEMAS


def records(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only ``columns``."""
    return _normalize_and_sort(
        row.values() for row in records(df.select(*columns or ["*"]))
    )


def query(recording, sql):
    """Run a DuckDB query against a recording and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{recording}/{table}.parquet'"
            )
        relation = connection.sql(sql)
        return [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]


def assert_same_rows(df, expected):
    """Assert that ``df`` matches the ``expected`` dicts, checking column order but not row order."""
    if expected:
        assert df.columns == list(expected[0])
    actual_rows = collect_sorted_tuples(df)
    expected_rows = _normalize_and_sort(row.values() for row in expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _normalize_and_sort(rows):
    def sort_key(row):
        rounded = (float(f"{v:.6g}") if isinstance(v, float) else v for v in row)
        return [
            (value is None, 0 if value is None else value) for value in (*rounded, *row)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
