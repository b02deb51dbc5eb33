"""Helpers for comparing results with expected rows and reference SQL queries."""

import math
from pathlib import Path

import duckdb


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def _sort_key(value):
    return value is not None, round(value, 6) if isinstance(value, float) else value


def in_order(rows):
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return in_order(
        tuple(row.values())
        for row in collect_dicts(df.select(*(columns or df.columns)))
    )


def assert_rows_equal(actual, expected):
    """Assert that two collections of tuples are equal within floating-point tolerance, ignoring row order."""
    actual = in_order(actual)
    expected = in_order(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            )
            assert a == b or is_close, f"{actual_row} != {expected_row}"


def run_sql(sql, data_dir):
    """Run ``sql`` against a snapshot with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the result of ``sql``, comparing only the columns the query returns."""
    columns, expected = run_sql(sql, data_dir)
    assert_rows_equal(collect_sorted_tuples(df, *columns), expected)
