"""Helpers for comparing a job's output with a reference SQL query run in DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql).to_arrow_table()


def feature_matrix(data_dir, sql):
    """Pivot a query's long-format result to one row per customer, sorted by ID, and one column per feature."""
    return (
        run_sql(data_dir, sql)
        .to_pandas()
        .pivot(index="customer_id", columns="feature", values="value")
    )


def _sorted_rows(table):
    def normalize_value(value):
        return value.timestamp() if isinstance(value, datetime) else value

    def sort_key(row):
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    columns = [map(normalize_value, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=sort_key)


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql, tolerance=1e-9):
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql), tolerance)
