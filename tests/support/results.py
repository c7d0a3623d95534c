"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from collections import Counter
from pathlib import Path

import duckdb


def to_row_counter(df, *columns):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def assert_rows(df, expected):
    assert to_row_counter(df) == Counter(expected)


def collect_records(df):
    return df.toArrow().to_pylist()


def run_sql(query, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _make_comparison_key(record, excluded_columns=()):
    return tuple(
        (name, round(value, 9) if isinstance(value, float) else value)
        for name, value in sorted(record.items())
        if name not in excluded_columns
    )


def assert_same_records(actual, expected):
    assert Counter(map(_make_comparison_key, actual)) == Counter(
        map(_make_comparison_key, expected)
    )


def pair_records(actual, expected, approx_columns):
    """Pair actual and expected records, asserting equality on all but ``approx_columns``."""
    expected_by_key = {
        _make_comparison_key(record, approx_columns): record for record in expected
    }
    assert Counter(
        _make_comparison_key(record, approx_columns) for record in actual
    ) == Counter(expected_by_key.keys())
    return [
        (record, expected_by_key[_make_comparison_key(record, approx_columns)])
        for record in actual
    ]


def assert_sketch_accuracy(actual, expected, *approx_columns):
    """Assert that ``approx_columns`` are within the error bounds of a 4096-register sketch."""
    pairs = pair_records(actual, expected, approx_columns)
    for name in approx_columns:
        errors = [
            (abs(actual_row[name] - expected_row[name]), expected_row[name])
            for actual_row, expected_row in pairs
        ]
        assert all(
            error <= (0.08 * exact + 2 if exact else 0) for error, exact in errors
        )
        assert sum(error > 0.05 * exact + 1 for error, exact in errors) <= 0.01 * len(
            errors
        )
