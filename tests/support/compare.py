"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import datetime
import math


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order. ``actual`` may be a DataFrame or a list of tuples."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _to_naive_utc(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, value if value is not None else 0) for value in rounded]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
