"""Compare a DataFrame with expected rows, ignoring row order."""

from datetime import UTC, datetime, timedelta

import pytest

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def at(ms, us=0):
    return EPOCH + timedelta(milliseconds=ms, microseconds=us)


def epoch_ms(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def collect_rows(df):
    return df if isinstance(df, list) else df.toArrow().to_pylist()


def select_fields(row, *names):
    return {name: row[name] for name in names}


def assert_same_rows(actual, expected, rel=1e-9, abs=1e-12):
    """Assert that the rows match in any order, including duplicates. Floats are compared within the tolerances."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row or actual_row == {
            name: _approx_if_float(value, rel, abs)
            for name, value in expected_row.items()
        }


def _is_inexact(value):
    return isinstance(value, float) or (
        isinstance(value, list) and all(isinstance(item, float) for item in value)
    )


def _approx_if_float(value, rel, abs):
    return (
        pytest.approx(value, rel=rel, abs=abs, nan_ok=True)
        if _is_inexact(value)
        else value
    )


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(v - EPOCH if isinstance(v, datetime) else v)
        for v in values
        if not _is_inexact(v)
    ]
    return exact_values, [f"{v:.6e}" for v in values if isinstance(v, float)]
