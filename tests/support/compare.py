"""Compare results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in value and type, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(same_value, actual_row, expected_row)
        ):
            raise AssertionError(
                f"{len(actual)} rows for {len(expected)}\n     got {actual_row}\nexpected {expected_row}"
            )
    assert len(actual) == len(expected)
