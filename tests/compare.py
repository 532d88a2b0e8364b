"""Compare query results, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    return arrow_to_tuples(df.toArrow())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match, including duplicate counts. Floats are compared with a relative tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)

    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows: {unexpected[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )
    expected_by_key = {mask_floats(row): row for row in expected}
    for row in actual:
        for value, expected_value in zip(row, expected_by_key[mask_floats(row)]):
            assert not isinstance(value, float) or math.isclose(
                value, expected_value, rel_tol=1e-9
            ), (row, expected_value)
