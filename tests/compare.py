"""Helpers for comparing job output with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{_type_name(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sort_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, (float, list))]
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=_sort_key),
        sorted(expected.to_pylist(), key=_sort_key),
    ):
        for name in actual_row:
            assert _is_close(
                actual_row[name], expected_row[name], tolerance
            ), f"{name}: {actual_row} differs from {expected_row}"


def assert_matches_sql(df, sql: str, data_dir: str, tolerance: float = 1e-9) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(df.toArrow(), expected, tolerance)
