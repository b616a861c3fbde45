"""Helpers to run DuckDB SQL over an export and compare results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run the query in DuckDB with each table of the export registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error cannot reorder them."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {name: pc.round(table[name], 5) for name in float_cols}
    indices = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return list(
        zip(
            *(column.to_pylist() for column in table.take(indices).columns), strict=True
        )
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1.5e-6)
    return actual == expected


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring time zone labels since timestamps are instants."""
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Floats may differ in the sixth decimal place."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Compare two Spark DataFrames using `assert_same_table`."""
    assert_same_table(actual.toArrow(), expected.toArrow())
