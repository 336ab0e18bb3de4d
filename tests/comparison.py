"""Test helpers for comparing Spark results with DuckDB results or with each other."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from takthouse.sources.schemas import RAW_SCHEMAS
from takthouse.sources.source import table_path


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in a folder."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = Path(table_path(folder, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignoring: Sequence[str] = (),
) -> None:
    """Assert that schemas and rows match, ignoring row order and tolerating floating-point summation error."""
    actual, expected = (_to_arrow(data, ignoring) for data in (actual, expected))
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def _to_arrow(data: DataFrame | pa.Table, ignoring: Sequence[str]) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.select([name for name in table.column_names if name not in ignoring])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
