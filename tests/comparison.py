"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from seatmeter.schema import DIRECTORY_TABLE, FAMILIES, MAPPING_TABLE

TABLES = (
    *(name for family in FAMILIES for name in (family.table, family.archive)),
    DIRECTORY_TABLE,
    MAPPING_TABLE,
)


def run_sql(query: str, snapshot_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables of a snapshot."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(snapshot_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, snapshot_dir: str) -> None:
    """Assert that the result matches the query's schema and rows, ignoring row order and float rounding error."""
    actual = result.toArrow()
    expected = run_sql(query, snapshot_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_same_rows(result: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames are non-empty and have exactly the same rows, ignoring order."""
    rows = collect_sorted_rows(result)
    assert rows and rows == collect_sorted_rows(expected)


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return value == expected
