"""Helpers for comparing a job's output with the result of its SQL definition."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.definitions import sql_definition
from tillwatch.sources.schemas import SCHEMAS


def query(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in the ``source`` directory."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def query_definition(source: str, name: str) -> pa.Table:
    return query(source, sql_definition(name))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps normalized to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing a small floating-point tolerance."""
    actual = actual.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
