"""Helpers for collecting Spark and DuckDB results in a common format and comparing them."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from punctuality.sources.archive import TABLE_SCHEMAS


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with naive UTC timestamps, so the local time zone has no effect."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using floats only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return tuple(
            (value is not None, type(value).__name__, value) for value in floats_last
        )

    return sorted(rows, key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, optionally selecting only the given columns."""
    table = to_arrow_table(result.select(list(columns)) if columns else result)
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as dictionaries keyed by column name."""
    return to_arrow_table(result).to_pylist()


def run_sql(archive: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the archive's tables as views."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{archive}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual_table = to_arrow_table(actual)
    expected_table = to_arrow_table(expected)
    assert actual_table.schema == expected_table.schema
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual_table),
        collect_sorted_rows(expected_table),
        strict=True,
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"found {row}, expected {expected_row}"


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
