"""Helpers for comparing Spark results with the reference SQL definitions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderlake.definitions import build_sql_definition
from tenderlake.sources.schemas import SOURCES


def connect(data_dir: str, staging_filter: str = "TRUE") -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per table, applying the filter to staging tables."""
    connection = duckdb.connect()
    for name in (*SOURCES, "segment_names"):
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        condition = staging_filter if name in SOURCES else "TRUE"
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{files}') WHERE {condition}"
        )
    return connection


def run_reference_query(
    name: str, data_dir: str, staging_filter: str = "TRUE"
) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with connect(data_dir, staging_filter) as connection:
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    dtypes = [str(getattr(dtype, "value_type", dtype)) for dtype in table.schema.types]
    return list(zip(table.column_names, dtypes, strict=True))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values(), strict=True))


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
