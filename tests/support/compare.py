"""Helpers for comparing query results, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quayside.queries import sql
from quayside.schemas import TABLE_SCHEMAS

SQL_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return conn


def to_tuples(rows) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, conn, query_name: str) -> None:
    """Assert that ``result_df`` matches the columns, types and rows of the named SQL query."""
    expected = conn.sql(sql.load_sql(query_name))
    types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (column, SQL_TYPES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, types)
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, expected.fetchall())


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()
