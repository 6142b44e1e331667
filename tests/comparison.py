"""Assertions that compare Spark results with DuckDB reference queries on the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from milemarker.sources.schemas import TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect_duckdb(warehouse: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each warehouse table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(warehouse) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, warehouse: str, sql: str) -> None:
    """Assert that the result has the same schema and rows as the SQL query, ignoring row order."""
    with connect_duckdb(warehouse) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats to nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted
