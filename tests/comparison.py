"""Comparing query results with their definitions in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmart.sources.dataset import TABLE_LAYOUTS, get_table_path


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection that sees a dataset's tables as views."""
    connection = duckdb.connect()
    for name in TABLE_LAYOUTS:
        path = get_table_path(folder, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(files).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    """Check column names, types and rows, repeats included. Row order does not matter."""
    with connect(folder) as connection:
        expected = connection.sql(statement).to_arrow_table()
    actual = result.toArrow()
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    ordered = table.sort_by([(field.name, "ascending") for field in exact_first])
    return list(zip(*[column.to_pylist() for column in ordered.columns], strict=True))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
