"""Comparing the result of a query with that of its DuckDB statement."""

import inspect
from collections.abc import Callable
from types import ModuleType

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from eventmart.sources.dataset import TABLE_SCHEMAS


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB over the tables of a data set."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(folder: str, statement: str) -> list[tuple]:
    """The rows of :func:`run_sql` as tuples."""
    return [tuple(row.values()) for row in run_sql(folder, statement).to_pylist()]


def assert_matches_sql(result: DataFrame, folder: str, statement: str) -> None:
    """Demand the same columns, types and rows in any order, and floats equal to nine digits."""
    actual, expected = result.toArrow(), run_sql(folder, statement)
    assert _get_schema_fields(actual) == _get_schema_fields(expected)
    assert actual.num_rows == expected.num_rows, folder
    floats = [field.name for field in actual.schema if pa.types.is_floating(field.type)]
    order = [(name, "ascending") for name in actual.column_names if name not in floats]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        where = f"{name} in {folder}"
        if name in floats:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=where
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), where


def pair_queries_with_sql(
    queries: ModuleType, statements: ModuleType
) -> list[tuple[Callable, str]]:
    """Pair each ``NAME_SQL`` constant with the query function ``name``, as test parameters."""
    names = [
        name.removesuffix("_SQL") for name in vars(statements) if name.endswith("_SQL")
    ]
    return [
        pytest.param(query, getattr(statements, f"{name}_SQL"), id=query.__name__)
        for name in names
        if inspect.isfunction(query := getattr(queries, name.lower(), None))
    ]


def _get_schema_fields(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
