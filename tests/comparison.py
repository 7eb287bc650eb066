"""Helpers for comparing Spark results with DuckDB queries on the same dataset."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.sources.dataset import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a relative tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(expected_column.is_null()), field.name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, err_msg=field.name
            )
        elif not actual_column.equals(expected_column):
            pairs = enumerate(
                zip(actual_column.to_pylist(), expected_column.to_pylist())
            )
            mismatch_index = next(
                index for index, (left, right) in pairs if left != right
            )
            raise AssertionError(
                f"{field.name}: {actual.slice(mismatch_index, 1).to_pylist()} "
                f"instead of {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, including duplicates, in any order."""
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the query's result on the dataset is non-empty and matches the DataFrame."""
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_tables(actual.toArrow(), expected)
