"""Helpers for comparing query results against reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "readings",
    "raw_readings",
    "source_files",
    "reading_feed",
    "run_times",
    "countries",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all columns with doubles last, so that floating-point rounding in a mean cannot change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_float64(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles get a tolerance for summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        assert actual_column.is_null().equals(
            expected_column.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            tolerance = 1e-9 if pa.types.is_float64(field.type) else 0
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_column.equals(
                expected_column
            ), f"values differ in {field.name}"
