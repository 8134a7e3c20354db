"""Helpers for comparing query results with DuckDB results and hand-written expected rows."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tickwright.sources.tables import SCHEMAS

TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within `TOLERANCE`."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            values = (
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                *values, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the result of running `sql` in DuckDB on the same tables."""
    assert_same_table(df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df`, sorted by all columns from left to right, matches the expected rows."""
    rows = [tuple(row) for row in df.orderBy(*df.columns).collect()]
    assert rows == [tuple(_approx_if_float(value) for value in row) for row in expected]


def count_listed_files(spark: SparkSession) -> int:
    """Return the cumulative number of files Spark has discovered while listing input directories."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, abs=TOLERANCE) if isinstance(value, float) else value


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
