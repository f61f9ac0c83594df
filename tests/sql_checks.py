"""Helpers to compare Spark results with DuckDB queries on the same dataset."""

import duckdb
import pytest

from gavel.sources.dataset import TABLE_SCHEMAS


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def _sorted_rows(table):
    sort_columns = [
        field.name for field in table.schema if "double" not in str(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float | list) else value
