"""Helpers for comparing a Spark result with its reference SQL result, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.sources.inputs import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match, with a relative tolerance of 1e-9 for floats."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(expected.type):
        _assert_same_values(
            f"length of {name}",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_struct(expected.type):
        assert actual.type.names == expected.type.names
        for field in expected.type.names:
            _assert_same_values(
                f"{name}.{field}", actual.field(field), expected.field(field)
            )
    else:
        assert (
            actual.type == expected.type
        ), f"{name} is {actual.type} instead of {expected.type}"
        if pa.types.is_floating(expected.type):
            np.testing.assert_allclose(
                actual.drop_null(), expected.drop_null(), rtol=1e-9, err_msg=name
            )
        elif not actual.equals(expected):
            differences = [
                pair
                for pair in zip(actual.to_pylist(), expected.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(differences)} values of {name} differ, such as {differences[:3]}"
            )
