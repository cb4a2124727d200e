"""Helpers for comparing Spark results against DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.definitions import build_standalone_sql
from cohortlens.sources.inputs import SCHEMAS

# An exact tie may round either way in floating point, changing the value by one unit in the eighth decimal place.
ROUNDING_TOLERANCE = 1.001e-8


def database(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each input table in `input_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1]) or schemas}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_cols = [name for name, dtype in schemas[0] if pa.types.is_floating(dtype)]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                f"{name} differs: {next(pair for pair in row_pairs if pair[0][name] != pair[1][name])}"
            )
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in other rows"
        actual_values, expected_values = (
            table[name].drop_null().to_numpy() for table in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=1e-10,
            atol=ROUNDING_TOLERANCE,
            equal_nan=False,
            err_msg=name,
        )


def run_reference_sql(query_name: str, input_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `input_dir`."""
    return database(input_dir).sql(build_standalone_sql(query_name)).to_arrow_table()
