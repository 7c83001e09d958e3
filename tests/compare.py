"""Helpers for comparing Spark results with each other and with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in the data directory."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: Result, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only ``columns``."""
    table = _to_arrow_table(result.select(list(columns)) if columns else result)
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_results_equal(
    actual: Result, expected: Result, tolerance: float = 1e-9
) -> None:
    """Assert that both results have the same columns, types and rows, including duplicates and ignoring row order."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        mismatch = np.flatnonzero(
            ~_compare_values(actual[name], expected[name], tolerance)
        )[:1]
        assert (
            not mismatch.size
        ), f"{name} differs: {actual.take(mismatch).to_pylist()} != {expected.take(mismatch).to_pylist()}"


def _compare_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_equal = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=tolerance, atol=tolerance
        )
    else:
        is_equal = pc.equal(actual, expected).fill_null(False).to_numpy()
    return is_equal | pc.and_(actual.is_null(), expected.is_null()).to_numpy()


def _to_arrow_table(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result
