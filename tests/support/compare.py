"""Compare a DataFrame with a SQL result by schema and values, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunledger.sources.inputs import SCHEMAS


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that both inputs have the same schema and rows, within floating-point tolerance."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if len(left) == 0 or left.equals(right):
            continue
        if pa.types.is_floating(left.type):
            both_null = left.is_null().to_numpy() & right.is_null().to_numpy()
            matches = both_null | np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        first_mismatch = int(matches.argmin())
        rows = [
            table.slice(first_mismatch, 1).to_pylist() for table in (actual, expected)
        ]
        assert (
            matches.all()
        ), f"{(~matches).sum()} values of {name} differ, first {rows[0]} != {rows[1]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
