"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalloom.plain_sql import get_sql_path, with_sample_tables


def run_sql(statement: str, archive_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the archive's tables and the shared sample tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(archive_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(with_sample_tables(statement)).to_arrow_table()


def assert_matches_sql(actual: pa.Table, job: Callable, archive_dir: str) -> None:
    """Assert that ``actual`` matches the result of the job's reference SQL query."""
    assert_same_rows(actual, run_sql(get_sql_path(job).read_text(), archive_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Doubles are compared with a tolerance; null and NaN are distinct."""
    actual = _normalise_types(actual)
    expected = _normalise_types(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths differ in {name}"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_floating(actual.type):
        arrays = [
            values.to_numpy(zero_copy_only=False) for values in (actual, expected)
        ]
        np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        assert actual.equals(expected), f"values differ in {name}"


def _normalise_types(table: pa.Table) -> pa.Table:
    """Cast timestamp and list columns to common types, since Spark and DuckDB annotate them differently."""

    def normalise_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalise_type(field.type)) for field in table.schema])
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_columns = [
        (index, field.type)
        for index, field in enumerate(table.schema)
        if not pa.types.is_list(field.type)
    ]
    floats_last = sorted(
        sortable_columns, key=lambda column: pa.types.is_floating(column[1])
    )
    sort_keys = pa.table({f"key{index}": table[index] for index, _ in floats_last})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        )
    )
