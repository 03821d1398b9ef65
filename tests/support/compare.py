"""Helpers for order-independent table comparison with floating-point tolerance."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.sources.tables import TABLE_TYPES, table_path


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')"
                )
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in deterministic order, with timestamps normalized to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(len(columns)), key=is_float.__getitem__)
    return sorted(
        zip(*columns), key=lambda row: [_sort_key(row[i]) for i in sort_indices]
    )


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict keyed by the ``key`` column, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, to_sorted_rows(expected))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match ``expected``, which must be in ``to_sorted_rows`` order."""
    actual_rows = to_sorted_rows(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows, not {len(expected)}"
    for got, wanted in zip(actual_rows, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
            return f"list of {data_type.value_type}"
        return (
            str(data_type)
            .partition("[")[0]
            .removeprefix("large_")
            .removesuffix("_view")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, list):
        return (1, repr(value))
    if value is None or value != value:
        return (0, value is None)
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
