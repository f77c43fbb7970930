"""Helpers for comparing a DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidetally.plans.catalog import QUERIES
from tidetally.sources.tables import SCHEMAS


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _sorted_rows(run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order.

    Doubles are compared with a relative tolerance of 1e-9.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    columns = table.sort_by([(name, "ascending") for name in sort_keys]).columns
    normalised = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    )
    return list(zip(*(column.to_pylist() for column in normalised)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-200)
    return got == wanted
