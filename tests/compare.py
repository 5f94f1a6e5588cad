"""Helpers for comparing a job's output against its reference SQL."""

from __future__ import annotations

import csv
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "device_orders",
    "polling_events",
    "connectivity_status",
    "devices",
    "report_windows",
    "export_files",
)
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(
    sql: str, data_dir: str, tables: Sequence[str] = TABLES
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB and return the result's schema, as Spark dtypes, and its rows."""
    with duckdb.connect() as conn:
        for table in tables:
            if table in sql:
                conn.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        result = conn.execute(sql)
        dtypes = [(name, str(dtype)) for name, dtype, *_ in result.description]
        return [
            (n, SPARK_TYPES.get(dtype, dtype.lower())) for n, dtype in dtypes
        ], result.fetchall()


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, tables: Sequence[str] = TABLES
) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir, tables)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that two tables have the same rows in any order, within floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_csv_output(folder: Path) -> list[dict[str, str]]:
    """Read a folder of CSV files without Spark, as an external consumer would."""
    records = []
    for file in folder.glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as stream:
            records += csv.DictReader(stream, strict=True)
    return records


def _sorted_rows(table: DataFrame | list) -> list[tuple]:
    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-12)
    return ours == theirs
