"""Helpers for column names and null handling."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampNTZType, TimestampType

from dispatchlens.functions.time import format_timestamp

# Names given to an export's unnamed index column by the typed tables,
# Spark's CSV reader and pandas, respectively.
INDEX_COLUMNS = ("row_index", "_c0", "Unnamed: 0")


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return F.expr(quote_identifier(name))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, avoiding the per-element JVM calls of ``F.lit``."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any ``columns`` are missing, naming them and ``table``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the export's index column, if present."""
    return df.drop(*INDEX_COLUMNS)


def fill_nulls_with_label(value: Column, label: str) -> Column:
    """Cast ``value`` to string and replace nulls with ``label``."""
    return F.coalesce(value.cast("string"), F.lit(label))


def fill_nulls_with_zero(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace nulls with 0 in ``columns`` (default: all), casting non-numeric ones to string."""

    def fill_column(field: StructField) -> Column:
        value = named(field.name)
        if isinstance(field.dataType, NumericType):
            return F.coalesce(value, F.lit(0).cast(field.dataType))
        if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            value = format_timestamp(value)
        return fill_nulls_with_label(value, "0")

    return df.withColumns(
        {name: fill_column(df.schema[name]) for name in columns or df.columns}
    )
