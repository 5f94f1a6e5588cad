"""Load exports with schema inference, resolving one type per column across all files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.concurrency import run_concurrently
from dispatchlens.functions.columns import named, stack, string_array_literal
from dispatchlens.functions.csv_fields import infer_narrowest_type
from dispatchlens.operators.pivot import discover_columns
from dispatchlens.plans.exports.uploads import land_export_files
from dispatchlens.session import clone_session
from dispatchlens.sources.csv_files import read_csv_folder
from dispatchlens.sources.records import (
    EXPORT_LAYOUTS,
    HEADER_LINE,
    CsvLayout,
    CsvLines,
    parse_csv,
)
from dispatchlens.sources.tables import TIME, Tables
from dispatchlens.storage.scratch import scratch_path, write_table

# Storage types for inferred type names that Spark does not have or interprets differently.
STORAGE_TYPES = {"empty": "string", "timestamp": TIME}


def load_inferred(
    spark: SparkSession,
    folder: str,
    output: str,
    layouts: Sequence[CsvLayout] = EXPORT_LAYOUTS,
) -> DataFrame:
    """Write a table per layout under ``output``, and return a profile of each written column.

    Declared types are ignored except for the time column. Columns are merged by case-sensitive
    header name, so output names may differ only in case. The ``problems`` table lists unusable
    files and rejected records.
    """
    case_sensitive_spark = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    layouts = [_to_untyped_layout(layout) for layout in layouts]
    lines = parse_csv(
        read_csv_folder(case_sensitive_spark, folder, layouts), layouts
    ).stored()

    def load_table(layout: CsvLayout) -> DataFrame:
        types = _infer_column_types(lines, layout)
        columns = [
            _field(layout, name)
            .cast(STORAGE_TYPES.get(data_type, data_type))
            .alias(name)
            for name, data_type in ({layout.time_column: "timestamp"} | types).items()
        ]
        df = write_table(
            lines.table(layout).select(columns), f"{output}/{layout.table_name}"
        )
        return _profile_columns(df, types).select(
            F.lit(layout.file_name).alias("file_name"), "*"
        )

    write_problems = partial(write_table, lines.problems(), f"{output}/problems")
    _, *profiles = run_concurrently(
        case_sensitive_spark,
        write_problems,
        *[partial(load_table, layout) for layout in layouts],
    )
    write_table(stack(profiles), f"{output}/columns")
    return spark.read.parquet(f"{output}/columns")


def _to_untyped_layout(layout: CsvLayout) -> CsvLayout:
    string_types = dict.fromkeys(layout.types, "string")
    return replace(layout, types=string_types, id_column=None, keeps_other_columns=True)


def _field(layout: CsvLayout, name: str) -> Column:
    return named(name) if name in layout.columns else F.col("other_columns")[name]


def _infer_column_types(lines: CsvLines, layout: CsvLayout) -> dict[str, str]:
    """Infer the type of every column found in a usable file, using only valid records."""
    required_fields = F.map_from_arrays(
        string_array_literal(layout.columns),
        F.array([named(name).cast("string") for name in layout.columns]),
    )
    fields = F.coalesce(F.map_concat(required_fields, "other_columns"), required_fields)
    inferred_type = infer_narrowest_type(
        F.when(F.col("line_no") > HEADER_LINE, F.col("value"))
    )
    is_time_column = F.col("name") == layout.time_column
    types_df = (
        lines.rows.where((F.col("file_name") == layout.file_name) & F.isnull("problem"))
        .select("line_no", F.explode(fields).alias("name", "value"))
        .groupBy("name")
        .agg(F.when(is_time_column, "timestamp").otherwise(inferred_type).alias("type"))
    )
    return dict(
        zip(
            *discover_columns(types_df, layout.table_name, limit=None)
            .to_pydict()
            .values()
        )
    )


def _profile_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Compute each column's row, null and distinct counts and numeric min/max in a single pass."""

    def build_cell(name: str, data_type: str, value: Column, row_count: int) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0 if data_type == "double" else value
        numeric_value = value if data_type in ("bigint", "double") else F.lit(None)
        metadata = F.lit(name), F.lit(data_type), F.lit(row_count)
        return F.struct(*metadata, value, numeric_value).cast(schema)

    schema = "struct<column_name string, column_type string, rows int, text string, number double>"
    cells = F.array(
        [build_cell(name, dtype, named(name), 1) for name, dtype in types.items()]
    )
    # Add a placeholder per column so the columns of an empty table still appear in the profile.
    placeholders = F.array(
        [build_cell(name, dtype, F.lit(None), 0) for name, dtype in types.items()]
    )
    return (
        df.select(F.inline(cells.cast(f"array<{schema}>")))
        .union(
            df.sparkSession.range(1).select(
                F.inline(placeholders.cast(f"array<{schema}>"))
            )
        )
        .groupBy("column_name", "column_type")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.count("text")).alias("null_values"),
            F.count_distinct("text").alias("distinct_values"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def inferred_dataset_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded files into three tables with inferred types, and profile their columns."""
    folder = land_export_files(Tables(spark, data_dir))
    return load_inferred(
        spark, folder, output or scratch_path(spark, "inferred-dataset")
    )
