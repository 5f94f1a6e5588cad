"""End-to-end pipeline from raw exports to the CSV report and a list of rejected inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.concurrency import run_concurrently
from dispatchlens.domain import REPORT_WINDOWS
from dispatchlens.functions.csv_fields import TIME_FORMATS
from dispatchlens.operators.pivot import discover_columns
from dispatchlens.plans.exports.uploads import (
    land_archives,
    land_export_files,
    landed_id,
)
from dispatchlens.plans.reports.connectivity import Dataset, write_report
from dispatchlens.plans.reports.layout import (
    DEFAULT_CODES,
    NEAREST_HEADERS,
    DeclaredCodes,
    code_headers,
    total_column,
)
from dispatchlens.sources.archives import read_archives
from dispatchlens.sources.csv_files import read_csv_folder
from dispatchlens.sources.csv_output import write_csv
from dispatchlens.sources.folders import list_files
from dispatchlens.sources.records import (
    EXPORT_LAYOUTS,
    CsvLayout,
    CsvLines,
    export_layouts,
    parse_csv,
)
from dispatchlens.sources.tables import ORDER_COLUMNS, Tables
from dispatchlens.storage.scratch import scratch_path

_TOTALS = [total_column(window.name) for window in REPORT_WINDOWS]


class MissingTableError(FileNotFoundError):
    """Raised when one of the report's three input tables has no usable source file."""


def report_from_archives(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    layouts: Sequence[CsvLayout] = EXPORT_LAYOUTS,
    codes: DeclaredCodes | None = None,
    keep_order_columns: bool = True,
    compat: bool = False,
    file_order: Column | None = None,
) -> DataFrame:
    """Combine all complete archives under ``folder`` into one report.

    Writes the report to ``<output>/report`` and lists incomplete archives, unusable files and
    invalid records in ``<output>/problems``, both as CSV. Returns the result of ``write_report``.
    ``file_order`` is an expression on an archive's ``path`` that breaks ties between archives; it
    defaults to the path itself.

    ``layouts`` describes the orders, polls and statuses; see ``export_layouts``. Without declared
    ``codes``, the report has a column for each code that occurs in a window. With
    ``keep_order_columns``, it includes every named column found in any order file.
    """
    lines = parse_csv(
        read_archives(list_files(spark, folder)), layouts, file_order
    ).stored()
    write = partial(_write_report, lines, layouts, codes, keep_order_columns, compat)
    return _write_report_and_problems(lines, output, write)


def report_from_csv_files(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    layouts: Sequence[CsvLayout] = EXPORT_LAYOUTS,
    codes: DeclaredCodes | None = DEFAULT_CODES,
    keep_order_columns: bool = False,
    compat: bool = False,
    file_order: Column | None = None,
) -> DataFrame:
    """Like ``report_from_archives``, but read extracted CSV files recursively from ``folder``."""
    lines = parse_csv(
        read_csv_folder(spark, folder, layouts), layouts, file_order
    ).stored()

    def validate_and_write(report_folder: str) -> DataFrame:
        _require_every_table(lines, layouts, folder)
        return _write_report(
            lines, layouts, codes, keep_order_columns, compat, report_folder
        )

    return _write_report_and_problems(lines, output, validate_and_write)


def _require_every_table(
    lines: CsvLines, layouts: Sequence[CsvLayout], folder: str
) -> None:
    usable_files = lines.files().where(F.col("problem").isNull())
    usable_names = usable_files.agg(F.collect_set("file_name")).first()[0]
    missing = [
        layout.table_name for layout in layouts if layout.file_name not in usable_names
    ]
    if missing:
        raise MissingTableError(
            f"no usable file under {folder} supplies: {', '.join(missing)}"
        )


def _write_report_and_problems(
    lines: CsvLines, output: str, write: Callable[[str], DataFrame]
) -> DataFrame:
    """Write the report and the list of problems concurrently.

    The problems are written even if the report fails, since they usually explain the failure.
    """
    report, _ = run_concurrently(
        lines.rows.sparkSession,
        lambda: write(f"{output}/report"),
        lambda: write_csv(lines.problems(), f"{output}/problems"),
    )
    return report


def _write_report(
    lines: CsvLines,
    layouts: Sequence[CsvLayout],
    codes: DeclaredCodes | None,
    keep_order_columns: bool,
    compat: bool,
    folder: str,
) -> DataFrame:
    sort_keys = ["source", "line_no"]
    tables = [lines.table(layout) for layout in layouts]
    dataset = Dataset(
        *[df.withColumn("seq", F.struct(*sort_keys)).drop(*sort_keys) for df in tables]
    )
    columns = {name: F.col(name) for name in ORDER_COLUMNS}
    if keep_order_columns:
        extra_columns = F.col("other_columns")
        extra_names = dataset.orders.select(F.explode(F.map_keys(extra_columns)))
        extra_names = discover_columns(extra_names, "order", limit=None)[0].to_pylist()
        columns.update({name: extra_columns[name] for name in extra_names})
    return write_report(
        dataset, folder, codes=codes, compat=compat, order_columns=columns
    )


def _align_to_headers(report: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Select exactly the columns in ``headers``, adding any missing ones as null string columns."""
    columns_by_header = {
        header: F.col(f"_{index}") for index, header in enumerate(report.columns)
    }
    positional_df = report.toDF(*[f"_{index}" for index in range(len(report.columns))])
    null_string = F.lit(None).cast("string")
    return positional_df.select(
        [columns_by_header.get(header, null_string).alias(header) for header in headers]
    )


def archive_to_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from the uploaded archives, returning per-code counts in ``code_counts``."""
    folder = land_archives(Tables(spark, data_dir))
    output = scratch_path(spark, "archive-report")
    report = report_from_archives(spark, folder, output, file_order=landed_id())
    return _align_to_headers(
        report, [*ORDER_COLUMNS, *_TOTALS, "code_counts", *NEAREST_HEADERS]
    )


def csv_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with the default code columns from the uploaded CSV files."""
    folder = land_export_files(Tables(spark, data_dir))
    output = scratch_path(spark, "csv-report")
    return report_from_csv_files(spark, folder, output, file_order=landed_id())


def foreign_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from archives with string ids, any supported time format and extra columns."""
    report = report_from_archives(
        spark,
        land_archives(Tables(spark, data_dir)),
        scratch_path(spark, "foreign-report"),
        layouts=export_layouts(text_ids=True, time_formats=list(TIME_FORMATS)),
        codes=DEFAULT_CODES,
        file_order=landed_id(),
    )
    count_headers = [*_TOTALS, *code_headers(DEFAULT_CODES.columns(REPORT_WINDOWS))]
    return _align_to_headers(
        report, [*ORDER_COLUMNS, "note", *count_headers, *NEAREST_HEADERS]
    )
