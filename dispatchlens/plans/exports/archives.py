"""Validate archives and read a single table directly from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.csv_fields import parse_header
from dispatchlens.plans.exports.uploads import land_archives, landed_id
from dispatchlens.sources.archives import (
    MISSING_MEMBER,
    UNREADABLE,
    describe_archives,
    member_path,
    scan_archives,
)
from dispatchlens.sources.folders import list_files
from dispatchlens.sources.records import (
    EXPORT_LAYOUTS,
    MISSING_COLUMN,
    POLLING_CSV,
    CsvLayout,
    missing_columns,
)
from dispatchlens.sources.tables import Tables


def audit_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``verdict`` and problem files of each archive under ``folder``."""

    def filter_file_names(predicate: Callable[[Column, CsvLayout], Column]) -> Column:
        file_names = [
            F.when(
                predicate(F.col("headers")[member_path(layout)], layout),
                layout.file_name,
            )
            for layout in sorted(EXPORT_LAYOUTS, key=lambda layout: layout.file_name)
        ]
        return F.nullif(F.concat_ws(",", *file_names), F.lit(""))

    def has_missing_columns(header: Column, layout: CsvLayout) -> Column:
        return F.size(missing_columns(parse_header(header), layout)) > 0

    missing_files = filter_file_names(lambda header, _: header.isNull())
    incomplete_files = filter_file_names(has_missing_columns)
    is_readable = F.col("headers").isNotNull()
    verdict = (
        F.when(~is_readable, UNREADABLE)
        .when(F.col("absent").isNotNull(), MISSING_MEMBER)
        .when(F.col("short").isNotNull(), MISSING_COLUMN)
        .otherwise("ok")
    )
    return (
        describe_archives(list_files(spark, folder))
        .withColumns({"absent": missing_files, "short": incomplete_files})
        .select(
            "path",
            verdict.alias("verdict"),
            F.when(is_readable, F.coalesce("absent", "short")).alias("problem_files"),
            "member_count",
            "unsafe_paths",
        )
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded archive can be loaded, with the reason if it cannot."""
    audit_df = audit_archives(spark, land_archives(Tables(spark, data_dir)))
    return audit_df.select(landed_id().alias("archive_id"), "*").drop("path")


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, typed polls from complete uploaded archives, with archive ID and line number."""
    folder = land_archives(Tables(spark, data_dir))
    polls = scan_archives(
        spark, folder, member_path(POLLING_CSV), POLLING_CSV, source=landed_id()
    )
    return polls.select(
        F.col("source").alias("archive_id"),
        "line_no",
        "device_id",
        "creation_time",
        "status_code",
        "error_code",
    )
