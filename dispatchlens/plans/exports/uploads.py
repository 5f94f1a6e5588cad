"""Parse uploads directly from their tables, or write them to a landing folder as files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.sources.csv_files import read_csv_texts
from dispatchlens.sources.folders import land_uploads, upload_id
from dispatchlens.sources.records import EXPORT_LAYOUTS, CsvLayout, CsvLines, parse_csv
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import scratch_path


def parse_uploaded_files(
    tables: Tables, layouts: Sequence[CsvLayout] = EXPORT_LAYOUTS
) -> CsvLines:
    """Parse the uploaded files, using the file id as each line's ``source``."""
    files = _filter_files_by_layout(tables, layouts).select(
        "file_id",
        "file_name",
        F.concat_ws("/", "folder", "file_id", "file_name").alias("path"),
        F.col("content").alias("text"),
    )
    return parse_csv(read_csv_texts(files), layouts, F.col("file_id"))


def land_archives(tables: Tables) -> str:
    """Write every uploaded archive to a new landing folder and return its path."""
    folder = scratch_path(tables.spark, "archives")
    land_uploads(tables.export_archives, "archive_id", folder)
    return folder


def land_export_files(
    tables: Tables, layouts: Sequence[CsvLayout] = EXPORT_LAYOUTS
) -> str:
    """Write uploads whose file name matches a layout to a new landing folder and return its path."""
    folder = scratch_path(tables.spark, "exports")
    land_uploads(_filter_files_by_layout(tables, layouts), "file_id", folder)
    return folder


def landed_id() -> Column:
    """Extract the archive or file id from a landed file's ``path``."""
    return upload_id(F.col("path"))


def _filter_files_by_layout(tables: Tables, layouts: Sequence[CsvLayout]) -> DataFrame:
    file_names = [layout.file_name for layout in layouts]
    return tables.export_files.where(F.col("file_name").isin(file_names))
