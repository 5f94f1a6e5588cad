"""Load CSV exports into typed tables and report the files and records that failed to load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.concurrency import run_concurrently
from dispatchlens.functions.columns import stack
from dispatchlens.functions.csv_fields import infer_narrowest_type, null_if_missing
from dispatchlens.plans.exports.uploads import (
    land_export_files,
    landed_id,
    parse_uploaded_files,
)
from dispatchlens.sources.csv_files import read_csv_folder, scan_csv_files
from dispatchlens.sources.csv_output import write_csv
from dispatchlens.sources.folders import list_files
from dispatchlens.sources.records import (
    EXPORT_LAYOUTS,
    HEADER_LINE,
    ORDERS_CSV,
    POLLING_CSV,
    CsvLines,
    by_layout,
    parse_csv,
)
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import scratch_path, write_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from all uploaded poll files into one typed table, regardless of layout."""
    folder = land_export_files(Tables(spark, data_dir), [POLLING_CSV])
    return scan_csv_files(spark, folder, POLLING_CSV, source=landed_id()).select(
        _file_id(), "line_no", "device_id", "creation_time", "status_code", "error_code"
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid records from usable files with their location, reason and raw line."""
    records = parse_uploaded_files(Tables(spark, data_dir)).records()
    invalid_records = records.where(F.col("problem").isNotNull()).select(
        _file_id(),
        "line_no",
        "file_name",
        F.col("problem").alias("reason"),
        F.col("detail").alias("raw_line"),
    )
    return write_table(invalid_records, output or scratch_path(spark, "quarantine"))


def deduplicate_orders(lines: CsvLines) -> DataFrame:
    """Keep the first record for each order id, with its number of occurrences in ``copies``."""
    note = F.col("other_columns")["note"].alias("note")
    record = F.struct("source", "line_no", "device_id", "order_creation_time", note)
    return (
        lines.table(ORDERS_CSV)
        .groupBy("order_id")
        .agg(F.min(record).alias("first"), F.count("*").alias("copies"))
        .select("order_id", "first.*", "copies")
    )


def orders_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the uploaded orders by id and write them to a table with their optional note."""
    orders = deduplicate_orders(
        parse_uploaded_files(Tables(spark, data_dir), [ORDERS_CSV])
    ).select(
        "order_id", "device_id", "order_creation_time", "note", _file_id(), "copies"
    )
    return write_table(orders, output or scratch_path(spark, "orders"))


def load_dataset(lines: CsvLines, folders: DataFrame, output: str) -> DataFrame:
    """Write the three typed tables under ``output`` and return a summary per folder and file name.

    ``folders`` maps every ``source`` to its ``folder``, including unrelated files. Rows keep their
    source and line number. The ``problems`` table lists missing files, missing columns and invalid
    records.
    """
    lines = lines.stored()

    def write_summary_and_problems() -> DataFrame:
        summary = write_table(_build_load_summary(lines, folders), f"{output}/accounts")
        missing_files = summary.where(F.col("files") == 0).select(
            F.col("folder").alias("path"),
            "file_name",
            F.lit("absent_file").alias("problem"),
        )
        write_table(stack([lines.problems(), missing_files]), f"{output}/problems")
        return summary

    table_writes = [
        partial(write_table, lines.table(layout), f"{output}/{layout.table_name}")
        for layout in EXPORT_LAYOUTS
    ]
    return run_concurrently(
        folders.sparkSession, write_summary_and_problems, *table_writes
    )[0]


def _build_load_summary(lines: CsvLines, folders: DataFrame) -> DataFrame:
    is_header = F.col("line_no") == HEADER_LINE
    is_valid = F.col("problem").isNull()
    count_conditions = {
        "files": is_header,
        "usable_files": is_header & is_valid,
        "good_records": ~is_header & is_valid,
        "bad_records": ~is_header & ~is_valid,
    }
    event_time = by_layout(EXPORT_LAYOUTS, lambda layout: F.col(layout.time_column))
    file_stats = lines.rows.groupBy("source", "file_name").agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.min(F.when(count_conditions["good_records"], event_time)).alias("first_time"),
        F.max(F.when(count_conditions["good_records"], event_time)).alias("last_time"),
    )
    expected_names = F.explode(F.lit([layout.file_name for layout in EXPORT_LAYOUTS]))
    return (
        folders.withColumn("file_name", expected_names)
        .join(file_stats, ["source", "file_name"], "left")
        .groupBy("folder", "file_name")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in count_conditions
            ],
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def load_export_folders(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Run ``load_dataset`` on all export folders under ``folder``."""
    path = F.col("path")
    folders = list_files(spark, folder).select(
        path.alias("source"), F.regexp_replace(path, r"/[^/]*\z", "").alias("folder")
    )
    return load_dataset(parse_csv(read_csv_folder(spark, folder)), folders, output)


def dataset_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded files into three typed tables and summarize each upload folder."""
    tables = Tables(spark, data_dir)
    folders = tables.export_files.select(F.col("file_id").alias("source"), "folder")
    return load_dataset(
        parse_uploaded_files(tables), folders, output or scratch_path(spark, "dataset")
    )


def infer_column_types(lines: CsvLines) -> DataFrame:
    """Infer the narrowest type of each column in each usable file from its valid records.

    Only the time column has a declared type. Types are inferred per file to expose schema drift
    between exporters.
    """
    is_record = F.col("line_no") > HEADER_LINE
    value = F.col("value")
    time_column = by_layout(EXPORT_LAYOUTS, lambda layout: F.lit(layout.time_column))
    time_position = F.array_position("names", time_column)
    cells = (
        lines.rows.where(F.col("problem").isNull())
        .select("*", F.posexplode("names").alias("index", "column_name"))
        .withColumn(
            "value", F.when(is_record, null_if_missing(F.get("fields", F.col("index"))))
        )
    )
    non_null_count = F.count(value)
    inferred_type = F.when(F.col("is_time"), "timestamp").otherwise(
        infer_narrowest_type(value)
    )
    position = F.col("index") + 1
    return (
        cells.withColumns({"position": position, "is_time": position == time_position})
        .groupBy("source", "position", "column_name", "is_time")
        .agg(
            inferred_type.alias("inferred_type"),
            non_null_count.alias("present_values"),
            (F.count_if(is_record) - non_null_count).alias("missing_values"),
        )
        .drop("is_time")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every usable uploaded file."""
    column_types = infer_column_types(parse_uploaded_files(Tables(spark, data_dir)))
    return column_types.withColumnRenamed("source", "file_id")


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write polls with a non-empty error code to CSV and return the rows read back from it."""
    polls = Tables(spark, data_dir).polls
    failed_polls = polls.where(F.col("error_code") != "").select(
        "seq", "device_id", "creation_time", "status_code", "error_code"
    )
    return write_csv(
        failed_polls,
        output or scratch_path(spark, "failed-polls"),
        single_file=single_file,
    )


def _file_id() -> Column:
    return F.col("source").alias("file_id")
